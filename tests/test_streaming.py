"""Streaming jobs: stream equals batch, restarts neither lose nor repeat, sinks keep one owner."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedlake.plans import feed
from feedlake.sources.topics import TopicStore, read_topic, write_topic
from feedlake.streaming.consumer import consume_available, replay_topics
from feedlake.streaming.ingest import await_all, start_ingest
from feedlake.streaming.keyed_table import KEEP_VERSIONS, KeyedTable, add_counts
from helpers import expect, rows_of

ONCE = {"availableNow": True}
FRAME_COLS = ["conn_id", "seq", "received_at", "frame"]


def run_ingest(spark, source, base, max_files=1):
    store = TopicStore.parquet(f"{base}/topics")
    qs = start_ingest(spark, source + "/*", store, "mkt.feed", f"{base}/ck/topic", f"{base}/rejects", f"{base}/ck/rejects",
                      max_files_per_trigger=max_files, trigger=ONCE)
    await_all(qs)
    return read_topic(spark, store, ["mkt.feed"]), spark.read.parquet(f"{base}/rejects")


def records_store(spark, work, scale="odd"):
    store = TopicStore.parquet(f"{work}/store")
    recs = spark.read.parquet(f"{data_dir(scale)}/records.parquet")
    for t in ("mkt.feed", "mkt.sim-ticks"):
        recs.filter(F.col("topic") == t).write.parquet(store.topic_path(t))
    return store, recs


def test_consumer_group_resumes_and_new_group_starts_at_earliest(spark, work):
    store, recs = records_store(spark, work, "sf0.01")
    ticks = recs.filter(F.col("topic") == "mkt.sim-ticks")
    out = consume_available(spark, store, ["mkt.sim-ticks"], "g1", f"{work}/sink-g1", f"{work}/groups")
    assert out.count() == ticks.count()
    # New records arrive: the same group reads only those.
    more = ticks.withColumn("offset", F.col("offset") + 1_000_000).limit(7)
    write_topic(more, store, "mkt.sim-ticks")
    again = consume_available(spark, store, ["mkt.sim-ticks"], "g1", f"{work}/sink-g1", f"{work}/groups")
    assert again.count() == ticks.count() + 7
    assert again.filter(F.col("offset") >= 1_000_000).count() == 7
    idle = consume_available(spark, store, ["mkt.sim-ticks"], "g1", f"{work}/sink-g1", f"{work}/groups")
    assert idle.count() == ticks.count() + 7
    fresh = consume_available(spark, store, ["mkt.sim-ticks"], "g2", f"{work}/sink-g2", f"{work}/groups")
    assert fresh.count() == ticks.count() + 7
    r = fresh.first()
    assert isinstance(r.key, str) and isinstance(r.value, str)


def test_consumer_fails_on_bad_record(spark, work):
    store, _ = records_store(spark, work)
    with pytest.raises(Exception, match="invalid record"):
        consume_available(spark, store, ["mkt.feed"], "g", f"{work}/sink", f"{work}/groups")


def test_replay_reads_only_named_topics(spark, work):
    store, recs = records_store(spark, work)
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    a = replay_topics(spark, store, ["mkt.feed"], f"{work}/r1", f"{work}/c1")
    expect(a, [tuple(r) for r in recs.filter("topic = 'mkt.feed'").select(*cols).collect()], cols)
    b = replay_topics(spark, store, ["mkt.feed", "mkt.sim-ticks"], f"{work}/r2", f"{work}/c2")
    c = replay_topics(spark, store, ["mkt.feed", "mkt.sim-ticks"], f"{work}/r3", f"{work}/c3")
    assert rows_of(b, cols) == rows_of(c, cols) == rows_of(recs, cols)


@pytest.mark.parametrize("partition_by, folder", [(None, "whole"), ("day", "by-day")])
def test_keyed_table_removes_only_its_own_old_versions(spark, tmp_path, partition_by, folder):
    keys = ["day", "k"]
    batch = spark.createDataFrame([("d1", "a", 1)], "day string, k string, n long")
    path = f"{tmp_path}/{folder}"
    table = KeyedTable(spark, path, keys, partition_by)
    for version in range(1, KEEP_VERSIONS + 3):
        table.merge(batch, version, add_counts(keys, ["n"]))
    assert table.versions() == list(range(3, KEEP_VERSIONS + 3))
    restarted = KeyedTable(spark, path, keys, partition_by)
    restarted.merge(batch, KEEP_VERSIONS + 3, add_counts(keys, ["n"]))
    assert restarted.versions() == list(range(3, KEEP_VERSIONS + 4))
    assert [r["n"] for r in restarted.read().collect()] == [KEEP_VERSIONS + 3]

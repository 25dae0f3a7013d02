"""Re-keying a topic and replaying it from a time, against Python statements of their rules."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedlake.plans import topics
from feedlake.schemas import RECORDS
from feedlake.sources.topics import TopicStore
from helpers import expect
from rules import classify


def text_of(value):
    try:
        return None if value is None else bytes(value).decode()
    except UnicodeDecodeError:
        return None


def turns(records):
    """Largest timestamp so far at each (partition, offset)."""
    out, latest = {}, {}
    for r in sorted(records, key=lambda r: (r.partition, r.offset)):
        latest[r.partition] = max(latest.get(r.partition, r.timestamp), r.timestamp)
        out[r.partition, r.offset] = latest[r.partition]
    return out


def check_rekeyed(records, rekeyed, rejects, target):
    judged = {(r.partition, r.offset): (r, *classify(text_of(r.value), "product_id")) for r in records}
    got = {(r.source_partition, r.source_offset): r for r in rekeyed}
    assert len(got) == len(rekeyed) and set(got) == {p for p, (_, _, reason) in judged.items() if reason is None}
    assert sorted(map(tuple, rejects)) == sorted((*p, reason) for p, (_, _, reason) in judged.items() if reason)
    for place, r in got.items():
        source, key, _ = judged[place]
        assert (r.topic, bytes(r.key).decode(), r.value, r.timestamp) == (target, key, source.value, source.timestamp)
    turn, homes, by_key, offsets = turns(records), defaultdict(set), defaultdict(list), defaultdict(list)
    for place, r in got.items():
        homes[bytes(r.key)].add(r.partition)
        by_key[bytes(r.key)].append((r.offset, (turn[place], *place)))
        offsets[r.partition].append(r.offset)
    assert all(len(h) == 1 for h in homes.values())
    assert all([o for _, o in sorted(rows)] == sorted(o for _, o in rows) for rows in by_key.values())
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_rekey_topic_by_product(spark, scale, work):
    d = data_dir(scale)
    out = topics.rekey_topic_by_product(spark, d, store=TopicStore.parquet(f"{work}/topics"), rejects_path=f"{work}/rejects")
    records = topics.records_table(spark, d).where("topic = 'mkt.feed'").collect()
    rejects = spark.read.parquet(f"{work}/rejects").select("source_partition", "source_offset", "reason").collect()
    check_rekeyed(records, out.collect(), rejects, "mkt.feed-by-product")


def test_one_product_with_most_records(spark, work):
    """A topic of three partitions in which one product has nine of ten records, and times go backwards."""
    start = datetime(2026, 3, 2)
    rows = [
        (b"ticker", f'{{"product_id":"{"HOT" if i % 10 else i}","n":{i}}}'.encode(), "mkt.feed", i % 3, i // 3, start + timedelta(seconds=i * 7 % 5000))
        for i in range(6000)
    ]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{work}/records.parquet")
    out = topics.rekey_topic_by_product(spark, work, rejects_path=f"{work}/rejects", partitions=4).collect()
    check_rekeyed(topics.records_table(spark, work).collect(), out, [], "mkt.feed-by-product")


def plain_replay(records, start):
    first = {}
    for r in records:
        if r.timestamp >= start:
            place = (r.topic, r.partition)
            first[place] = min(first.get(place, r.offset), r.offset)
    return [tuple(r) for r in records if r.offset >= first.get((r.topic, r.partition), 1 << 62)]


@pytest.mark.parametrize("start", [datetime(2026, 3, 5), datetime(2020, 1, 1), datetime(2030, 1, 1)])
def test_replay_topic_from_time(spark, start):
    d = data_dir("sf0.01")
    records = topics.records_table(spark, d).collect()
    expect(topics.replay_topic_from_time(spark, d, start=start.replace(tzinfo=timezone.utc)), plain_replay(records, start))


def test_stored_time_index_follows_the_topic(spark, work):
    """The index of a first part of the topic is kept and extended, and the scan is told where to start."""
    records = topics.records_table(spark, data_dir("sf0.01")).repartitionByRange(6, "offset")
    early = records.where("offset < 300")
    early.write.parquet(f"{work}/records.parquet")
    start = datetime(2026, 3, 8, tzinfo=timezone.utc)
    index = f"{work}/index"
    topics.replay_topic_from_time(spark, work, start=start, index_path=index)
    records.where("offset >= 300").write.mode("append").parquet(f"{work}/records.parquet")
    out = topics.replay_topic_from_time(spark, work, start=start, index_path=index)
    expect(out, plain_replay(records.collect(), start.replace(tzinfo=None)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    assert "GreaterThanOrEqual(offset," in out._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    files = out.select(F.input_file_name()).distinct().count()
    assert files < len(out.inputFiles())

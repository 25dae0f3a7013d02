"""Record, consumer-group and tick jobs against DuckDB SQL and Python statements of their rules."""

import json
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from conftest import data_dir
from feedlake.operators.records import require_valid
from feedlake.plans import feed, ticks, topics
from helpers import expect
from rules import micros, strict_loads, NotJson

SCALES = ["odd", "sf0.01"]
TABLES = ["frames", "connections", "feed_requests", "records", "offset_commits", "price_ticks"]

CHECK_SQL = {
    "dedupe_captured_frames": (feed.dedupe_captured_frames, feed.DEDUPE_CAPTURED_FRAMES),
    "capture_seq_gaps": (feed.capture_seq_gaps, feed.CAPTURE_SEQ_GAPS),
    "connection_activity_sessions": (feed.connection_activity_sessions, feed.CONNECTION_ACTIVITY_SESSIONS),
    "dedupe_price_ticks": (ticks.dedupe_price_ticks, ticks.DEDUPE_PRICE_TICKS),
    "consumer_lag": (topics.consumer_lag, topics.CONSUMER_LAG),
    "offset_resets": (topics.offset_resets, topics.OFFSET_RESETS),
    "redelivered_records": (topics.redelivered_records, topics.REDELIVERED_RECORDS),
    "compact_topic_latest_per_key": (topics.compact_topic_latest_per_key, topics.COMPACT_TOPIC_LATEST_PER_KEY),
    "records_per_key_hourly": (topics.records_per_key_hourly, topics.RECORDS_PER_KEY_HOURLY),
    "partition_health": (topics.partition_health, topics.PARTITION_HEALTH),
    "archive_topic_by_day": (topics.archive_topic_by_day, topics.ARCHIVE_TOPIC_BY_DAY),
}


def duck(d):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")  # the SQL must not depend on the session zone
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return con


def _plain(v):
    assert getattr(v, "tzinfo", None) is None, "check SQL must return plain UTC timestamps"
    return v


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CHECK_SQL))
def test_job_matches_check_sql(spark, scale, name):
    job, sql = CHECK_SQL[name]
    d = data_dir(scale)
    df = job(spark, d)
    con = duck(d)
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    expect(df, [tuple(_plain(v) for v in row) for row in res.fetchall()], cols)


def valid_json(b):
    if b is None:
        return False
    try:
        strict_loads(bytes(b).decode("utf-8"))
        return True
    except (UnicodeDecodeError, NotJson):
        return False


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_decode_records(spark, scale):
    d = data_dir(scale)
    rows = topics.records_table(spark, d).collect()
    exp = []
    for r in rows:
        reason = "missing_key" if r.key is None else "invalid_key" if utf8(r.key) is None else None
        if reason is None and not valid_json(r.value):
            reason = "malformed_json"
        exp.append((r.topic, r.partition, r.offset, utf8(r.key), utf8(r.value), reason))
    expect(topics.decode_records(spark, d), exp)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_tick_records(spark, scale):
    from decimal import Decimal
    import re

    d = data_dir(scale)
    exp = []
    for r in topics.records_table(spark, d).collect():
        if r.topic != "mkt.sim-ticks":
            continue
        key = utf8(r.key)
        obj = None
        text = utf8(r.value)
        try:
            v = strict_loads(text) if text is not None else None
            obj = v if isinstance(v, dict) else None
        except NotJson:
            pass
        date = obj.get("date") if obj else None
        date_ok = isinstance(date, (int, float)) and not isinstance(date, bool)
        price = obj.get("price") if obj else None
        price_ok = isinstance(price, str) and re.match(r"^-?[0-9]+(\.[0-9]+)?$", price)
        tick_time = None
        if date_ok:
            from datetime import datetime, timedelta

            us = int(Decimal(json.dumps(date)) * 1_000_000 + Decimal("0.5")) if date >= 0 else None
            tick_time = datetime(1970, 1, 1) + timedelta(microseconds=us)
        p = None
        if price_ok:
            q = Decimal(price).quantize(Decimal("0.00000001"))
            p = q if abs(q) < Decimal(10) ** 10 else None
        reason = (
            "bad_key" if key is None else "bad_json" if obj is None else "bad_date" if not date_ok
            else "bad_price" if p is None else None
        )
        exp.append((r.partition, r.offset, key, tick_time, p, reason))
    expect(topics.decode_tick_records(spark, d), exp)


def test_require_valid_raises_even_when_counting(spark):
    d = data_dir("sf0.01")
    ok = topics.require_valid_records(spark, d, ["mkt.sim-ticks"])
    assert ok.count() == topics.records_table(spark, d).filter("topic = 'mkt.sim-ticks'").count()
    bad = topics.require_valid_records(spark, d, ["mkt.feed"])
    for action in (lambda: bad.count(), lambda: bad.select("offset").collect()):
        with pytest.raises(Exception) as e:
            action()
        assert "invalid record" in str(e.value) and "offset=" in str(e.value)


def test_require_valid_parses_each_value_once(spark, work):
    # Made-up records, some of them broken on purpose.
    rows = [
        (b"k", b'{"a":1}', None), (b"k", b" null ", None), (b"k", b'{"a":1}', None), (b"", b"[]", None),
        (None, b"{}", "missing_key"), (b"\xff", b"{}", "invalid_key"), (b"k", None, "malformed_json"),
        (b"k", b"", "malformed_json"), (b"k", b"\xff", "malformed_json"), (b"k", b'{"a":1} x', "malformed_json"),
    ]
    schema = "key binary, value binary, offset bigint"
    spark.createDataFrame([(k, v, i) for i, (k, v, _) in enumerate(rows)], schema).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    clean = [i for i, r in enumerate(rows) if r[2] is None]
    gate = require_valid(records.filter(F.col("offset").isin(clean)))
    assert gate._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    expect(gate, [(*rows[i][:2], i) for i in clean])
    for i, (_, _, reason) in enumerate(rows):
        if reason is not None:
            with pytest.raises(Exception, match=f"invalid record: offset={i} reason={reason}"):
                require_valid(records.filter(F.col("offset") == i)).count()


def test_archive_round_trip(spark, work):
    d = data_dir("odd")
    out = topics.archive_topic_by_day(spark, d, path=f"{work}/archive")
    src = topics.records_table(spark, d)
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    expect(out, [tuple(r) for r in src.select(*cols).collect()], cols)
    assert all(r.day == r.timestamp.date() for r in out.collect())
    with pytest.raises(AnalysisException):
        topics.archive_topic_by_day(spark, d, path=f"{work}/archive")


def test_resume_group_from_commits(spark, work):
    d = data_dir("sf0.01")
    commits = defaultdict(list)
    for r in spark.read.parquet(f"{d}/offset_commits.parquet").collect():
        if r.group_id == "risk-monitor":
            commits[(r.topic, r.partition)].append((r.committed_at, r.offset))
    group_topics = {t for t, _ in commits}
    exp = []
    for r in topics.records_table(spark, d).collect():
        if r.topic not in group_topics:
            continue
        start = max(commits[(r.topic, r.partition)])[1] if (r.topic, r.partition) in commits else 0
        if r.offset >= start:
            exp.append(("risk-monitor", r.topic, r.partition, r.offset, r.key, r.value, r.timestamp))
    first = topics.resume_group_from_commits(spark, d, "risk-monitor", f"{work}/progress", f"{work}/out1")
    expect(first, exp)
    again = topics.resume_group_from_commits(spark, d, "risk-monitor", f"{work}/progress", f"{work}/out2")
    assert again.count() == 0


def test_publish_price_ticks_round_trip(spark):
    from decimal import Decimal

    d = data_dir("odd")
    src = {r.tick_id: r for r in spark.read.parquet(f"{d}/price_ticks.parquet").collect()}
    out = ticks.publish_price_ticks(spark, d).collect()
    assert len(out) == sum(1 for r in src.values() if r.tick_time is not None and r.price is not None)
    for r in out:
        s = src[r.tick_id]
        v = json.loads(bytes(r.value).decode())
        assert set(v) == {"date", "price"}
        assert bytes(r.key).decode() == s.product_id
        assert int((Decimal(str(v["date"])) * 1_000_000).to_integral_value()) == micros(s.tick_time.replace(tzinfo=None))
        assert isinstance(v["price"], str) and Decimal(v["price"]) == s.price and len(v["price"].split(".")[1]) == 8

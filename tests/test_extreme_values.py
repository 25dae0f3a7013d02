"""Values at the edge of their types: they count exactly, or cost one row its value, never a job."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedlake.operators import book, subscriptions
from feedlake.plans import index, ticks, topics
from feedlake.schemas import RECORDS

FRAMES = "conn_id long, seq long, received_at timestamp, frame string"
NOW = datetime(2026, 3, 2, tzinfo=timezone.utc)


def frames(spark, *texts):
    return spark.createDataFrame([(1, i, NOW, t) for i, t in enumerate(texts, 1)], FRAMES)


def test_books_hold_large_sizes(spark):
    snapshot = (
        '{"type":"snapshot","product_id":"P","sequence":1,"time":"2026-03-02T00:00:00Z",'
        '"bids":[["1.5","100000000000"]],"asks":[["2","123456789.12345679"]]}'
    )
    update = (
        '{"type":"l2update","product_id":"P","sequence":2,"time":"2026-03-02T00:00:01Z","changes":[["buy","1.6","100000000001"]]}'
    )
    df = frames(spark, snapshot, update)
    sizes = {r["size"] for r in book.final_books(df).collect()}
    assert sizes == {Decimal("100000000000"), Decimal("123456789.12345679"), Decimal("100000000001")}
    quote = book.quote_series(df).first()
    assert (quote["best_bid_size"], quote["best_ask_size"]) == (Decimal("100000000001"), Decimal("123456789.12345679"))


def test_event_time_out_of_range_is_null(spark):
    df = frames(spark, '[{"ev":"V","sym":"I:A","val":1,"t":1772409600000000000},{"ev":"V","sym":"I:A","val":2,"t":1772409600000}]')
    assert [r["event_time"] is None for r in index.index_events(df).orderBy("pos").collect()] == [True, False]


def test_tick_date_out_of_range_is_a_bad_date(spark, work):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    rows = [(b"P", b'{"date": %s, "price": "1"}' % d, "mkt.sim-ticks", 0, i, NOW) for i, d in enumerate([b"1e20", b"1772409600.5"])]
    spark.createDataFrame(rows, schema).write.parquet(f"{work}/records.parquet")
    got = topics.decode_tick_records(spark, work).orderBy("offset").collect()
    assert [(r["reason"], r["tick_time"] is None) for r in got] == [("bad_date", True), (None, False)]


def test_request_pairs_without_ansi_mode(spark):
    request = '{"action":"subscribe","params":"I:QXR"}'
    df = spark.createDataFrame([(1, 1, NOW, request), (2, 1, NOW, "{")], "request_id long, conn_id long, sent_at timestamp, request string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = [(r["pairs"], r["reason"]) for r in subscriptions.validate_requests(df).orderBy("request_id").collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == [(1, None), (0, "malformed_json")]


def test_fixed_key_ticks(spark, work):
    rows = [(1, NOW, 0.1), (2, None, 1.0), (3, NOW, float("nan")), (4, NOW, None), (5, NOW, 1e300)]
    spark.createDataFrame(rows, "event_id long, ts timestamp, value double").write.parquet(f"{work}/events.parquet")
    got = {r["event_id"]: r for r in ticks.publish_fixed_key_ticks(spark, work, key="ABC").collect()}
    assert set(got) == {1, 5} and {bytes(r["key"]) for r in got.values()} == {b"ABC"}
    read = F.get_json_object(F.lit(bytes(got[5]["value"]).decode()), "$.price").cast("double")
    assert spark.range(1).select(read).first()[0] == 1e300


def test_a_price_too_large_for_its_column_has_a_reason(spark, work):
    rows = [(b"P", b'{"date": 1, "price": "%s"}' % p, "mkt.sim-ticks", 0, i, NOW) for i, p in enumerate([b"99999999999", b"9999999999.5"])]
    spark.createDataFrame(rows, RECORDS).write.parquet(f"{work}/records.parquet")
    got = topics.decode_tick_records(spark, work).orderBy("offset").collect()
    assert [(r["price"] is None, r["reason"]) for r in got] == [(True, "bad_price"), (False, None)]

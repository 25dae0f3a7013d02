"""How ticks are written, whatever the session's settings."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from conftest import data_dir
from feedlake.operators.ticks import encode_ticks
from feedlake.plans import ticks
from rules import micros


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_small_prices_keep_plain_notation(spark, ansi):
    prices = ["0", "0.00000012", "-0.00000001", "1234567890.5", "41250.12"]
    table = spark.createDataFrame([(datetime(2026, 3, 2, tzinfo=timezone.utc), Decimal(p)) for p in prices], "tick_time timestamp, price decimal(18,8)")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [json.loads(r["frame"])["price"] for r in encode_ticks(table).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == [f"{Decimal(p):.8f}" for p in prices]


def test_event_times_are_utc_in_every_session_zone(spark):
    d = data_dir("sf0.001")
    want = {r["event_id"]: micros(r["ts"]) for r in spark.read.parquet(f"{d}/events.parquet").collect()}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = ticks.publish_fixed_key_ticks(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["event_id"]: round(json.loads(bytes(r["value"]))["date"] * 1_000_000) for r in rows} == want

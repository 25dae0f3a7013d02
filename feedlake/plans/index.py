"""Jobs over the index vendor's array messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.json import (
    as_double,
    as_integer,
    kind_of_text,
    kind_of_variant,
    member,
    string_member,
    with_strict_json,
)
from feedlake.functions.time import utc_floor
from feedlake.operators.joins import broadcast_if_small
from feedlake.sources.tables import read_table


# Years 1 to 9999; a number outside them isn't in milliseconds.
EARLIEST_MILLI = -62_135_596_800_000
LATEST_MILLI = 253_402_300_799_999


def index_events(frames: DataFrame) -> DataFrame:
    """One row per object element of each frame that is exactly one JSON array."""
    parsed = with_strict_json(frames, "frame", "payload")
    arrays = parsed.filter(kind_of_text(F.col("frame"), F.col("payload")) == "array")
    el = arrays.select(
        "conn_id", "seq", "received_at",
        F.posexplode(F.try_variant_get(F.col("payload"), "$", "array<variant>")).alias("pos", "el"),
    )
    el = el.filter(kind_of_variant(F.col("el")) == "object")
    millis = as_integer(member(F.col("el"), "t"))
    return el.select(
        "conn_id",
        "seq",
        "received_at",
        F.col("pos").cast("int").alias("pos"),
        string_member(F.col("el"), "ev").alias("ev"),
        string_member(F.col("el"), "sym").alias("sym"),
        string_member(F.col("el"), "status").alias("status"),
        as_double(member(F.col("el"), "val")).alias("val"),
        F.timestamp_millis(F.when(millis.between(EARLIEST_MILLI, LATEST_MILLI), millis)).alias("event_time"),
    )


def index_feed_events(spark: SparkSession, data_dir: str, vendor: str = "quill") -> DataFrame:
    """Events of the index vendor's connections, one row per object in each array frame."""
    conns = read_table(spark, data_dir, "connections").filter(F.col("vendor") == vendor).select("conn_id")
    frames = read_table(spark, data_dir, "frames").join(broadcast_if_small(conns), "conn_id", "left_semi")
    return index_events(frames)


def index_minute_bars(spark: SparkSession, data_dir: str, vendor: str = "quill") -> DataFrame:
    """First, last, low and high value per index symbol and UTC minute."""
    ev = index_feed_events(spark, data_dir, vendor)
    ev = ev.filter(
        (F.col("ev") == "V") & F.col("sym").isNotNull() & F.col("val").isNotNull() & F.col("event_time").isNotNull()
    ).distinct()
    order = F.struct("event_time", "conn_id", "seq", "pos")
    return ev.groupBy("sym", utc_floor(F.col("event_time"), "minute").alias("minute")).agg(
        F.min_by("val", order).alias("first"),
        F.max_by("val", order).alias("last"),
        F.min("val").alias("low"),
        F.max("val").alias("high"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("conn_id").alias("connections"),
    )

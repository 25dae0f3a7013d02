"""Jobs over stored price ticks: deduplication and publishing as tick records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from feedlake.functions.text import utf8_bytes
from feedlake.operators.ticks import encode_ticks, key_by_literal
from feedlake.session import scratch_dir
from feedlake.sources.tables import read_table, table_path
from feedlake.sources.topics import TopicStore, published_columns, read_topic, write_topic


def dedupe_price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (product_id, tick_time, price), NULL equal to NULL, with the smallest tick_id."""
    t = read_table(spark, data_dir, "price_ticks")
    return t.groupBy("product_id", "tick_time", "price").agg(
        F.min("tick_id").alias("tick_id"), F.count(F.lit(1)).alias("copies")
    ).select("tick_id", "product_id", "tick_time", "price", "copies")


def publish_price_ticks(
    spark: SparkSession,
    data_dir: str,
    topic: str = "mkt.sim-ticks",
    store: TopicStore | None = None,
    key: str | None = None,
) -> DataFrame:
    """Append each tick with a time and a price to a topic as a JSON tick record.

    Records are keyed by the product id exactly as stored, or by the fixed
    ``key`` when one is given.
    """
    store = store or TopicStore.parquet(f"{scratch_dir(spark, 'ticks')}/topics")
    t = read_table(spark, data_dir, "price_ticks").filter(F.col("tick_time").isNotNull() & F.col("price").isNotNull())
    t = t.withColumn("key", F.col("product_id")) if key is None else key_by_literal(t, key)
    recs = encode_ticks(t).select(
        "tick_id",
        utf8_bytes(F.col("key")).alias("key"),
        utf8_bytes(F.col("frame")).alias("value"),
        F.lit(topic).alias("topic"),
    )
    write_topic(recs, store, topic)
    return read_topic(spark, store, [topic]).select(*published_columns(store, ["tick_id", "key", "value", "topic"]))


def publish_fixed_key_ticks(
    spark: SparkSession,
    data_dir: str,
    key: str = "BTC-USD",
    topic: str = "mkt.sim-ticks",
    store: TopicStore | None = None,
) -> DataFrame:
    """Append the price series in ``events`` (ts, value), which names no product, to a topic under one key.

    Rows without a time or a finite value are not published.
    """
    store = store or TopicStore.parquet(f"{scratch_dir(spark, 'fixed-key-ticks')}/topics")
    finite = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") < float("inf"))
    t = spark.read.parquet(table_path(data_dir, "events"))
    ts = F.col("ts")
    if isinstance(t.schema["ts"].dataType, TimestampNTZType):  # times without a zone are in UTC, not in the session's zone
        ts = F.concat(ts.cast("string"), F.lit("Z"))
    t = t.select("event_id", ts.cast("timestamp").alias("tick_time"), F.col("value").cast("double").alias("price"))
    recs = encode_ticks(key_by_literal(t.filter(F.col("tick_time").isNotNull() & finite), key)).select(
        F.col("event_id").cast("long"),
        utf8_bytes(F.col("key")).alias("key"),
        utf8_bytes(F.col("frame")).alias("value"),
        F.lit(topic).alias("topic"),
    )
    write_topic(recs, store, topic)
    return read_topic(spark, store, [topic]).select(*published_columns(store, ["event_id", "key", "value", "topic"]))


# Check SQL (DuckDB, tables registered as views under their names).
DEDUPE_PRICE_TICKS = """
SELECT min(tick_id) AS tick_id, product_id, tick_time AT TIME ZONE 'UTC' AS tick_time, price, count(*) AS copies
FROM price_ticks GROUP BY product_id, tick_time, price
"""

"""Broadcasts bounded by bytes, and the columns that a topic store gives back."""

from pyspark.sql import functions as F

from feedlake.operators.joins import broadcast_if_small
from feedlake.sources.topics import TopicStore, published_columns


def is_broadcast(df):
    return "broadcast" in df._jdf.queryExecution().logical().toString().lower()


def test_broadcast_is_bounded_by_bytes(spark):
    few_long = spark.range(10).select("id", F.repeat(F.lit("x"), 10_000).alias("text"), F.array(F.lit("a")).alias("list"))
    assert is_broadcast(broadcast_if_small(few_long, max_bytes=200_000))
    assert not is_broadcast(broadcast_if_small(few_long, max_bytes=50_000))
    assert is_broadcast(broadcast_if_small(few_long.limit(0), max_bytes=0))


def test_a_broker_returns_its_own_positions():
    own = ["key", "value", "topic", "conn_id", "seq"]
    assert published_columns(TopicStore.parquet("/topics"), own) == own
    assert published_columns(TopicStore.kafka("broker:9092"), own) == ["key", "value", "topic", "partition", "offset", "timestamp"]

"""Declared schemas of the tables the jobs read and write.

Scans always use these instead of inferring, so text and timestamps keep
their exact values and a missing file never changes the column types.
"""

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FRAMES = StructType(
    [
        StructField("conn_id", LongType()),
        StructField("seq", LongType()),
        StructField("received_at", TimestampType()),
        StructField("frame", StringType()),
    ]
)

CONNECTIONS = StructType(
    [
        StructField("conn_id", LongType()),
        StructField("vendor", StringType()),
        StructField("endpoint", StringType()),
        StructField("opened_at", TimestampType()),
        StructField("closed_at", TimestampType()),
        StructField("close_code", IntegerType()),
        StructField("close_reason", StringType()),
    ]
)

FEED_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("conn_id", LongType()),
        StructField("sent_at", TimestampType()),
        StructField("request", StringType()),
    ]
)

# Column layout of Spark's Kafka source, so jobs run on either store.
RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

OFFSET_COMMITS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

PRICE_TICKS = StructType(
    [
        StructField("tick_id", LongType()),
        StructField("product_id", StringType()),
        StructField("tick_time", TimestampType()),
        StructField("price", DecimalType(18, 8)),
    ]
)

# Records a feed ingest appends to a topic: the keyed message plus the
# capture position it came from.
FEED_TOPIC = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("conn_id", LongType()),
        StructField("seq", LongType()),
        StructField("received_at", TimestampType()),
    ]
)

TABLES = {
    "frames": FRAMES,
    "connections": CONNECTIONS,
    "feed_requests": FEED_REQUESTS,
    "records": RECORDS,
    "offset_commits": OFFSET_COMMITS,
    "price_ticks": PRICE_TICKS,
}

"""Jobs over client subscription requests and the feed they select."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import millis_between
from feedlake.operators import messages as msg
from feedlake.operators import subscriptions as subs
from feedlake.operators.ordered import ordered_scan
from feedlake.operators.records import encode_records
from feedlake.plans.feed import FRAME_COLUMNS, frames_table
from feedlake.schemas import FEED_TOPIC
from feedlake.session import scratch_dir
from feedlake.sources.tables import read_table
from feedlake.sources.topics import TopicStore, published_columns, read_topic, write_rejects, write_topic


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_requests")


def expand_channel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue subscribe requests of both shapes as one row per channel and product."""
    return subs.expand_channel_requests(requests_table(spark, data_dir))


def expand_action_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe actions as one row per symbol; authentication requests contribute nothing."""
    return subs.expand_action_requests(requests_table(spark, data_dir))


def connection_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and product pairs each connection asked for, when first and how often."""
    return subs.connection_subscriptions(requests_table(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every request with its kind, pair count and the reason it would subscribe to nothing.

    Requests with a reason also go to a quarantine, partitioned by reason, with their credentials removed.
    """
    requests = requests_table(spark, data_dir)
    judged = subs.validate_requests(requests)
    bad = subs.redact_credentials(requests).join(judged.where("reason is not null").select("request_id", "reason"), "request_id")
    write_rejects(bad, quarantine_path or f"{scratch_dir(spark, 'requests')}/quarantine")
    return judged


def redact_request_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with every authentication credential removed."""
    return subs.redact_credentials(requests_table(spark, data_dir))


def ingest_subscribed_feed(
    spark: SparkSession,
    data_dir: str,
    topic: str = "mkt.feed",
    store: TopicStore | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Ingest only messages a connection subscribed to, plus unscoped ones; keep all rejects.

    As in ``ingest_frames``, each of the two writes reads and parses the frames on its own.
    """
    base = scratch_dir(spark, "ingest-subscribed")
    store = store or TopicStore.parquet(f"{base}/topics")
    rejects_path = rejects_path or f"{base}/rejects"
    pairs = subs.subscription_pairs(requests_table(spark, data_dir))
    classified = msg.classify_frames(frames_table(spark, data_dir))
    classified = classified.withColumn("channel", msg.channel_of(F.col("key"))).withColumn(
        "product_id", msg.product_of(F.col("payload"))
    )
    classified = classified.select(*FRAME_COLUMNS, "key", "reason", "channel", "product_id")
    accepted, rejected = msg.split_rejects(classified)
    selected = subs.filter_subscribed(
        accepted, pairs, keep_unscoped=True, channel=F.col("channel"), product=F.col("product_id")
    )
    write_topic(encode_records(selected, topic), store, topic)
    write_rejects(rejected.select(*FRAME_COLUMNS, "reason"), rejects_path)
    return read_topic(spark, store, [topic]).select(*published_columns(store, FEED_TOPIC.names))


def subscription_acknowledgements(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the venue first confirmed each channel and product after it was asked for, if ever.

    Requests and confirmations of a pair are put in one order, latest first; the last confirmation met before a request is
    then the first one after it in time. A pair that is confirmed very often is scanned in spans of time.
    """
    asked = subs.expand_channel_requests(requests_table(spark, data_dir))
    confirmed = subs.confirmed_pairs(msg.accepted_messages(frames_table(spark, data_dir), types=("subscriptions",)))
    pair = ["conn_id", "channel", "product_id"]
    both = asked.select(*pair, "request_id", F.col("sent_at").alias("at"), F.lit(None).cast("timestamp").alias("acked_at"), F.lit(1).alias("side"))
    answers = confirmed.select(*pair, F.lit(0).cast("long").alias("request_id"), F.col("received_at").alias("at"), F.col("received_at").alias("acked_at"), F.lit(0).alias("side"))
    both = both.unionByName(answers.distinct()).withColumn("before", -F.unix_micros("at"))
    hour = F.floor(F.col("before") / F.lit(3_600_000_000))
    found = ordered_scan(both, pair, ["before", "side", "request_id"], hour, last_value={"first_ack": ("acked_at", True)})
    return found.where("side = 1").select(
        "request_id", *pair, F.col("at").alias("sent_at"), F.col("first_ack").alias("acked_at"),
        millis_between(F.col("first_ack"), F.col("at")).alias("wait_ms"),
    )


def unsubscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages naming a product that their connection never subscribed to on that channel."""
    pairs = subs.subscription_pairs(requests_table(spark, data_dir))
    acc = msg.accepted_messages(frames_table(spark, data_dir)).select("conn_id", "seq", "received_at", "key", "payload")
    m = subs.with_subscription_match(acc, pairs).filter(F.col("product_id").isNotNull() & ~F.col("subscribed"))
    m = m.select("conn_id", "seq", "received_at", F.col("key").alias("msg_type"), "channel", "product_id")
    return msg.distinct_captures(m)


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subscribed (connection, channel, product): messages received and first/last arrival."""
    wanted = subs.connection_subscriptions(requests_table(spark, data_dir)).filter(F.col("channel").isNotNull())
    acc = msg.accepted_messages(frames_table(spark, data_dir))
    m = acc.select(
        "conn_id", "seq", "received_at",
        msg.channel_of(F.col("key")).alias("channel"),
        msg.product_of(F.col("payload")).alias("product_id"),
    ).filter(F.col("channel").isNotNull() & F.col("product_id").isNotNull())
    m = msg.distinct_captures(m)
    got = m.groupBy("conn_id", "channel", "product_id").agg(
        F.count(F.lit(1)).alias("received"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    j = wanted.join(got, ["conn_id", "channel", "product_id"], "left")
    return j.select(
        "conn_id", "channel", "product_id",
        F.coalesce(F.col("received"), F.lit(0).cast("long")).alias("received"), "first_at", "last_at",
    )

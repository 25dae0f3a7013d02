"""Streaming feed ingest: frames files in, keyed records and rejects out.

Two queries read the same frames source: one appends accepted records to
the topic, one appends rejects.  Each has its own checkpoint, so a restart
resumes both without loss or repeats; both parse the input, which is the
price of not writing the two outputs from one non-idempotent callback.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators import messages as msg
from feedlake.operators.records import encode_records
from feedlake.operators.subscriptions import filter_subscribed
from feedlake.schemas import FRAMES
from feedlake.sources.frames import read_frames
from feedlake.sources.topics import TopicStore, stream_rejects, stream_to_topic

FRAME_COLUMNS = [f.name for f in FRAMES.fields]


def start_ingest(
    spark: SparkSession,
    source: str,
    store: TopicStore,
    topic: str,
    topic_checkpoint: str,
    rejects_path: str,
    rejects_checkpoint: str,
    format: str = "parquet",
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    subscriptions: DataFrame | None = None,
    keep_unscoped: bool = True,
) -> list[StreamingQuery]:
    """Start the topic query and the rejects query over frames arriving under ``source``.

    With ``subscriptions`` (a static table of conn_id, channel, product_id
    pairs) only messages a connection asked for reach the topic, plus those
    naming no product when ``keep_unscoped``; rejects are kept either way.
    """
    frames = read_frames(spark, source, format=format, streaming=True, max_files_per_trigger=max_files_per_trigger)
    # Only the choice by subscriptions looks into the messages.
    accepted, rejected = msg.split_rejects(msg.classify_frames(frames, payload=subscriptions is not None))
    if subscriptions is not None:
        accepted = filter_subscribed(accepted, subscriptions, keep_unscoped)
    topic_q = stream_to_topic(encode_records(accepted, topic), store, topic, topic_checkpoint, trigger).start()
    try:
        rejects_q = stream_rejects(rejected.select(*FRAME_COLUMNS, "reason"), rejects_path, rejects_checkpoint, trigger).start()
    except Exception:
        topic_q.stop()
        raise
    return [topic_q, rejects_q]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries that stop by themselves (availableNow); re-raise the first failure."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()

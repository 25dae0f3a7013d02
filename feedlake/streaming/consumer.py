"""Consumers of topics: strict group consumption and one-off replay.

A group's progress is its streaming checkpoint.  A micro-batch's rows are
committed to the sink before the batch is marked done, so progress is
stored after the work, as a consumer that acknowledges after handling
each record would; a crash in between repeats the batch, never skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.operators.records import list_records, require_valid
from feedlake.sources.topics import TopicStore, bind_sink, read_topic

AVAILABLE_NOW = {"availableNow": True}


def group_checkpoint(groups_root: str, group: str) -> str:
    return f"{groups_root.rstrip('/')}/{group}"


def start_consumer(
    spark: SparkSession,
    store: TopicStore,
    topics: list[str],
    group: str,
    sink: str,
    groups_root: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Consume ``topics`` as ``group`` into ``sink``, failing on a record that does not decode.

    A new group starts at the earliest record; an existing group resumes
    after the last batch it committed.
    """
    checkpoint = group_checkpoint(groups_root, group)
    src = read_topic(spark, store, topics, streaming=True, max_files_per_trigger=max_files_per_trigger)
    rows = list_records(require_valid(src))
    bind_sink(spark, sink, checkpoint)
    return (
        rows.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def consume_available(
    spark: SparkSession, store: TopicStore, topics: list[str], group: str, sink: str, groups_root: str
) -> DataFrame:
    """Consume everything present now as ``group``; return the group's sink contents."""
    q = start_consumer(spark, store, topics, group, sink, groups_root)
    q.awaitTermination()
    return spark.read.schema(list_records(read_topic(spark, store, topics)).schema).parquet(sink)


def replay_topics(
    spark: SparkSession, store: TopicStore, topics: list[str], sink: str, checkpoint: str
) -> DataFrame:
    """Copy every record of ``topics`` from the earliest one into a fresh sink; stop when caught up."""
    src = read_topic(spark, store, topics, streaming=True)
    bind_sink(spark, sink, checkpoint)
    q = (
        src.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(src.schema).parquet(sink)

"""Topic stores: append keyed records, read them back, and keep reject tables.

A store is either Kafka (``TopicStore.kafka``) or a folder of Parquet topics
(``TopicStore.parquet``), one sub-folder per topic.  Parquet topics hold
``key``, ``value`` and ``topic`` plus whatever position columns the writer
had (``partition``/``offset``/``timestamp`` for broker records,
``conn_id``/``seq``/``received_at`` for ingested frames).

A Parquet folder written by a streaming query belongs to that query's
checkpoint.  Appending to it from another checkpoint or from a batch job
would silently lose rows for readers, so both are refused here.  Reading
several such folders in one scan would ignore their commit logs, so each
topic is read on its own and the results are combined.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from feedlake.schemas import RECORDS
from feedlake.sources import fs

OWNER_FILE = "_feedlake_checkpoint"


@dataclass(frozen=True)
class TopicStore:
    format: str
    location: str
    options: dict = field(default_factory=dict)

    @staticmethod
    def parquet(path: str) -> "TopicStore":
        return TopicStore("parquet", path.rstrip("/"))

    @staticmethod
    def kafka(bootstrap_servers: str, **options) -> "TopicStore":
        return TopicStore("kafka", bootstrap_servers, dict(options))

    def topic_path(self, topic: str) -> str:
        if self.format != "parquet":
            raise ValueError("only Parquet stores have topic folders")
        return f"{self.location}/{topic}"


def published_columns(store: TopicStore, columns: list[str]) -> list[str]:
    """Columns to return for records published to ``store``.

    A Parquet store keeps the writer's own ``columns``, such as where a record came
    from. A broker keeps none but key and value, and adds its own positions.
    """
    return [f.name for f in RECORDS.fields] if store.format == "kafka" else columns


def _kafka_options(store: TopicStore) -> dict:
    opts = {"kafka.bootstrap.servers": store.location}
    opts.update(store.options)
    return opts


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/_spark_metadata")


def bind_sink(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Record that ``sink`` belongs to ``checkpoint``; fail if it belongs to another.

    A file sink started from a new checkpoint skips batch ids it has already
    seen and silently drops their rows, so a sink keeps one owner.
    """
    owner = f"{sink}/{OWNER_FILE}"
    mine = fs.qualified(spark, checkpoint)
    if fs.exists(spark, owner):
        theirs = fs.read_text(spark, owner).strip()
        if theirs != mine:
            raise RuntimeError(f"sink {sink} belongs to checkpoint {theirs}, not {mine}")
        return
    if is_stream_sink(spark, sink):
        raise RuntimeError(f"sink {sink} was written by a streaming query with an unknown checkpoint")
    if any(not n.startswith(("_", ".")) for n in fs.list_names(spark, sink)):
        # A file sink reads back only the files in its own log, so rows a
        # batch job wrote here before would silently disappear for readers.
        raise RuntimeError(f"sink {sink} already holds rows written outside a streaming query")
    fs.write_text(spark, owner, mine)


def write_topic(records: DataFrame, store: TopicStore, topic: str | None = None) -> None:
    """Append records (``key``, ``value`` and optional position columns) to a topic (batch). Kafka gets ``headers``, too.

    ``topic`` names the destination; without it each row's ``topic`` column is used (Kafka only).
    """
    spark = records.sparkSession
    if store.format == "kafka":
        cols = ["key", "value"] + (["topic"] if topic is None else []) + (["headers"] if "headers" in records.columns else [])
        writer = records.select(*cols).write.format("kafka").options(**_kafka_options(store))
        if topic is not None:
            writer = writer.option("topic", topic)
        writer.save()
        return
    if topic is None:
        raise ValueError("a Parquet store needs the topic name")
    path = store.topic_path(topic)
    if is_stream_sink(spark, path):
        raise RuntimeError(f"topic folder {path} belongs to a streaming query; append through it")
    records.write.mode("append").parquet(path)


def stream_to_topic(
    records: DataFrame, store: TopicStore, topic: str, checkpoint: str, trigger: dict | None = None
) -> DataStreamWriter:
    """Writer appending a streaming DataFrame to a topic under its own checkpoint."""
    spark = records.sparkSession
    writer = records.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if store.format == "kafka":
        return writer.format("kafka").options(**_kafka_options(store)).option("topic", topic)
    path = store.topic_path(topic)
    bind_sink(spark, path, checkpoint)
    return writer.format("parquet").option("path", path)


def read_topic(
    spark: SparkSession,
    store: TopicStore,
    topics: list[str],
    streaming: bool = False,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Records of the named topics, each topic scanned on its own and combined by name.

    Topics that are not named are not read.  Kafka sources start at
    ``starting_offsets`` (earliest by default, unlike Spark's streaming default).
    A topic without a folder yet has no records; they will have the columns of a broker's records.
    """
    if store.format == "kafka":
        reader = spark.readStream if streaming else spark.read
        return (
            reader.format("kafka")
            .options(**_kafka_options(store))
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", starting_offsets)
            .load()
            .select(*published_columns(store, []))
        )
    parts = []
    for topic in topics:
        path = store.topic_path(topic)
        if not any(not name.startswith(("_", ".")) for name in fs.list_names(spark, path)):
            fs.make_dir(spark, path)
            schema = RECORDS
        else:
            schema = spark.read.parquet(path).schema
        if streaming:
            reader = spark.readStream.schema(schema)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
            parts.append(reader.parquet(path))
        else:
            parts.append(spark.read.schema(schema).parquet(path))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Append rejected rows to a Parquet table partitioned by ``reason`` (batch)."""
    spark = rejects.sparkSession
    if is_stream_sink(spark, path):
        raise RuntimeError(f"reject folder {path} belongs to a streaming query")
    rejects.write.mode("append").partitionBy("reason").parquet(path)


def stream_rejects(rejects: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> DataStreamWriter:
    """Writer appending streaming rejects, partitioned by ``reason``, under their own checkpoint."""
    bind_sink(rejects.sparkSession, path, checkpoint)
    writer = rejects.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.format("parquet").partitionBy("reason").option("path", path)

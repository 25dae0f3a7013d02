"""Jobs over topic records and consumer-group progress.

Records use the column layout of Spark's Kafka source (key, value, topic,
partition, offset, timestamp), so these jobs run on a Kafka scan as well
as on the stored ``records`` table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.json import is_number, kind_of_variant, member, plain_decimal_pattern
from feedlake.functions.text import utf8_text
from feedlake.functions.time import utc_date, utc_floor
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.messages import decode_frames as decode_messages
from feedlake.operators.messages import key_by_field
from feedlake.operators.ordered import integer_bucket, ordered_scan, time_bucket
from feedlake.operators.positions import assign_offsets, records_from, starting_offsets, time_index, with_turn
from feedlake.operators.records import decode_records as decode_record_columns
from feedlake.operators.records import require_valid
from pyspark.sql.types import DateType, StructField, StructType

from feedlake.schemas import OFFSET_COMMITS, RECORDS
from feedlake.session import materialize, scratch_dir
from feedlake.sources import fs
from feedlake.sources.tables import read_table
from feedlake.sources.topics import TopicStore, published_columns, read_topic, write_rejects, write_topic

RECORD_COLUMNS = [f.name for f in RECORDS.fields]


def records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "records")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tolerant decode of every record: key and value text plus the reason a strict consumer would stop."""
    d = decode_record_columns(records_table(spark, data_dir))
    return d.select("topic", "partition", "offset", "key_text", "value_text", "reason")


# Years 1 to 9999, the times that a TIMESTAMP should hold.
EARLIEST_SECOND = -62_135_596_800
LATEST_SECOND = 253_402_300_799


def decode_tick_records(spark: SparkSession, data_dir: str, topic: str = "mkt.sim-ticks") -> DataFrame:
    """Typed product, time and price of each simulated tick record, with the first decoding problem."""
    r = records_table(spark, data_dir).filter(F.col("topic") == topic)
    d = decode_record_columns(r)
    obj = F.when(kind_of_variant(F.col("payload")) == "object", F.col("payload"))
    d = d.withColumn("obj", obj)
    date = member(F.col("obj"), "date")
    price = member(F.col("obj"), "price")
    price_text = F.when(F.schema_of_variant(price) == "STRING", F.try_variant_get(price, "$", "string"))
    price_value = F.when(price_text.rlike(plain_decimal_pattern(None)), price_text.try_cast("decimal(18,8)"))
    seconds = F.try_variant_get(date, "$", "decimal(38,12)")
    micros = F.when(
        seconds.between(EARLIEST_SECOND, LATEST_SECOND), F.round(seconds.cast("decimal(24,12)") * F.lit(1_000_000), 0).cast("long")
    )
    d = d.select(
        "partition",
        "offset",
        F.col("key_text").alias("product_id"),
        F.when(is_number(date), F.timestamp_micros(micros)).alias("tick_time"),
        price_value.alias("price"),
        F.when(F.col("key_text").isNull(), F.lit("bad_key"))
        .when(F.col("obj").isNull(), F.lit("bad_json"))
        .when(~is_number(date) | micros.isNull(), F.lit("bad_date"))
        .when(price_value.isNull(), F.lit("bad_price"))
        .alias("reason"),
    )
    return d


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: size, key spread, offset holes and timestamps that go backwards."""
    r = records_table(spark, data_dir)
    scanned = ordered_scan(
        r.select("topic", "partition", "offset", "timestamp"),
        ["topic", "partition"],
        ["offset"],
        integer_bucket("offset", 1 << 16),
        prefix_max={"max_prior_ts": ("timestamp", False)},
    )
    regress = scanned.groupBy("topic", "partition").agg(
        F.sum((F.col("timestamp") < F.col("max_prior_ts")).cast("long")).alias("ts_regressions"),
        F.count_distinct("offset").alias("distinct_offsets"),
    )
    per_key = r.groupBy("topic", "partition", "key").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("first"),
        F.max("offset").alias("last"),
        F.sum(F.col("value").isNull().cast("long")).alias("nulls"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"),
    )
    stats = per_key.groupBy("topic", "partition").agg(
        F.sum("n").alias("records"),
        F.min("first").alias("min_offset"),
        F.max("last").alias("max_offset"),
        F.count("key").alias("distinct_keys"),
        F.sum(F.when(F.col("key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
        F.sum("nulls").alias("null_values"),
        F.min("earliest").alias("min_ts"),
        F.max("latest").alias("max_ts"),
    )
    return stats.join(regress, ["topic", "partition"]).select(
        "topic",
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        "distinct_keys",
        "null_keys",
        "null_values",
        "min_ts",
        "max_ts",
        F.coalesce(F.col("ts_regressions"), F.lit(0)).cast("long").alias("ts_regressions"),
    )


def records_per_key_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and value bytes per topic, raw key and UTC hour, with the key's share of the hour."""
    r = records_table(spark, data_dir)
    per = r.groupBy("topic", "key", utc_floor(F.col("timestamp"), "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.coalesce(F.length(F.col("value")), F.lit(0)).cast("long")), F.lit(0)).alias("value_bytes"),
    )
    total = F.sum("records").over(Window.partitionBy("topic", "hour"))
    return per.select("topic", "key", "hour", "records", "value_bytes", (F.col("records") / total).alias("share"))


def redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key and value bytes already appeared at a smaller offset of the same partition.

    Bytes are compared by their SHA-256 digests, so no record value is shuffled. A NULL has an empty digest.
    """
    digest = lambda column: F.coalesce(F.sha2(column, 256), F.lit("")).alias(f"{column}_digest")
    r = records_table(spark, data_dir).select("topic", "partition", digest("key"), digest("value"), "offset", "timestamp")
    r = materialize(r, "record-digests")
    same = ["topic", "partition", "key_digest", "value_digest"]
    firsts = r.groupBy(*same).agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
    firsts = firsts.filter(F.col("last_offset") > F.col("first_offset"))
    j = r.join(firsts, same).filter(F.col("offset") > F.col("first_offset"))
    return j.select("topic", "partition", "offset", "first_offset", "timestamp")


def compact_topic_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-compacted view: latest record per (topic, partition, key bytes); tombstones remove the key."""
    r = records_table(spark, data_dir).filter(F.col("key").isNotNull())
    latest = r.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("w")
    )
    return latest.filter(F.col("w.value").isNotNull()).select(
        "topic", "partition", "key", F.col("w.offset").alias("offset"), F.col("w.value").alias("value"),
        F.col("w.timestamp").alias("timestamp"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Latest commit (largest committed_at) per (group_id, topic, partition)."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", "committed_at").alias("committed"), F.max("committed_at").alias("last_commit_at")
    )


def end_offsets(records: DataFrame) -> DataFrame:
    """One past the largest offset per (topic, partition)."""
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's latest commit is behind the end of each partition it committed on."""
    commits = latest_commits(read_table(spark, data_dir, "offset_commits"))
    ends = end_offsets(records_table(spark, data_dir))
    j = commits.join(ends, ["topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0).cast("long"))
    return j.select(
        "group_id", "topic", "partition", "committed", "last_commit_at", end.alias("end_offset"),
        (end - F.col("committed")).alias("lag"),
    )


def offset_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a group backwards on a partition: records will be read again."""
    commits = read_table(spark, data_dir, "offset_commits")
    scanned = ordered_scan(
        commits,
        ["group_id", "topic", "partition"],
        ["committed_at"],
        time_bucket("committed_at", 86_400),
        prev=["offset"],
    )
    resets = scanned.filter(F.col("offset") < F.col("prev_offset"))
    return resets.select(
        "group_id", "topic", "partition", "committed_at", "offset", "prev_offset",
        (F.col("prev_offset") - F.col("offset")).alias("rewind"),
    )


def resume_group_from_commits(
    spark: SparkSession,
    data_dir: str,
    group: str = "risk-monitor",
    progress_path: str | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Records a group has not consumed yet, from its latest commit per partition; then commit past them.

    Stored commits come from ``offset_commits`` plus the progress this job
    appended to ``progress_path`` on earlier runs.  A partition without a
    commit starts at offset 0.  The emitted rows are written to ``sink``
    first, and the new progress (one past the last emitted offset) is
    appended afterwards, so a crash in between repeats rows rather than
    losing them.
    """
    base = None
    if progress_path is None or sink is None:
        base = scratch_dir(spark, f"resume-{group}")
    progress_path = progress_path or f"{base}/progress"
    sink = sink or f"{base}/out"
    commits = read_table(spark, data_dir, "offset_commits")
    if fs.exists(spark, progress_path):
        commits = commits.unionByName(spark.read.schema(OFFSET_COMMITS).parquet(progress_path))
    commits = commits.filter(F.col("group_id") == group)
    starts = latest_commits(commits).select("topic", "partition", F.col("committed").alias("start"))
    topics = commits.select("topic").distinct()
    recs = records_table(spark, data_dir).join(topics, "topic", "left_semi")
    pending = recs.join(broadcast_if_small(starts), ["topic", "partition"], "left").filter(
        F.col("offset") >= F.coalesce(F.col("start"), F.lit(0).cast("long"))
    )
    out = pending.select(F.lit(group).alias("group_id"), "topic", "partition", "offset", "key", "value", "timestamp")
    out = materialize(out, f"resumed-{group}")
    out.write.mode("append").parquet(sink)
    latest = commits.agg(F.max("committed_at").alias("t")).collect()[0]["t"]
    now = F.current_timestamp()
    if latest is not None:
        now = F.greatest(now, F.lit(latest) + F.expr("INTERVAL 1 MICROSECOND"))
    progress = out.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    progress.select(F.lit(group).alias("group_id"), "topic", "partition", "offset", now.alias("committed_at")).write.mode(
        "append"
    ).parquet(progress_path)
    return out


def rekey_topic_by_product(
    spark: SparkSession,
    data_dir: str,
    source: str = "mkt.feed",
    target: str = "mkt.feed-by-product",
    partitions: int = 12,
    store: TopicStore | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Copy a topic keyed by message type into one keyed by product, with each product's records in order.

    Positions are worked out on narrow rows; values are shuffled once, to meet their new position. Records without a
    product go to the rejects with the reason.
    """
    base = scratch_dir(spark, "rekey")
    store = store or TopicStore.parquet(f"{base}/topics")
    records = records_table(spark, data_dir).where(F.col("topic") == source)
    records = records.select("value", "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    place = ["source_partition", "source_offset"]
    judged = key_by_field(decode_messages(records.withColumn("text", utf8_text(F.col("value"))), "text"), "product_id")
    judged = materialize(judged.select(*place, "timestamp", "key", "reason"), "product-keys")
    turns = with_turn(judged, ["source_partition"], "source_offset")
    moved = assign_offsets(turns.where("reason is null").drop("timestamp", "reason"), place, partitions)
    out = records.join(moved, place).select(
        F.lit(target).alias("topic"), "partition", "offset", F.col("key").cast("binary").alias("key"), "value", "timestamp", *place
    )
    write_topic(out, store, target)
    write_rejects(judged.where("reason is not null").select(*place, "reason"), rejects_path or f"{base}/rejects")
    return read_topic(spark, store, [target]).select(*published_columns(store, out.columns))


def replay_topic_from_time(
    spark: SparkSession,
    data_dir: str,
    topics: list[str] | None = None,
    start: datetime = datetime(2026, 3, 5, tzinfo=timezone.utc),
    index_path: str | None = None,
) -> DataFrame:
    """Everything from the first record at or after ``start`` on, in each partition of the named topics.

    Timestamps may go backwards, so later records are returned whatever their time. ``index_path`` names a stored time index
    of the topics; it is written there if there is none yet. Runs of offsets that have grown since then
    are indexed anew, and those before them are not read again.
    """
    topics = topics or ["mkt.feed", "mkt.sim-ticks"]
    records = records_table(spark, data_dir).where(F.col("topic").isin(topics))
    index_path = index_path or f"{scratch_dir(spark, 'time-index')}/index"
    if fs.exists(spark, index_path):
        known = spark.read.parquet(index_path)
        ends = known.groupBy("topic", "partition").agg(F.max("first_offset").alias("from"))
        fresh = records.join(broadcast_if_small(ends), ["topic", "partition"], "left").where(
            F.col("offset") >= F.coalesce("from", F.lit(0))
        )
        time_index(fresh).write.mode("append").parquet(index_path)
    else:
        time_index(records).write.parquet(index_path)
    starts = starting_offsets(records, spark.read.parquet(index_path), start)
    return records_from(records, starts).select(*RECORD_COLUMNS)


def archive_topic_by_day(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Copy every record into Parquet partitioned by topic and UTC day; return the archive's rows."""
    path = path or f"{scratch_dir(spark, 'archive')}/records"
    r = records_table(spark, data_dir).withColumn("day", utc_date(F.col("timestamp")))
    r.write.mode("errorifexists").partitionBy("topic", "day").parquet(path)
    schema = StructType([*RECORDS.fields, StructField("day", DateType())])
    back = spark.read.schema(schema).option("basePath", path).parquet(path)
    return back.select(*RECORD_COLUMNS, "day")


def require_valid_records(spark: SparkSession, data_dir: str, topics: list[str] | None = None) -> DataFrame:
    """The named topics' records unchanged, failing at any record a consumer cannot decode."""
    topics = topics or ["mkt.sim-ticks"]
    r = records_table(spark, data_dir).filter(F.col("topic").isin(*topics))
    return require_valid(r)


# Check SQL (DuckDB, tables registered as views under their names).
CONSUMER_LAG = """
WITH c AS (SELECT group_id, topic, "partition", arg_max("offset", committed_at) AS committed,
                  max(committed_at) AT TIME ZONE 'UTC' AS last_commit_at
           FROM offset_commits GROUP BY group_id, topic, "partition"),
e AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM records GROUP BY topic, "partition")
SELECT c.group_id, c.topic, c."partition", c.committed, c.last_commit_at,
       coalesce(e.end_offset, 0) AS end_offset, coalesce(e.end_offset, 0) - c.committed AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c."partition" = e."partition"
"""

OFFSET_RESETS = """
WITH o AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at) AS prev_offset
           FROM offset_commits)
SELECT group_id, topic, "partition", committed_at AT TIME ZONE 'UTC' AS committed_at, "offset", prev_offset,
       prev_offset - "offset" AS rewind
FROM o WHERE "offset" < prev_offset
"""

REDELIVERED_RECORDS = """
WITH r AS (SELECT *, min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset FROM records)
SELECT topic, "partition", "offset", first_offset, "timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM r WHERE "offset" > first_offset
"""

COMPACT_TOPIC_LATEST_PER_KEY = """
WITH w AS (SELECT topic, "partition", key, max("offset") AS "offset"
           FROM records WHERE key IS NOT NULL GROUP BY topic, "partition", key),
last AS (SELECT r.topic, r."partition", r.key, r."offset", r.value, r."timestamp" AT TIME ZONE 'UTC' AS "timestamp"
         FROM records r JOIN w ON r.topic = w.topic AND r."partition" = w."partition"
                                AND r.key = w.key AND r."offset" = w."offset")
SELECT topic, "partition", key, "offset", value, "timestamp" FROM last WHERE value IS NOT NULL
"""

RECORDS_PER_KEY_HOURLY = """
WITH h AS (SELECT topic, key, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS records,
                  sum(coalesce(octet_length(value), 0)) AS value_bytes
           FROM records GROUP BY topic, key, date_trunc('hour', "timestamp" AT TIME ZONE 'UTC'))
SELECT topic, key, hour, records, value_bytes,
       records / sum(records) OVER (PARTITION BY topic, hour) AS share
FROM h
"""

PARTITION_HEALTH = """
WITH r AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
           FROM records)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min("timestamp") AT TIME ZONE 'UTC' AS min_ts,
       max("timestamp") AT TIME ZONE 'UTC' AS max_ts,
       count(*) FILTER (WHERE "timestamp" < prior_max) AS ts_regressions
FROM r GROUP BY topic, "partition"
"""

ARCHIVE_TOPIC_BY_DAY = """
SELECT key, value, topic, "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp",
       CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day
FROM records
"""

RESUME_GROUP_FROM_COMMITS = """
WITH c AS (SELECT topic, "partition", arg_max("offset", committed_at) AS start
           FROM offset_commits WHERE group_id = 'risk-monitor' GROUP BY topic, "partition"),
t AS (SELECT DISTINCT topic FROM offset_commits WHERE group_id = 'risk-monitor')
SELECT 'risk-monitor' AS group_id, r.topic, r."partition", r."offset", r.key, r.value,
       r."timestamp" AT TIME ZONE 'UTC' AS "timestamp"
FROM records r JOIN t ON r.topic = t.topic
LEFT JOIN c ON r.topic = c.topic AND r."partition" = c."partition"
WHERE r."offset" >= coalesce(c.start, 0)
"""

"""Jobs over captured frames: ingest to a topic, decoding views and feed profiles.

Every function takes the Spark session and the folder holding the tables
(``frames.parquet``, ``connections.parquet``, ...) and returns a DataFrame.
Jobs that write (a topic, a reject table) take their output locations as
arguments and otherwise use a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.json import iso_utc_timestamp, kind_of_schema, string_member
from feedlake.functions.text import code_points, utf8_length
from feedlake.functions.time import millis_between, seconds_between, utc_date, utc_floor
from feedlake.operators import messages as msg
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.ordered import integer_bucket, ordered_scan, time_bucket, value_gaps
from feedlake.operators.records import encode_records, trace_headers
from feedlake.schemas import FEED_TOPIC, FRAMES
from feedlake.session import materialize, scratch_dir
from feedlake.sources import fs
from feedlake.sources.tables import read_table
from feedlake.sources.topics import TopicStore, published_columns, read_topic, write_rejects, write_topic
from feedlake.streaming.consumer import consume_available

FRAME_COLUMNS = [f.name for f in FRAMES.fields]
#: Stored bytes of frames whose messages one task keeps in memory to remove repeated captures.
TASK_BYTES = 16 << 20


def frames_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frames")


def ingest_frames(frames: DataFrame, store: TopicStore, topic: str, rejects_path: str) -> None:
    """Append accepted frames to ``topic`` keyed by type; append the rest to ``rejects_path``.

    Accepted and rejected rows together are exactly the input rows.  Each
    write reads and parses the frames on its own: neither shuffles, and no
    second copy of the capture has to be kept between them.  Neither needs
    the parsed messages, so they stay inside the parse.
    """
    classified = msg.classify_frames(frames, payload=False).select(*FRAME_COLUMNS, "key", "reason")
    accepted, rejected = msg.split_rejects(classified)
    write_topic(encode_records(accepted, topic), store, topic)
    write_rejects(rejected.select(*FRAME_COLUMNS, "reason"), rejects_path)


def ingest_feed_to_topic(
    spark: SparkSession,
    data_dir: str,
    topic: str = "mkt.feed",
    store: TopicStore | None = None,
    rejects_path: str | None = None,
) -> DataFrame:
    """Decode every frame, key it by type, append accepted ones to a topic, keep rejects.

    Returns the topic's records: key, value, topic, conn_id, seq, received_at.
    """
    base = scratch_dir(spark, "ingest")
    store = store or TopicStore.parquet(f"{base}/topics")
    rejects_path = rejects_path or f"{base}/rejects"
    ingest_frames(frames_table(spark, data_dir), store, topic, rejects_path)
    return read_topic(spark, store, [topic]).select(*published_columns(store, FEED_TOPIC.names))


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON kind of every frame (any kind decodes), or reason malformed_json."""
    d = msg.decode_frames(frames_table(spark, data_dir))
    return d.select("conn_id", "seq", "received_at", "kind", "reason")


def key_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key every frame by its string member product_id instead of its type."""
    d = msg.classify_frames(frames_table(spark, data_dir), field="product_id")
    return d.select("conn_id", "seq", "received_at", "key", "reason")


def frame_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frame counts and text sizes per outcome and message type or reject reason."""
    d = msg.classify_frames(frames_table(spark, data_dir))
    d = d.select(
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.coalesce(F.col("key"), F.col("reason")).alias("label"),
        F.col("frame").isNull().cast("long").alias("is_null"),
        code_points(F.col("frame")).alias("chars"),
        utf8_length(F.col("frame")).cast("long").alias("bytes"),
    )
    return d.groupBy("outcome", "label").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("is_null").alias("null_frames"),
        F.min("chars").cast("int").alias("min_chars"),
        F.max("chars").cast("int").alias("max_chars"),
        F.avg("chars").alias("avg_chars"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("total_bytes"),
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected frames per connection and reason, with their share of the connection's frames."""
    d = msg.classify_frames(frames_table(spark, data_dir)).select("conn_id", "reason")
    per = d.groupBy("conn_id", "reason").agg(F.count(F.lit(1)).alias("frames"))
    total = F.sum("frames").over(Window.partitionBy("conn_id"))
    per = per.withColumn("share", F.col("frames") / total).filter(F.col("reason").isNotNull())
    conns = read_table(spark, data_dir, "connections").select("conn_id", "vendor")
    return per.join(conns, "conn_id", "left").select("conn_id", "vendor", "reason", "frames", "share")


def message_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted frames per UTC hour, message type and product, with and without repeats."""
    acc = msg.accepted_messages(frames_table(spark, data_dir))
    acc = acc.select(
        utc_floor(F.col("received_at"), "hour").alias("hour"),
        F.col("key").alias("msg_type"),
        msg.product_of(F.col("payload")).alias("product_id"),
        "conn_id",
        "seq",
    )
    per_capture = acc.groupBy("hour", "msg_type", "product_id", "conn_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    return per_capture.groupBy("hour", "msg_type", "product_id").agg(
        F.sum("n").alias("frames"), F.count(F.lit(1)).alias("distinct_frames")
    )


def _distinct_accepted(spark: SparkSession, data_dir: str, *extra) -> DataFrame:
    acc = msg.accepted_messages(frames_table(spark, data_dir))
    return msg.distinct_captures(acc.select("conn_id", "seq", "received_at", F.col("key").alias("msg_type"), *extra))


def sliding_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted messages per type in 5-minute windows sliding by 1 minute (arrival time)."""
    d = _distinct_accepted(spark, data_dir)
    win = F.window("received_at", "5 minutes", "1 minute")
    return (
        d.groupBy(win.alias("w"), "msg_type")
        .agg(F.count(F.lit(1)).alias("frames"), F.count_distinct("conn_id").alias("connections"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "msg_type",
            "frames",
            "connections",
        )
    )


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level members per message type: how many messages carry each, and their JSON kinds.

    The members of a message are written as two short texts while repeated captures are removed, in
    tasks of a bounded number of messages. Messages with equal members are then counted together and unfolded once.
    """
    frames = frames_table(spark, data_dir)
    acc = msg.accepted_messages(frames)
    entries = F.map_entries(F.try_variant_get(F.col("payload"), "$", "map<string,variant>"))
    fields = F.to_json(F.transform(entries, lambda e: e["key"]))
    kinds = F.array_join(F.transform(F.transform(entries, lambda e: F.schema_of_variant(e["value"])), kind_of_schema), ",")
    messages = acc.select("conn_id", "seq", F.col("key").alias("msg_type"), fields.alias("fields"), kinds.alias("kinds"))
    stored = sum(fs.length(spark, f) for f in frames.inputFiles())
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))
    messages = msg.distinct_captures(messages.repartition(tasks, "conn_id", "seq"))
    shapes = messages.groupBy("msg_type", "fields", "kinds").agg(F.count(F.lit(1)).alias("messages"))
    shapes = materialize(shapes, "message-shapes")
    totals = shapes.groupBy("msg_type").agg(F.sum("messages").alias("total"))
    members = F.arrays_zip(F.from_json("fields", "array<string>").alias("field"), F.split("kinds", ",").alias("kind"))
    per = (
        shapes.select("msg_type", "messages", F.inline(members).alias("field", "kind"))
        .groupBy("msg_type", "field")
        .agg(F.sum("messages").alias("frames"), F.sort_array(F.collect_set("kind")).alias("kinds"))
    )
    return per.join(totals, "msg_type").select(
        "msg_type", "field", "frames", (F.col("frames") / F.col("total")).alias("share"), "kinds"
    )


def vendor_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error messages the venue sent, by message and reason text."""
    acc = msg.accepted_messages(frames_table(spark, data_dir), types=("error",))
    d = msg.distinct_captures(
        acc.select(
            "conn_id",
            "seq",
            "received_at",
            string_member(F.col("payload"), "message").alias("message"),
            string_member(F.col("payload"), "reason").alias("reason"),
        )
    )
    return d.groupBy("message", "reason").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("conn_id").alias("connections"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: float = 60) -> DataFrame:
    """Accepted messages captured more than ``threshold_seconds`` after their own time."""
    acc = msg.accepted_messages(frames_table(spark, data_dir))
    d = acc.select(
        "conn_id",
        "seq",
        F.col("key").alias("msg_type"),
        msg.product_of(F.col("payload")).alias("product_id"),
        iso_utc_timestamp(string_member(F.col("payload"), "time")).alias("event_time"),
        "received_at",
    )
    d = d.withColumn("delay_ms", millis_between(F.col("received_at"), F.col("event_time")))
    d = d.filter(F.col("delay_ms") > F.lit(float(threshold_seconds) * 1000.0))
    return msg.distinct_captures(d)


def dedupe_captured_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per captured frame: rows repeated with the same (conn_id, seq) collapse."""
    return msg.distinct_captures(frames_table(spark, data_dir))


def connection_uptime_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per websocket session: lifetime, close, distinct frames, rejected frames and first/last frame."""
    d = msg.classify_frames(frames_table(spark, data_dir)).select(
        "conn_id", "seq", "received_at", F.col("reason").isNotNull().cast("long").alias("bad")
    )
    per_capture = d.groupBy("conn_id", "seq").agg(F.max("bad").alias("bad"), F.min("received_at").alias("t"))
    per_conn = per_capture.groupBy("conn_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("bad").alias("rejected"),
        F.min("t").alias("first_frame_at"),
        F.max("t").alias("last_frame_at"),
    )
    conns = read_table(spark, data_dir, "connections")
    j = conns.join(per_conn, "conn_id", "left")
    return j.select(
        "conn_id",
        "vendor",
        "opened_at",
        "closed_at",
        "close_code",
        seconds_between(F.col("closed_at"), F.col("opened_at")).alias("duration_s"),
        F.coalesce(F.col("frames"), F.lit(0)).cast("long").alias("frames"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        "first_frame_at",
        "last_frame_at",
    )


def connection_activity_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = 30) -> DataFrame:
    """Split each connection's frames into sessions separated by silences of ``gap_seconds`` or more."""
    d = msg.distinct_captures(frames_table(spark, data_dir).select("conn_id", "seq", "received_at"))
    gap_us = int(round(float(gap_seconds) * 1_000_000))
    scanned = ordered_scan(
        d, ["conn_id"], ["received_at", "seq"], time_bucket("received_at"), prev=["received_at"]
    )
    prev_us = F.unix_micros(F.col("prev_received_at"))
    starts = F.col("prev_received_at").isNull() | (F.unix_micros(F.col("received_at")) - prev_us >= gap_us)
    marked = scanned.withColumn("start_at", F.when(starts, F.col("received_at")))
    with_session = ordered_scan(
        marked.drop("prev_received_at"),
        ["conn_id"],
        ["received_at", "seq"],
        time_bucket("received_at"),
        last_value={"session_start": ("start_at", True)},
    )
    return with_session.groupBy("conn_id", "session_start").agg(
        (F.max("received_at") + F.make_dt_interval(secs=F.lit(float(gap_seconds)))).alias("session_end"),
        F.count(F.lit(1)).alias("frames"),
    )


def capture_seq_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each connection's capture sequence numbers, with the times around each hole."""
    d = msg.distinct_captures(frames_table(spark, data_dir).select("conn_id", "seq", "received_at"))
    g = value_gaps(d, ["conn_id"], "seq", carry=["received_at"])
    return g.select(
        "conn_id",
        F.col("after").alias("after_seq"),
        F.col("before").alias("before_seq"),
        "missing",
        F.col("after_received_at").alias("gap_start"),
        F.col("before_received_at").alias("gap_end"),
    )


def unique_market_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (product_id, sequence) market message, merged over connections and repeats.

    The text and type come from the earliest received copy (ties: smallest
    conn_id, then seq).  A message's copies are few (one per connection
    and capture repeat), so one window partitioned by the message ranks
    them without skew.
    """
    m = msg.market_messages(frames_table(spark, data_dir))
    w = Window.partitionBy("product_id", "sequence")
    ranked = m.select(
        "product_id", "sequence", F.col("key").alias("msg_type"), F.col("received_at").alias("first_received_at"),
        "frame",
        F.row_number().over(w.orderBy("received_at", "conn_id", "seq")).alias("_rank"),
        F.size(F.collect_set("conn_id").over(w)).cast("long").alias("connections"),
        F.count(F.lit(1)).over(w).alias("copies"),
    )
    return ranked.filter(F.col("_rank") == 1).select(
        "product_id", "sequence", "msg_type", "first_received_at", "connections", "copies", "frame"
    )


def _sequence_gaps(messages: DataFrame) -> DataFrame:
    """Holes in the sequence numbers of each (conn_id, product_id) that has ticker and l2update messages.

    ``messages`` is a stored table with conn_id, product_id, sequence and key.
    """
    both = messages.groupBy("conn_id", "product_id").agg(
        F.max((F.col("key") == "ticker").cast("int")).alias("t"), F.max((F.col("key") == "l2update").cast("int")).alias("u")
    ).filter((F.col("t") == 1) & (F.col("u") == 1))
    pair = ["conn_id", "product_id"]
    vals = messages.select(*pair, "sequence").distinct().join(both.select(*pair), pair, "left_semi")
    g = value_gaps(vals, pair, "sequence")
    return g.select(*pair, F.col("after").alias("after_sequence"), F.col("before").alias("before_sequence"), "missing")


def product_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each product's feed sequence numbers as seen by each connection.

    Only (connection, product) pairs carrying both ticker and l2update
    messages count, since the venue numbers both channels together.
    """
    m = msg.market_messages(frames_table(spark, data_dir)).select("conn_id", "product_id", "sequence", "key")
    return _sequence_gaps(materialize(m.distinct(), "sequences"))


def repair_lost_messages(spark: SparkSession, data_dir: str, bucket_width: int = 1024) -> DataFrame:
    """The market messages each connection lost, as the earliest copy that another connection captured.

    Holes and messages meet in an interval join. Both are dealt to buckets of ``bucket_width`` sequence numbers, so a
    product with much of the feed spreads over many tasks, and a long hole over many buckets. The join runs on
    positions only; the texts of the chosen copies are fetched afterwards.
    """
    m = msg.market_messages(frames_table(spark, data_dir))
    m = m.select("conn_id", "product_id", "sequence", "key", "seq", "received_at").distinct()
    m = materialize(m, "message-positions")
    bucket = lambda sequence: F.floor(sequence / F.lit(bucket_width))
    holes = _sequence_gaps(m).select(
        F.col("conn_id").alias("loser"), "product_id", "after_sequence", "before_sequence",
        F.explode(F.sequence(bucket(F.col("after_sequence") + 1), bucket(F.col("before_sequence") - 1))).alias("bucket"),
    )
    inside = (F.col("sequence") > F.col("after_sequence")) & (F.col("sequence") < F.col("before_sequence"))
    copies = m.withColumn("bucket", bucket(F.col("sequence"))).join(holes, ["product_id", "bucket"]).where(inside)
    copy = F.struct("received_at", "conn_id", "seq", "key")
    chosen = copies.groupBy("loser", "product_id", "sequence").agg(F.min(copy).alias("copy"))
    chosen = materialize(
        chosen.select(
            "loser", "product_id", "sequence", F.col("copy.conn_id").alias("conn_id"), F.col("copy.seq").alias("seq"),
            F.col("copy.received_at").alias("received_at"), F.col("copy.key").alias("msg_type"),
        ),
        "lost-messages",
    )
    wanted = broadcast_if_small(chosen.select("conn_id", "seq").distinct())
    texts = msg.distinct_captures(frames_table(spark, data_dir).select("conn_id", "seq", "frame").join(wanted, ["conn_id", "seq"], "left_semi"))
    return chosen.join(texts, ["conn_id", "seq"]).select(
        F.col("loser").alias("conn_id"), "product_id", "sequence", F.col("conn_id").alias("source_conn_id"),
        F.col("seq").alias("source_seq"), "received_at", "msg_type", "frame",
    )


def ingest_feed_to_kafka(
    spark: SparkSession,
    data_dir: str,
    topic: str = "mkt.feed",
    bootstrap_servers: str | None = None,
    rejects_path: str | None = None,
    **options: str,
) -> DataFrame:
    """Send accepted frames, keyed by type, to a Kafka topic, with their capture position in headers; keep rejects.

    Returns the rows as a broker takes them: topic, key, value and headers. Without ``bootstrap_servers`` nothing is sent
    and the rows are the same. ``options`` go to Spark's Kafka sink.
    """
    frames = msg.classify_frames(frames_table(spark, data_dir)).select(*FRAME_COLUMNS, "key", "reason")
    accepted, rejected = msg.split_rejects(frames)
    records = trace_headers(encode_records(accepted, topic))
    if bootstrap_servers is not None:
        write_topic(records, TopicStore.kafka(bootstrap_servers, **options), topic)
    write_rejects(rejected.select(*FRAME_COLUMNS, "reason"), rejects_path or f"{scratch_dir(spark, 'kafka')}/rejects")
    return records


def audit_delivery(expected: DataFrame, delivered: DataFrame, columns: list[str], buckets: int = 4096) -> DataFrame:
    """Rows whose number differs between two tables, by all of ``columns``, with both numbers and a status.

    Each side is first summed up by bucket: the number of its rows and a sum of their hashes, which doesn't depend on
    their order. Only buckets whose sums differ are compared row by row, so an intact topic costs two narrow scans
    and shuffles no values.
    """
    row_hash = F.xxhash64(*columns)
    other_hash = F.xxhash64(F.lit(1), *columns).cast("decimal(38,0)")
    bucket = F.pmod(row_hash, F.lit(buckets)).alias("bucket")
    digest = lambda side: side.groupBy(bucket).agg(F.struct(F.count(F.lit(1)), F.sum(other_hash)).alias("digest"))
    both = digest(expected).join(digest(delivered).withColumnRenamed("digest", "other"), "bucket", "full_outer")
    suspect = F.broadcast(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("bucket"))  # at most ``buckets`` rows

    def rows(side: DataFrame, is_expected: int) -> DataFrame:
        return side.select(*columns, bucket).join(suspect, "bucket", "left_semi").select(*columns, F.lit(is_expected).alias("side"))

    counted = rows(expected, 1).unionByName(rows(delivered, 0)).groupBy(*columns).agg(
        F.sum("side").alias("expected"), F.sum(1 - F.col("side")).alias("delivered")
    )
    status = (
        F.when(F.col("delivered") == 0, "lost").when(F.col("expected") == 0, "added")
        .when(F.col("delivered") > F.col("expected"), "repeated").otherwise("short")
    )
    return counted.where("expected != delivered").withColumn("status", status)


def out_of_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market messages received after a message of the same product with a higher sequence."""
    m = msg.distinct_captures(
        msg.market_messages(frames_table(spark, data_dir)).select("conn_id", "seq", "product_id", "sequence", "received_at")
    )
    s = ordered_scan(
        m, ["conn_id", "product_id"], ["seq"], integer_bucket("seq"),
        prefix_max={"max_prior_sequence": ("sequence", False)},
    )
    late = s.filter(F.col("sequence") < F.col("max_prior_sequence"))
    return late.select("conn_id", "seq", "product_id", "sequence", "max_prior_sequence", "received_at")


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holes in each connection's heartbeat sequence numbers, per product.

    Heartbeats carry their own per-connection counter, so a hole means the
    capture lost heartbeats even when no trade or book message was due;
    it separates a stalled connection from a quiet market.  Uses distinct
    (conn_id, seq) accepted heartbeat frames with a string product_id and
    an integer sequence; gap_start and gap_end are the arrival times of the
    heartbeats around each hole.
    """
    m = msg.market_messages(frames_table(spark, data_dir), types=("heartbeat",))
    m = m.select("conn_id", "product_id", "sequence", "received_at").groupBy("conn_id", "product_id", "sequence").agg(
        F.min("received_at").alias("received_at")
    )
    g = value_gaps(m, ["conn_id", "product_id"], "sequence", carry=["received_at"])
    return g.select(
        "conn_id", "product_id", F.col("after").alias("after_sequence"), F.col("before").alias("before_sequence"),
        "missing", F.col("after_received_at").alias("gap_start"), F.col("before_received_at").alias("gap_end"),
    )


def feed_quality_daily(spark: SparkSession, data_dir: str, late_seconds: float = 60) -> DataFrame:
    """Per connection and UTC day of arrival: captured, rejected, late and lost frames.

    ``frames`` counts distinct (conn_id, seq); ``rejected`` those failing
    the acceptance rule; ``late`` accepted ones whose member ``time`` is more
    than ``late_seconds`` before arrival; ``lost`` the capture sequence
    numbers missing from holes that end on that day.  One row per
    (conn_id, day) with at least one frame.
    """
    d = msg.classify_frames(frames_table(spark, data_dir))
    event_time = iso_utc_timestamp(string_member(F.col("payload"), "time"))
    late_us = int(round(float(late_seconds) * 1_000_000))
    narrow = d.select(
        "conn_id",
        "seq",
        "received_at",
        F.col("reason").isNotNull().alias("rejected"),
        (F.col("reason").isNull() & (F.unix_micros("received_at") - F.unix_micros(event_time) > late_us)).alias("late"),
    )
    caps = materialize(msg.distinct_captures(narrow), "quality")
    per_day = caps.groupBy("conn_id", utc_date(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("rejected").cast("long")).alias("rejected"),
        F.sum(F.coalesce(F.col("late"), F.lit(False)).cast("long")).alias("late"),
    )
    gaps = value_gaps(caps.select("conn_id", "seq", "received_at"), ["conn_id"], "seq", carry=["received_at"])
    lost = gaps.groupBy("conn_id", utc_date(F.col("before_received_at")).alias("day")).agg(F.sum("missing").alias("lost"))
    return per_day.join(lost, ["conn_id", "day"], "left").select(
        "conn_id", "day", "frames", "rejected", "late", F.coalesce(F.col("lost"), F.lit(0)).cast("long").alias("lost")
    )


def feed_topic_roundtrip(
    spark: SparkSession, data_dir: str, topic: str = "mkt.feed", work_dir: str | None = None
) -> DataFrame:
    """Ingest every frame into a fresh topic, then read it back as a new consumer group.

    Every record is valid by construction, so the result is one row per
    accepted frame: key and value as text, plus the capture position.
    """
    base = work_dir or scratch_dir(spark, "roundtrip")
    store = TopicStore.parquet(f"{base}/topics")
    ingest_frames(frames_table(spark, data_dir), store, topic, f"{base}/rejects")
    out = consume_available(spark, store, [topic], "roundtrip-check", f"{base}/consumed", f"{base}/groups")
    return out.select("key", "value", "conn_id", "seq")


# Check SQL (DuckDB, tables registered as views under their names) for
# the jobs whose result plain SQL over the stored columns can state.
DEDUPE_CAPTURED_FRAMES = """
SELECT conn_id, seq, any_value(received_at AT TIME ZONE 'UTC') AS received_at, any_value(frame) AS frame
FROM frames GROUP BY conn_id, seq
"""

CAPTURE_SEQ_GAPS = """
WITH d AS (SELECT conn_id, seq, min(received_at AT TIME ZONE 'UTC') AS received_at FROM frames GROUP BY conn_id, seq),
n AS (SELECT conn_id, seq, received_at,
             lag(seq) OVER (PARTITION BY conn_id ORDER BY seq) AS prev_seq,
             lag(received_at) OVER (PARTITION BY conn_id ORDER BY seq) AS prev_at
      FROM d)
SELECT conn_id, prev_seq AS after_seq, seq AS before_seq, seq - prev_seq - 1 AS missing,
       prev_at AS gap_start, received_at AS gap_end
FROM n WHERE seq - prev_seq > 1
"""

CONNECTION_ACTIVITY_SESSIONS = """
WITH d AS (SELECT conn_id, seq, min(received_at AT TIME ZONE 'UTC') AS received_at FROM frames GROUP BY conn_id, seq),
m AS (SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                       OR received_at - lag(received_at) OVER w >= INTERVAL 30 SECOND THEN 1 ELSE 0 END AS start
      FROM d WINDOW w AS (PARTITION BY conn_id ORDER BY received_at, seq)),
s AS (SELECT *, sum(start) OVER (PARTITION BY conn_id ORDER BY received_at, seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM m)
SELECT conn_id, min(received_at) AS session_start, max(received_at) + INTERVAL 30 SECOND AS session_end,
       count(*) AS frames
FROM s GROUP BY conn_id, session_no
"""

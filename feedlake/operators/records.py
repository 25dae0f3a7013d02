"""Encoding feed messages as topic records and decoding records back.

Consumers are strict: a record with a NULL or non-UTF-8 key, or a value
that is NULL, not UTF-8 or not exactly one JSON value, stops them.  The
tolerant decoder names the first such problem per record; the strict gate
raises on it inside a filter, so the check runs even when the caller only
counts rows or selects other columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import with_strict_json
from feedlake.functions.text import utf8_bytes, utf8_text

POSITION_COLUMNS = ("partition", "offset", "timestamp", "conn_id", "seq", "received_at")


def encode_records(messages: DataFrame, topic: str, key: str = "key", text: str = "frame") -> DataFrame:
    """Records for accepted messages: UTF-8 key, the original frame text as value.

    The value keeps the captured bytes instead of re-serialising the parsed
    JSON, so number formats and member order survive.  Capture positions
    (conn_id, seq, received_at) ride along.
    """
    return messages.select(
        utf8_bytes(F.col(key)).alias("key"),
        utf8_bytes(F.col(text)).alias("value"),
        F.lit(topic).alias("topic"),
        "conn_id",
        "seq",
        "received_at",
    )


def trace_headers(records: DataFrame) -> DataFrame:
    """Records with their capture position in ``headers``: conn_id, seq and received_at in microseconds, as decimal text.

    A broker keeps no columns but key, value and headers, so this is how a consumer learns where a record comes from.
    """
    position = {"conn_id": F.col("conn_id"), "seq": F.col("seq"), "received_at": F.unix_micros("received_at")}
    headers = [F.struct(F.lit(name).alias("key"), utf8_bytes(v.cast("string")).alias("value")) for name, v in position.items()]
    return records.select("topic", "key", "value", F.array(*headers).alias("headers"))


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``key_text``, ``value_text``, ``payload`` and ``reason`` to each record.

    ``reason`` is the first that applies: missing_key, invalid_key,
    malformed_json (value NULL, not UTF-8 or not exactly one JSON value).
    """
    key_text = utf8_text(F.col("key"))
    value_text = utf8_text(F.col("value"))
    out = records.withColumn("key_text", key_text).withColumn("value_text", value_text)
    out = with_strict_json(out, "value_text", "payload")
    reason = (
        F.when(F.col("key").isNull(), F.lit("missing_key"))
        .when(F.col("key_text").isNull(), F.lit("invalid_key"))
        .when(F.col("payload").isNull(), F.lit("malformed_json"))
    )
    return out.withColumn("reason", reason)


def record_problem(key: Column, parsed: Column) -> Column:
    """Why a consumer cannot decode a record (NULL when it can), from its key bytes and the strict parse of its value."""
    return (
        F.when(key.isNull(), F.lit("missing_key"))
        .when(utf8_text(key).isNull(), F.lit("invalid_key"))
        .when(parsed.isNull(), F.lit("malformed_json"))
    )


def require_valid(records: DataFrame) -> DataFrame:
    """Pass records through unchanged; fail the job at a record a consumer cannot decode.

    The check is a filter whose condition raises, which Catalyst can neither
    prune nor fold away, so ``count()`` and narrow projections still run it.
    Each value is parsed once, before the filter: a condition repeats an
    expression as often as it names it.
    The error names the record's topic, partition (or connection) and offset.
    """
    cols = set(records.columns)
    where = []
    for name in ("topic", "partition", "offset", "conn_id", "seq"):
        if name in cols:
            where += [F.lit(f" {name}="), F.col(name).cast("string")]
    parsed = with_strict_json(records.withColumn("_text", utf8_text(F.col("value"))), "_text", "_parsed", unwrap=False)
    problem = record_problem(F.col("key"), F.col("_parsed"))
    message = F.concat(F.lit("invalid record:"), *where, F.lit(" reason="), problem)
    checked = parsed.filter(F.when(problem.isNull(), F.lit(True)).otherwise(F.raise_error(message)))
    return checked.select(*records.columns)


def list_records(records: DataFrame) -> DataFrame:
    """What a consumer prints: position columns, key as text and value as its JSON text."""
    keep = [c for c in records.columns if c in ("topic",) + POSITION_COLUMNS]
    return records.select(
        *keep,
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )

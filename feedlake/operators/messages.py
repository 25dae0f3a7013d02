"""Decoding and keying of captured frames.

``classify_frames`` is the acceptance rule every feed job shares: a frame is
accepted when it is exactly one JSON object whose member ``type`` is a
string.  Everything else gets the first reason that applies:

* ``malformed_json``: not exactly one RFC 8259 value (also NULL, empty or blank text)
* ``not_object``: valid JSON of another kind (array, string, number, ...)
* ``missing_key``: no member named exactly ``type``
* ``invalid_key``: ``type`` is not a string (null, number, object, ...)

The parsed value comes from ``with_strict_json``, which parses each text
once even when the plan filters on ``reason`` and projects ``payload``
afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from feedlake.functions.json import (
    WRAPPED_VALUE,
    as_integer,
    as_string,
    computed_once,
    integer_member,
    kind_of_text,
    member,
    string_member,
    with_strict_json,
)

REASONS = ("malformed_json", "not_object", "missing_key", "invalid_key")

# Channel a venue message belongs to, by its type.  Types without a channel
# (acknowledgements, errors, ...) map to NULL.
CHANNEL_OF_TYPE = {
    "ticker": "ticker",
    "l2update": "level2",
    "snapshot": "level2",
    "heartbeat": "heartbeat",
}


def decode_frames(frames: DataFrame, text: str = "frame", unwrap: bool = True) -> DataFrame:
    """Add ``payload`` (VARIANT), ``kind`` and ``reason`` (``malformed_json`` or NULL).

    Any JSON kind decodes, so arrays and strings pass here; rows are never
    dropped or duplicated.  With ``unwrap=False`` the value stays inside its
    parse, as in ``with_strict_json``.
    """
    parsed = with_strict_json(frames, text, "payload", unwrap)
    cols = [F.col(c) for c in parsed.columns]
    kind = F.explode(F.array(kind_of_text(F.col(text), F.col("payload")))).alias("kind")
    parsed = parsed.select(*cols, kind)
    return parsed.withColumn("reason", F.when(F.col("payload").isNull(), F.lit("malformed_json")))


def key_by_field(messages: DataFrame, field: str = "type", key: str = "key", root: str = "$") -> DataFrame:
    """Add ``key``, the string member ``field`` of each decoded object, and refine ``reason``.

    Keying by ``type`` (the default) groups records by message type; keying
    by ``product_id`` groups them by product.  A repeated member keeps its
    last value.  The key text is kept exactly as written.  ``root`` is where
    ``payload`` holds the object.
    """
    kept = [c for c in messages.columns if c != key]
    messages = computed_once(messages, kept, {"_member": member(F.col("payload"), field, root)})
    m = F.col("_member")
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("kind") != "object", F.lit("not_object")),
        F.when(m.isNull(), F.lit("missing_key")),
        F.when(F.schema_of_variant(m) != "STRING", F.lit("invalid_key")),
    )
    value = F.when(reason.isNull(), F.try_variant_get(m, "$", "string"))
    # Materialised by a generator, so later filters on reason or key read
    # columns instead of repeating the whole rule.
    outcome = F.explode(F.array(F.struct(reason.alias("reason"), value.alias("key")))).alias("_outcome")
    kept = [F.col(c) for c in kept if c != "reason"]
    out = messages.select(*kept, outcome)
    return out.select(*kept, F.col("_outcome.reason").alias("reason"), F.col("_outcome.key").alias(key))


def classify_frames(frames: DataFrame, field: str = "type", payload: bool = True) -> DataFrame:
    """Frames with ``payload``, ``kind``, ``key`` and ``reason`` (NULL when accepted).

    With ``payload=False`` that column is left out.  The key is then read
    inside the parse, and the message isn't copied out of it.
    """
    if payload:
        return key_by_field(decode_frames(frames), field)
    return key_by_field(decode_frames(frames, unwrap=False), field, root=WRAPPED_VALUE).drop("payload")


def split_rejects(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) by ``reason``; together they hold every input row once."""
    return messages.filter(F.col("reason").isNull()), messages.filter(F.col("reason").isNotNull())


def may_have_type(text: Column, types) -> Column:
    """Cheap necessary condition for a frame to decode to one of ``types``.

    A JSON string equal to ``t`` is written either as the literal ``t`` or
    with backslash escapes, so a frame whose text contains neither cannot
    have that type.  Evaluated before the parse, it skips most frames of
    other types without changing the result.
    """
    cond = text.contains("\\")
    for t in types:
        cond = cond | text.contains(t)
    return cond


def accepted_messages(frames: DataFrame, types=None, text: str = "frame") -> DataFrame:
    """Accepted frames with ``payload`` and ``key``, dropping the bookkeeping columns.

    With ``types``, only messages of those exact types are returned, and
    frames that cannot be of them are skipped before parsing.
    """
    if types is not None:
        frames = frames.filter(may_have_type(F.col(text), types))
    accepted, _ = split_rejects(classify_frames(frames))
    if types is not None:
        accepted = accepted.filter(F.col("key").isin(*types))
    return accepted.drop("kind", "reason")


def product_of(payload: Column) -> Column:
    """Member ``product_id`` when it is a string, else NULL."""
    return string_member(payload, "product_id")


def sequence_of(payload: Column) -> Column:
    """Member ``sequence`` when it is a JSON integer, else NULL."""
    return integer_member(payload, "sequence")


def channel_of(key: Column) -> Column:
    """Subscription channel of a message type (NULL for types without one)."""
    expr = None
    for msg_type, channel in CHANNEL_OF_TYPE.items():
        expr = (F.when(key == msg_type, channel) if expr is None else expr.when(key == msg_type, channel))
    return expr.otherwise(F.lit(None).cast("string"))


def market_messages(frames: DataFrame, types=("ticker", "l2update")) -> DataFrame:
    """Accepted messages of the given types with string ``product_id`` and integer ``sequence``.

    Columns: conn_id, seq, received_at, frame, payload, key, product_id, sequence.
    """
    acc = accepted_messages(frames, types)
    acc = acc.withColumn("product_id", product_of(F.col("payload"))).withColumn(
        "sequence", sequence_of(F.col("payload"))
    )
    return acc.filter(F.col("product_id").isNotNull() & F.col("sequence").isNotNull())


def _groupable(dt) -> bool:
    if isinstance(dt, (VariantType, MapType)):
        return False
    if isinstance(dt, StructType):
        return all(_groupable(f.dataType) for f in dt.fields)
    if isinstance(dt, ArrayType):
        return _groupable(dt.elementType)
    return True


def distinct_captures(df: DataFrame) -> DataFrame:
    """One row per (conn_id, seq): rows sharing both are copies of one captured frame.

    Copies are identical in every column, and so is anything derived from
    them, so a plain ``distinct`` gives one row per (conn_id, seq).  It plans
    as a hash aggregate with no buffers, where keeping the other columns by
    ``first`` would force a sort-based aggregate for string columns.  Rows
    holding VARIANT values cannot be grouped and fall back to that.
    Callers narrow ``df`` first, so the shuffle moves small rows rather than
    whole frame texts.
    """
    if all(_groupable(f.dataType) for f in df.schema.fields):
        return df.distinct()
    return df.dropDuplicates(["conn_id", "seq"])


__all__ = [
    "REASONS",
    "CHANNEL_OF_TYPE",
    "decode_frames",
    "key_by_field",
    "classify_frames",
    "split_rejects",
    "accepted_messages",
    "product_of",
    "sequence_of",
    "channel_of",
    "market_messages",
    "distinct_captures",
    "as_string",
    "as_integer",
]

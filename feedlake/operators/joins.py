"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

# Largest size of a side that may be shipped to every executor.
BROADCAST_MAX_BYTES = 64 << 20


def _value_bytes(field: StructField) -> Column:
    """About how many bytes a value of ``field`` takes in memory."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = F.to_json(F.struct(value))
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return F.lit(16)
    return F.coalesce(F.octet_length(value), F.lit(0)) + 16


def broadcast_if_small(small: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint ``small`` for broadcast only after measuring it; larger sides stay shuffle joins.

    Measuring runs the small side's plan once more, which is cheap for the
    lookup tables this is used on (subscriptions, connections) and gives a
    proven bound instead of an estimate.
    """
    row = sum((_value_bytes(f) for f in small.schema.fields), F.lit(0)).cast("long")
    return F.broadcast(small) if (small.agg(F.sum(row)).first()[0] or 0) <= max_bytes else small

"""Tick messages: keying by a constant and encoding a price table as JSON ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def key_by_literal(df: DataFrame, key: str) -> DataFrame:
    """Give every row the same record key."""
    return df.withColumn("key", F.lit(key))


def encode_ticks(ticks: DataFrame, time: str = "tick_time", price: str = "price") -> DataFrame:
    """Add ``frame``, a JSON tick ``{"date": <epoch seconds>, "price": "<decimal text>"}``.

    ``date`` is written in plain notation with six decimals, so multiplying by
    one million gives back the timestamp's microseconds exactly; ``price`` is
    the decimal's plain text with its full scale.
    """
    seconds = (F.unix_micros(F.col(time)).cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(38,6)")
    price_text, kind = F.col(price).cast("string"), ticks.schema[price].dataType
    if isinstance(kind, DecimalType):  # a cast would write small prices like 0E-8 unless the session is in ANSI mode
        price_text = F.replace(F.format_number(price, kind.scale), F.lit(","), F.lit(""))
    return ticks.withColumn(
        "frame",
        F.concat(F.lit('{"date":'), seconds.cast("string"), F.lit(',"price":"'), price_text, F.lit('"}')),
    )

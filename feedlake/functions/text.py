"""Byte and text helpers for topic records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(b: Column) -> Column:
    """Text of UTF-8 bytes; NULL when the bytes are NULL or not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def utf8_bytes(s: Column) -> Column:
    """UTF-8 encoding of a string as BINARY."""
    return s.cast("binary")


def code_points(s: Column) -> Column:
    """Number of Unicode code points of a string."""
    return F.char_length(s)


def utf8_length(s: Column) -> Column:
    """Number of bytes of a string's UTF-8 encoding."""
    return F.octet_length(s)

"""Column expressions for strict, schemaless JSON.

A frame counts as JSON only when its text, apart from surrounding white
space, is exactly one RFC 8259 value.  Spark's variant parser already
rejects NaN, single quotes, comments and trailing commas, but it stops
reading after the first complete value, so ``{"a":1} x`` would pass.
``strict_json`` closes that gap: it parses ``[text,<tag>]`` where the tag is
a hash of the text, and accepts only when the array has exactly the two
elements with the tag second.  Any trailing text either breaks the array
syntax or shifts the tag out of position.

Everything here is a built-in expression, so it stays inside whole-stage
code generation.  Spark must run with
``spark.sql.variant.allowDuplicateKeys=true`` (see ``feedlake.session``) so a
repeated member keeps its last value instead of failing the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space allowed around a JSON value by RFC 8259.
JSON_WHITESPACE = " \t\n\r"
# Where ``wrapped_json`` holds the value of the text.
WRAPPED_VALUE = "$[0]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tag(text: Column) -> Column:
    return F.xxhash64(text)


def wrapped_json(text: Column | str) -> Column:
    """VARIANT of ``[text,<tag>]``; input to ``unwrap_strict``."""
    text = _col(text)
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), _tag(text).cast("string"), F.lit("]")))


def is_exact(wrapped: Column, text: Column | str) -> Column:
    """Whether ``text`` is exactly one JSON value, from its ``wrapped_json`` parse."""
    return (F.try_variant_get(wrapped, "$[1]", "bigint") == _tag(_col(text))) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()


def unwrap_strict(wrapped: Column, text: Column | str) -> Column:
    """The value of ``text`` from its ``wrapped_json`` parse when the text is exactly one JSON value."""
    return F.when(is_exact(wrapped, text), F.try_variant_get(wrapped, WRAPPED_VALUE, "variant"))


def strict_json(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL.

    The parse appears several times in this expression; inside one
    projection Spark evaluates it once (subexpression elimination).  Use
    ``with_strict_json`` where the result feeds filters or generators.
    """
    return unwrap_strict(wrapped_json(text), text)


def with_strict_json(df: DataFrame, text: str, out: str = "payload", unwrap: bool = True) -> DataFrame:
    """Add column ``out``: the strict parse of column ``text``, parsed exactly once per row.

    The parse and the unwrapped value are each produced by a generator
    (``explode`` of a one-element array).  Filters on derived columns cannot
    be pushed below a generator, so neither predicate pushdown nor column
    pruning can copy the parse, and later references to ``out`` read a
    column instead of re-extracting the value.

    Taking the value out of its parse copies it.  With ``unwrap=False`` it stays
    inside, at ``WRAPPED_VALUE``, for callers that need no more than a member
    of it, or whether there is one.
    """
    cols = [F.col(c) for c in df.columns]
    tmp = df.select(*cols, F.explode(F.array(wrapped_json(F.col(text)))).alias("_wrapped"))
    wrapped = F.col("_wrapped")
    value = unwrap_strict(wrapped, F.col(text)) if unwrap else F.when(is_exact(wrapped, F.col(text)), wrapped)
    return tmp.select(*cols, F.explode(F.array(value)).alias(out))


def computed_once(df: DataFrame, kept: list[str], values: dict[str, Column]) -> DataFrame:
    """Columns ``kept`` of ``df`` and the named ``values``, each computed exactly once per row.

    As in ``with_strict_json``, a generator keeps later filters and
    projections from repeating the expressions.
    """
    row = F.explode(F.array(F.struct(*[c.alias(name) for name, c in values.items()]))).alias("_row")
    return df.select(*kept, row).select(*kept, *[F.col(f"_row.{name}").alias(name) for name in values])


def leading_char(text: Column | str) -> Column:
    """First character after leading JSON white space.

    Looks at a short prefix first so long frames are not copied; only text
    starting with 64 or more white-space characters is trimmed in full.
    """
    text = _col(text)
    ws = F.lit(JSON_WHITESPACE)
    short = F.left(F.ltrim(F.substring(text, 1, 64), ws), F.lit(1))
    return F.coalesce(F.nullif(short, F.lit("")), F.left(F.ltrim(text, ws), F.lit(1)))


def kind_of_text(text: Column | str, parsed: Column) -> Column:
    """JSON kind of already validated text: object, array, string, number, boolean or null."""
    c = leading_char(text)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(c == "{", "object")
        .when(c == "[", "array")
        .when(c == '"', "string")
        .when(c.isin("t", "f"), "boolean")
        .when(c == "n", "null")
        .otherwise("number")
    )


def kind_of_variant(v: Column) -> Column:
    """JSON kind of a VARIANT value, NULL for SQL NULL (an absent member)."""
    return kind_of_schema(F.schema_of_variant(v))


def kind_of_schema(s: Column) -> Column:
    """JSON kind named by the text that ``schema_of_variant`` gives, NULL for NULL."""
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def _path(name: str, root: str = "$") -> str:
    if name.replace("_", "").isalnum() and not name[0].isdigit():
        return f"{root}.{name}"
    escaped = name.replace("'", "\\'")
    return f"{root}['{escaped}']"


def member(v: Column, name: str, root: str = "$") -> Column:
    """Member ``name`` of the JSON object at ``root`` as VARIANT; SQL NULL when absent or not an object."""
    return F.try_variant_get(v, _path(name, root), "variant")


def as_string(m: Column) -> Column:
    """The string held by a VARIANT when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def as_integer(m: Column) -> Column:
    """BIGINT held by a VARIANT when it is a JSON integer (no fraction or exponent) in range."""
    return F.when(F.schema_of_variant(m) == "BIGINT", F.try_variant_get(m, "$", "bigint"))


def is_number(m: Column) -> Column:
    s = F.schema_of_variant(m)
    return m.isNotNull() & (s.isin("BIGINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL"))


def as_double(m: Column) -> Column:
    """DOUBLE of a VARIANT when it is any JSON number, else NULL."""
    return F.when(is_number(m), F.try_variant_get(m, "$", "double"))


def string_member(v: Column, name: str) -> Column:
    return as_string(member(v, name))


def integer_member(v: Column, name: str) -> Column:
    return as_integer(member(v, name))


def string_array(m: Column) -> Column:
    """The string elements of a JSON array VARIANT, in order; NULL when not an array."""
    arr = F.try_variant_get(m, "$", "array<variant>")
    return F.filter(F.transform(arr, as_string), lambda x: x.isNotNull())


# ISO-8601 instant in UTC: date, time, up to six fraction digits and Z or +00:00.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|\+00:00)\z"


def iso_utc_timestamp(s: Column) -> Column:
    """TIMESTAMP of an ISO-8601 UTC string such as 2026-03-02T01:08:05.362329Z, else NULL."""
    return F.when(s.rlike(ISO_UTC_PATTERN), s.try_cast("timestamp"))


def plain_decimal_pattern(max_scale: int | None) -> str:
    frac = r"(\.[0-9]+)?" if max_scale is None else r"(\.[0-9]{1,%d})?" % max_scale
    return r"^-?[0-9]+" + frac + r"\z"


def plain_decimal(s: Column, precision: int = 24, scale: int = 8, max_scale: int | None = 8) -> Column:
    """DECIMAL of a string in plain decimal notation ("41250.12"); NULL when not plain or too large."""
    return F.when(s.rlike(plain_decimal_pattern(max_scale)), s.try_cast(f"decimal({precision},{scale})"))

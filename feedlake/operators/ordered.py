"""Ordered scans within keys that stay parallel when one key is huge.

Questions such as "the previous message of this product", "the highest
sequence seen so far on this connection" or "the last trade at or before
this tick" are scans in order within a key.  A window partitioned by the
key alone sends a whole key to one task; with a key holding a third of the
feed that task does a third of the work.

``ordered_scan`` splits each key further into buckets of the ordering (a
range of sequence numbers or a span of time).  Each (key, bucket) group is
scanned by an ordinary window and is bounded by the bucket width.  A
one-row-per-bucket summary then carries values across bucket borders with
a second, much smaller window.  The summary is computed from the windowed
rows, which are already partitioned by (key, bucket), so it adds no
shuffle of the data itself; only the summary is exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import materialize

_B = "_scan_bucket"


def integer_bucket(c: str | Column, width: int = 1 << 14) -> Column:
    """Bucket of an integer ordering column: consecutive ranges of ``width`` values."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(width))


def time_bucket(c: str | Column, seconds: int = 600) -> Column:
    """Bucket of a timestamp ordering column: consecutive spans of ``seconds``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(F.unix_micros(c) / F.lit(seconds * 1_000_000))


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    prev: list[str] | None = None,
    prefix_max: dict[str, tuple[str, bool]] | None = None,
    last_value: dict[str, tuple[str, bool]] | None = None,
    prefix_sum: dict[str, str] | None = None,
    materialize_input: bool = True,
) -> DataFrame:
    """Add scan results to each row of ``df``, ordered by ``order`` within ``keys``.

    * ``prev``: for each listed column ``c``, ``prev_c`` is its value on the
      previous row (NULL on the first row of a key).
    * ``prefix_max``: ``{out: (col, inclusive)}``, the largest ``col`` over
      earlier rows (and the row itself when ``inclusive``).
    * ``last_value``: ``{out: (col, inclusive)}``, ``col`` of the latest
      earlier row (or the row itself) where it is not NULL.
    * ``prefix_sum``: ``{out: col}``, the sum of ``col`` over earlier rows and
      the row itself.

    ``order`` must not tie within a key, ``keys`` must not be NULL, and
    ``bucket`` must not decrease along ``order``.  The input is read by
    two branches (rows and bucket summary), so by default it is
    materialised once first; pass ``materialize_input=False`` when it is
    already a stored table.
    """
    prev = prev or []
    prefix_max = prefix_max or {}
    last_value = last_value or {}
    prefix_sum = prefix_sum or {}
    if materialize_input:
        df = materialize(df, "scan")
    order_cols = [F.col(c) for c in order]
    order_fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order_cols)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)

    inner = [F.row_number().over(w).alias("_scan_rn")]
    inner += [F.lag(c).over(w).alias(f"_scan_prev_{c}") for c in prev]
    for out, (c, inclusive) in prefix_max.items():
        inner.append(F.max(c).over(upto if inclusive else before).alias(f"_scan_pm_{out}"))
    for out, (c, inclusive) in last_value.items():
        tagged = F.when(F.col(c).isNotNull(), F.struct(*order_fields, F.col(c).alias("v")))
        inner.append(F.max(tagged).over(upto if inclusive else before).alias(f"_scan_lv_{out}"))
    for out, c in prefix_sum.items():
        inner.append(F.sum(c).over(upto).alias(f"_scan_ps_{out}"))
    d = d.select("*", *inner)

    summary_aggs = []
    if prev:
        summary_aggs.append(
            F.max(F.struct(*order_fields, *[F.col(c).alias(f"p_{c}") for c in prev])).alias("_scan_last")
        )
    for out, (c, _) in prefix_max.items():
        summary_aggs.append(F.max(c).alias(f"_scan_bm_{out}"))
    for out, (c, _) in last_value.items():
        summary_aggs.append(
            F.max(F.when(F.col(c).isNotNull(), F.struct(*order_fields, F.col(c).alias("v")))).alias(f"_scan_bl_{out}")
        )
    for out, c in prefix_sum.items():
        summary_aggs.append(F.sum(c).alias(f"_scan_bs_{out}"))
    summary = d.groupBy(*keys, _B).agg(*summary_aggs)
    wb = Window.partitionBy(*keys).orderBy(_B)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    if prev:
        carry_cols.append(F.lag("_scan_last").over(wb).alias("_scan_carry_last"))
    for out in prefix_max:
        carry_cols.append(F.max(f"_scan_bm_{out}").over(wb_before).alias(f"_scan_carry_pm_{out}"))
    for out in last_value:
        carry_cols.append(F.max(f"_scan_bl_{out}").over(wb_before).alias(f"_scan_carry_lv_{out}"))
    for out in prefix_sum:
        carry_cols.append(F.sum(f"_scan_bs_{out}").over(wb_before).alias(f"_scan_carry_ps_{out}"))
    carry = summary.select(*keys, _B, *carry_cols)

    j = d.join(carry, on=[*keys, _B], how="left")
    first = F.col("_scan_rn") == 1
    outs = []
    for c in prev:
        outs.append(F.when(first, F.col("_scan_carry_last")[f"p_{c}"]).otherwise(F.col(f"_scan_prev_{c}")).alias(f"prev_{c}"))
    for out in prefix_max:
        outs.append(F.greatest(F.col(f"_scan_pm_{out}"), F.col(f"_scan_carry_pm_{out}")).alias(out))
    for out in last_value:
        outs.append(F.greatest(F.col(f"_scan_lv_{out}"), F.col(f"_scan_carry_lv_{out}"))["v"].alias(out))
    for out in prefix_sum:
        outs.append((F.col(f"_scan_ps_{out}") + F.coalesce(F.col(f"_scan_carry_ps_{out}"), F.lit(0))).alias(out))
    return j.select(*df.columns, *outs)


def value_gaps(
    df: DataFrame,
    keys: list[str],
    value: str,
    carry: list[str] | None = None,
    width: int = 1 << 14,
) -> DataFrame:
    """Holes in the distinct integer values of ``value`` per key.

    ``df`` holds one row per distinct (keys, value).  One row per pair of
    neighbours a < b with b - a > 1: keys, ``after`` = a, ``before`` = b,
    ``missing`` = b - a - 1, and for each ``carry`` column ``c`` its value on
    row a (``after_c``) and row b (``before_c``).
    """
    carry = carry or []
    scanned = ordered_scan(df, keys, [value], integer_bucket(value, width), prev=[value, *carry])
    gaps = scanned.filter(F.col(value) - F.col(f"prev_{value}") > 1)
    return gaps.select(
        *keys,
        F.col(f"prev_{value}").alias("after"),
        F.col(value).alias("before"),
        (F.col(value) - F.col(f"prev_{value}") - 1).alias("missing"),
        *[F.col(f"prev_{c}").alias(f"after_{c}") for c in carry],
        *[F.col(c).alias(f"before_{c}") for c in carry],
    )

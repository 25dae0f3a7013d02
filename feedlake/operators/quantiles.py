"""Exact and approximate percentiles per key.

``exact_percentiles`` never gathers a key's values in one place: it
counts each distinct value (a partial aggregation), runs a bucketed prefix
sum over the values in order (``ordered_scan``), and keeps per key the
smallest value whose cumulative count reaches each target rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ordered import ordered_scan
from feedlake.session import materialize


def exact_percentiles(
    df: DataFrame, keys: list[str], value: str, percents: dict[str, int], bucket_width: float = 1000.0
) -> DataFrame:
    """For each ``{out: p}``, the smallest ``value`` v with at least p% of the key's values <= v.

    ``bucket_width`` is the span of values scanned together; a bucket
    holds at most as many rows as distinct values fit in it.
    """
    vc = materialize(df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c")), "value-counts")
    scanned = ordered_scan(
        vc, keys, [value], F.floor(F.col(value) / F.lit(bucket_width)), prefix_sum={"_cum": "_c"},
        materialize_input=False,
    )
    totals = vc.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    j = scanned.join(totals, keys)
    return j.groupBy(*keys).agg(
        *[
            F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * F.lit(int(p)), F.col(value))).alias(out)
            for out, p in percents.items()
        ]
    )

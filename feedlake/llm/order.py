"""Running totals over all rows in a global order, without passing them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import materialize


def running_total(df: DataFrame, order: list[str], size: str, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``size`` over all rows before it in ``order``.

    Rows are dealt out by range and stored. Each range then adds up its own rows,
    and only one total per range meets in a single task. Repeated rows each
    count; which of them comes first is settled once, when they are stored.
    """
    ranged = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_row")),
        "ordered",
    )
    totals = ranged.groupBy("_range").agg(F.sum(size).alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum(size).over(inside), F.lit(0))
    return ranged.join(totals, "_range").withColumn(out, F.col("_before") + own).drop("_range", "_before")

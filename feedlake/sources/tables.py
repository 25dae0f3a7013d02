"""Batch scans of the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.schemas import TABLES
from feedlake.session import prepare_session
from feedlake.sources import fs

# Inputs smaller than this are not worth spreading over more tasks.
SPREAD_MIN_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` (``frames``, ``records``, ...) stored as Parquet under ``data_dir``."""
    prepare_session(spark)
    return spread(spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name)))


def spread(df: DataFrame) -> DataFrame:
    """Spread a Parquet scan over all cores when its files hold fewer row groups than there are cores.

    A Parquet file splits only at row-group boundaries, so a large file
    written as one row group is scanned by a single task and every
    per-row step after it (JSON parsing above all) runs on one core.  A
    round-robin repartition then costs one shuffle of the input and buys
    full parallelism.  Row groups are counted from the file footers, and
    only when there are fewer files than cores; inputs with enough files
    or row groups, as any large table has, are returned unchanged, so at
    scale this adds nothing to the plan.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if len(files) >= target:
        return df
    if sum(fs.length(spark, f) for f in files) < SPREAD_MIN_BYTES:
        return df
    if sum(fs.parquet_row_groups(spark, f) for f in files) >= target:
        return df
    return df.repartition(target)

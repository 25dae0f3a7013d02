"""A keyed Parquet table that streaming batches merge into, exactly once.

Each merge writes complete new versions ``v=<n>`` computed from the latest
complete version before ``n`` plus the batch.  Writing version ``n`` again
(a retried micro-batch) reproduces the same rows, so a restart from a
streaming checkpoint neither loses nor double-applies a batch.  A version
is complete once its ``_SUCCESS`` marker exists.

With ``partition_by`` the table is split by the values of one column (a
day, say) and versioned per partition: a batch rewrites only the
partitions it touches, so the cost of a merge follows the batch, not the
whole history.

A table object removes versions that it has written itself once
``KEEP_VERSIONS`` newer ones are complete. That leaves a reader of a recent
version time to finish. Versions of earlier runs stay.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.sources import fs

Combine = Callable[[DataFrame], DataFrame]

KEEP_VERSIONS = 5


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_by = partition_by
        self._written: dict[str, list[str]] = {}

    def _part_dir(self, value) -> str:
        return self.path if self.partition_by is None else f"{self.path}/{self.partition_by}={value}"

    def _versions(self, part_dir: str) -> list[int]:
        out = []
        for name in fs.list_dirs(self.spark, part_dir):
            if name.startswith("v=") and fs.exists(self.spark, f"{part_dir}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def versions(self) -> list[int]:
        """Complete versions (for a partitioned table, of any partition)."""
        if self.partition_by is None:
            return self._versions(self.path)
        vs = set()
        for name in fs.list_dirs(self.spark, self.path):
            if name.startswith(f"{self.partition_by}="):
                vs.update(self._versions(f"{self.path}/{name}"))
        return sorted(vs)

    def _latest(self, part_dir: str, before: int | None) -> str | None:
        vs = [v for v in self._versions(part_dir) if before is None or v < before]
        return f"{part_dir}/v={vs[-1]:012d}" if vs else None

    def read(self, before: int | None = None, only: set[str] | None = None) -> DataFrame | None:
        """The latest complete rows (below version ``before`` when given), or None if there are none.

        Of a partitioned table, ``only`` names the partitions to read.
        """
        if self.partition_by is None:
            p = self._latest(self.path, before)
            return None if p is None else self.spark.read.parquet(p)
        paths = []
        for name in fs.list_dirs(self.spark, self.path):
            column, _, value = name.partition("=")
            if column == self.partition_by and (only is None or value in only):
                p = self._latest(f"{self.path}/{name}", before)
                if p is not None:
                    paths.append(p)
        return self.spark.read.parquet(*paths) if paths else None

    def merge(self, batch: DataFrame, version: int, combine: Combine) -> None:
        """Write version ``version`` = ``combine``(previous rows + batch rows), per touched partition."""
        if self.partition_by is None:
            self._merge_into(self.path, batch, version, combine)
            return
        batch = batch.persist()  # computed once for all partitions
        try:
            self._merge_partitions(batch, version, combine)
        finally:
            batch.unpersist()

    def _merge_partitions(self, batch: DataFrame, version: int, combine: Combine) -> None:
        touched = [r[0] for r in batch.select(self.partition_by).distinct().collect()]

        def merge_one(value) -> None:
            part = batch.filter(F.col(self.partition_by) == F.lit(value))
            self._merge_into(self._part_dir(value), part, version, combine)

        # Partitions are independent, so their small merge jobs run concurrently.
        with ThreadPoolExecutor(max_workers=min(8, max(1, len(touched)))) as pool:
            list(pool.map(merge_one, touched))

    def _merge_into(self, part_dir: str, batch: DataFrame, version: int, combine: Combine) -> None:
        base = self._latest(part_dir, version)
        rows = batch if base is None else self.spark.read.parquet(base).unionByName(batch)
        path = f"{part_dir}/v={version:012d}"
        combine(rows).write.mode("overwrite").parquet(path)
        written = self._written.setdefault(part_dir, [])
        if path not in written:
            written.append(path)
        while len(written) > KEEP_VERSIONS:
            fs.delete(self.spark, written.pop(0))


def add_counts(keys: list[str], counts: list[str]) -> Combine:
    """Combine rows by summing ``counts`` per key."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def keep_latest(keys: list[str], order: list[str]) -> Combine:
    """Combine rows by keeping, per key, the row that is largest by ``order``."""

    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        best = F.max_by(F.struct(*others), F.struct(*order)).alias("_best")
        return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])

    return combine

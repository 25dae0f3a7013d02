"""Session settings the jobs rely on, and where jobs keep their own output."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results.  A repeated JSON member must
# not make a frame unreadable: the last occurrence counts, as in most JSON
# readers, so variant parsing has to accept duplicate keys.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a live session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system; the jobs keep every
    folder they write there unless the caller passes a location.  Only a
    local-mode session without the setting gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; pass an explicit output location "
                "on a shared file system"
            )
        root = tempfile.mkdtemp(prefix="feedlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/feedlake/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage", partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once, store it as Parquet under the checkpoint root and read it back.

    Used where one expensive result (parsed frames reduced to narrow rows)
    feeds several branches of a plan, which would otherwise each re-read
    and re-parse the input.  The table sits in the shared checkpoint
    folder, so reading it back survives the loss of executors, and the
    written table cuts the lineage.  Unlike ``DataFrame.checkpoint`` it
    computes the input once even when nothing is cached.  With ``partition_by``, the
    last column, a reader of some of its values skips the files of the others.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs run inside hand Python workers at most ``rows`` rows at a time, so that long texts take less memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)

"""Places in a topic: new offsets for records that move, and the offset at which a time is reached.

A record's *turn* is the largest timestamp at its own or any smaller offset of its partition. Broker timestamps
may go backwards, turns never do, so they put the records of several partitions into one order that keeps
the order inside each.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ordered import integer_bucket, ordered_scan, time_bucket

#: Offsets that one row of a time index covers.
INDEX_OFFSETS = 1 << 14


def with_turn(positions: DataFrame, partition: list[str], offset: str = "offset", timestamp: str = "timestamp") -> DataFrame:
    """Add ``turn``, the largest timestamp at this or a smaller offset of the partition."""
    return ordered_scan(
        positions, partition, [offset], integer_bucket(offset, INDEX_OFFSETS), prefix_max={"turn": (timestamp, True)}
    )


def assign_offsets(keyed: DataFrame, order: list[str], partitions: int) -> DataFrame:
    """Add ``partition`` and ``offset`` for records with a ``key`` and ``turn``.

    Equal keys share a partition, and the offsets of each partition run from 0 without gaps, by turn and then by
    ``order``, which must not tie. A hot key makes its partition large, but not a task: a partition is
    numbered in spans of time, which only add up their counts.
    """
    placed = keyed.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")).withColumn("_one", F.lit(1))
    numbered = ordered_scan(placed, ["partition"], ["turn", *order], time_bucket("turn"), prefix_sum={"_nth": "_one"})
    return numbered.withColumn("offset", (F.col("_nth") - 1).cast("long")).drop("_one", "_nth")


def time_index(records: DataFrame) -> DataFrame:
    """(topic, partition, first_offset, latest) for every ``INDEX_OFFSETS`` offsets: the largest timestamp in them."""
    first = (integer_bucket("offset", INDEX_OFFSETS) * INDEX_OFFSETS).alias("first_offset")
    return records.groupBy("topic", "partition", first).agg(F.max("timestamp").alias("latest"))


def starting_offsets(records: DataFrame, index: DataFrame, start: datetime) -> list[tuple[str, int, int]]:
    """(topic, partition, offset) of the first record at or after ``start`` in each partition that has one.

    ``index`` names the run of offsets in which each partition gets there, and only these runs are read.
    There are as many results as partitions.
    """
    at = F.lit(start)
    runs = index.where(F.col("latest") >= at).groupBy("topic", "partition").agg(F.min("first_offset").alias("first"))
    runs = [tuple(r) for r in runs.collect()]
    inside = [_in_partition(t, p) & F.col("offset").between(first, first + INDEX_OFFSETS - 1) for t, p, first in runs]
    found = records.where(any_of(inside) & (F.col("timestamp") >= at)).groupBy("topic", "partition").agg(F.min("offset"))
    return [tuple(r) for r in found.collect()]


def records_from(records: DataFrame, starts: list[tuple[str, int, int]]) -> DataFrame:
    """The records of each partition from its starting offset on. The condition reaches the scan, which skips earlier files."""
    return records.where(any_of([_in_partition(t, p) & (F.col("offset") >= offset) for t, p, offset in starts]))


def _in_partition(topic: str, partition: int) -> Column:
    return (F.col("topic") == topic) & (F.col("partition") == partition)


def any_of(conditions: list[Column]) -> Column:
    """True where one of ``conditions`` holds, as a balanced tree, so that thousands of them can be planned."""
    while len(conditions) > 1:
        conditions = [reduce(Column.__or__, conditions[i : i + 2]) for i in range(0, len(conditions), 2)]
    return conditions[0] if conditions else F.lit(False)

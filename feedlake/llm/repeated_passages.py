"""Passages that repeat across documents, found with a sparse suffix array.

A suffix array of all words would be several times the corpus. Here a text keeps
only the suffixes that begin at minimisers: positions whose five words hash
lowest within a stretch of ``min_words / 2`` positions. Equal passages select equal
positions, so two copies of a passage of ``min_words`` words always keep a
suffix at the same place in it, with at least ``min_words / 2`` words to follow.

Suffixes that agree in those words mark a passage roughly. Its ends are found
by sorting the suffixes there, with what precedes and follows them, comparing
neighbours, and extending to the left and right as far as they agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm import words as W
from feedlake.session import materialize

#: Words hashed to rank a position.
RANK_WORDS = 5
NO_ID = (1 << 63) - 1


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``size`` neighbouring values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = pick(values[: len(values) - step], values[step:])
        done += step
    return values


def minimisers(values: np.ndarray, reach: int) -> np.ndarray:
    """Positions whose value is the least of some ``reach`` neighbouring ones; ties all count."""
    if len(values) < reach:
        return np.zeros(0, dtype=np.int64)
    least = _slide(values, reach, np.minimum)
    padding = np.zeros(reach - 1, dtype=values.dtype)
    return np.flatnonzero(_slide(np.concatenate([padding, least, padding]), reach, np.maximum) == values)


def _suffixes(min_words: int):
    reach = min_words // 2
    size = min_words - reach + 1

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.runs(batch.column("text")):
                at = minimisers(W.windows(run.hashes, RANK_WORDS), reach)
                first = run.first_word
                row = np.searchsorted(first, at, side="right") - 1
                whole = at + size <= first[row + 1]
                at, row = at[whole], row[whole]
                key = np.zeros(len(at), dtype=np.uint64)
                for i in range(size):
                    key += run.hashes[at + i] * W.SHINGLE_FACTORS[i]
                source = pa.array(row + run.first_row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(source), batch.column("row_key").take(source),
                        pa.array((at - first[row]).astype(np.int32)), pa.array(W.mix(key).view(np.int64)),
                    ],
                    names=["doc_id", "row_key", "place", "key"],
                )

    return suffixes


def _surroundings(min_words: int):
    """For asked places: the words before (nearest first) and those after the shared ones, four bytes each."""
    reach = min_words // 2
    size = min_words - reach + 1

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for run in W.runs(batch.column("text")):
                short = (run.hashes >> np.uint64(32)).astype(">u4")
                first = run.first_word
                for i in range(len(run.counts)):
                    own = short[first[i] : first[i + 1]]
                    for ask in batch.column("asked")[run.first_row + i].as_py():
                        at, key = ask["place"], ask["key"]
                        row = [batch.column(n)[run.first_row + i].as_py() for n in ("doc_id", "row_key")]
                        out.append((key, 0, own[max(0, at - reach) : at][::-1].tobytes(), *row, at))
                        out.append((key, 1, own[at + size : at + size + reach].tobytes(), *row, at))
            names = ["key", "side", "beside", "doc_id", "row_key", "place"]
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int32()]
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return surroundings


def _agreement(a: bytes, b: bytes) -> int:
    """Number of leading four-byte words in which two strings agree."""
    n = min(len(a), len(b)) // 4
    differ = np.flatnonzero(np.frombuffer(a, np.uint32, n) != np.frombuffer(b, np.uint32, n))
    return int(differ[0]) if len(differ) else n


def _compare(reach: int):
    """For each sorted suffix, how many more words it shares with one above it from an earlier document.

    ``least`` holds, for each number of words, the smallest doc_id above that shares at least so many.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        least = np.full(reach + 1, NO_ID + 1, dtype=np.uint64)
        for batch in batches:
            shared = []
            for key, side, beside, doc in zip(*(batch.column(n).to_pylist() for n in ("key", "side", "beside", "least"))):
                same = last is not None and last[:2] == (key, side)
                least[_agreement(last[2], beside) + 1 if same else 0 :] = NO_ID + 1
                shared.append(max(0, int(np.count_nonzero(least < doc)) - 1))
                np.minimum(least, np.uint64(doc), out=least)
                last = key, side, beside
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in ("key", "side", "beside")), pa.array(shared, pa.int32())],
                names=["key", "side", "beside", "shared"],
            )

    return compare


def _extensions(suffixes: DataFrame, reach: int) -> DataFrame:
    """(row_key, place, side, shared): the words beside each suffix that an earlier document has there too.

    Suffixes with equal surroundings are first merged, however many there are; those behind the
    earliest agree with it in full. The merged ones are sorted both ways and compared
    with their neighbours. Only suffixes that agree in the next word have to meet in a task.
    """
    group = ["key", "side", "beside"]
    merged = materialize(suffixes.groupBy(*group).agg(F.min("doc_id").alias("least")), "suffix-surroundings")
    dealt = merged.repartition("key", "side", F.substring("beside", 1, 4))
    both = None
    for order in ([F.col(c).asc() for c in group], [F.col(c).desc() for c in group]):
        found = dealt.sortWithinPartitions(*order).mapInArrow(
            _compare(reach), "key long, side int, beside binary, shared int"
        )
        both = found if both is None else both.union(found)
    near = both.groupBy(*group).agg(F.max("shared").alias("shared"))
    behind = F.col("doc_id") > F.col("least")
    return (
        suffixes.join(merged.join(near, group), group)
        .select("row_key", "place", "side", F.when(behind, F.length("beside") / 4).otherwise(F.col("shared")).cast("int").alias("shared"))
        .distinct()
    )


def find_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, row_key, first_word, n_words, first_doc_id): passages that a document with a smaller doc_id holds too.

    Passages of at least ``min_words`` words are reported, in words counted from 0.
    The document with the smallest doc_id keeps the passage, so it isn't listed;
    ``first_doc_id`` names it. Passages that follow each other without a gap are
    one. A passage that repeats only within one document, or within rows of the same doc_id,
    isn't reported. A NULL doc_id counts as the largest. NULL and short texts hold no passages.
    """
    reach = min_words // 2
    size = min_words - reach + 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.xxhash64("doc_id", "text").alias("row_key"), "text")
    suffixes = materialize(
        texts.mapInArrow(_suffixes(min_words), "doc_id long, row_key long, place int, key long"), "suffixes"
    )
    shared = suffixes.groupBy("key").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")).where("first_doc_id < last")
    repeated = materialize(suffixes.join(shared.drop("last"), "key"), "repeated-suffixes")

    by_text = Window.partitionBy("row_key").orderBy("place")
    later = repeated.where("doc_id > first_doc_id").distinct()
    apart = F.coalesce(F.col("place") - F.lag("place").over(by_text) > size, F.lit(True))
    later = later.withColumn("passage", F.sum(apart.cast("int")).over(by_text))
    passages = materialize(
        later.groupBy("doc_id", "row_key", "passage").agg(
            F.min("place").alias("low"), F.max("place").alias("high"),
            F.min_by("key", "place").alias("low_key"), F.max_by("key", "place").alias("high_key"),
            F.min_by("first_doc_id", "place").alias("first_doc_id"),
        ),
        "passages",
    )

    ends = passages.select(F.explode(F.array("low_key", "high_key")).alias("key")).distinct()
    asked = (
        repeated.join(ends, "key", "left_semi")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("place", "key")).alias("asked"))
    )
    beside = texts.join(asked, "row_key").mapInArrow(
        _surroundings(min_words), "key long, side int, beside binary, doc_id long, row_key long, place int"
    )
    more = materialize(_extensions(materialize(beside, "asked-suffixes"), reach), "suffix-extensions")
    left = more.where("side = 0").select("row_key", F.col("place").alias("low"), F.col("shared").alias("before"))
    right = more.where("side = 1").select("row_key", F.col("place").alias("high"), F.col("shared").alias("after"))
    return (
        passages.join(left, ["row_key", "low"])
        .join(right, ["row_key", "high"])
        .select(
            F.when(F.col("doc_id") != NO_ID, F.col("doc_id")).alias("doc_id"), "row_key",
            (F.col("low") - F.col("before")).cast("long").alias("first_word"),
            (F.col("high") + size + F.col("after") - F.col("low") + F.col("before")).cast("long").alias("n_words"),
            "first_doc_id",
        )
        .where(F.col("n_words") >= min_words)
    )


def repeated_passage_report(spark, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document holds too."""
    return find_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key")

"""Lines that repeat across the corpus: the earliest stays, later ones go.

A unit is a whole line of any length, so headings and footers count, or a run of
whole sentences inside a line. Lines are cut at every sentence end. From each
sentence the shortest run of at least ``min_words`` words is taken forwards and
backwards, so the runs inside a passage pasted into a line cover all its whole
sentences, however short, and none holds words of the text around it. A few
short sentences that each occur somewhere, but never in a row, stay.

Units compare by their words alone: case A-Z and white space don't matter. Their
digests are grouped over all documents. The parts of sentences at the ends of a
passage that begins or ends within one are not found; ``repeated_passages`` finds those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm import words as W
from feedlake.session import materialize

SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def _units_of(run: W.Run, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word of every unit, and of the word behind its last."""
    n = len(run.starts)
    line = np.searchsorted(np.flatnonzero(run.data == ord("\n")), run.starts)
    text = np.repeat(np.arange(len(run.counts)), run.counts)
    new_line = np.ones(n, dtype=bool)
    new_line[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    sentence = new_line.copy()
    sentence[1:] |= SENTENCE_END[run.data[run.ends[:-1] - 1]]
    first = np.flatnonzero(sentence)
    stop = np.append(first[1:], n)
    lines = np.flatnonzero(new_line)
    line_stop = np.append(lines[1:], n)
    nth = np.cumsum(new_line)[first] - 1
    ahead = np.append(stop, n + 1)[np.searchsorted(stop, first + min_words)]
    behind = first[np.maximum(np.searchsorted(first, stop - min_words, side="right") - 1, 0)]
    fits, fits_back = ahead <= line_stop[nth], (behind >= lines[nth]) & (stop - behind >= min_words)
    low = np.concatenate([lines, first[fits], behind[fits_back]])
    high = np.concatenate([line_stop, ahead[fits], stop[fits_back]])
    return np.divmod(np.unique(low * (n + 1) + high), n + 1)


def _digests(hashes: np.ndarray, low: np.ndarray, high: np.ndarray, factor: np.uint64) -> np.ndarray:
    """A hash of the words ``low`` to ``high`` of each unit; units may overlap."""
    powers = np.cumprod(np.full(len(hashes), factor, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(hashes), pow(int(factor), -1, 1 << 64), dtype=np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return W.mix((total[high] - total[low]) * inverse[low]).view(np.int64)


def _units(min_words: int):
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.runs(batch.column("text")):
                if not len(run.starts):
                    continue
                low, high = _units_of(run, min_words)
                digests = [_digests(run.hashes, low, high, factor) for factor in W.seeds(2, 7)]
                row = np.repeat(np.arange(len(run.counts)), run.counts)[low]
                points = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])  # code points before each byte
                begin = points[run.starts[low]] - points[run.row_start[row]]
                end = points[run.ends[high - 1]] - points[run.row_start[row]]
                source = pa.array(row + run.first_row)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(source), batch.column("row_key").take(source),
                        *(pa.array(x.astype(np.int64)) for x in (begin, end, *digests)),
                    ],
                    names=["doc_id", "row_key", "start", "end", "digest", "digest2"],
                )

    return units


def _join_overlaps(found: DataFrame) -> DataFrame:
    """One row for units of a text that overlap, with the first occurrence of the one that begins first."""
    by_text = Window.partitionBy("row_key").orderBy("start", F.desc("end"))
    before = F.max("end").over(by_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") >= before, F.lit(True))
    first = F.min_by(F.struct("first_doc_id", "first_start"), F.struct("start", -F.col("end")))
    return (
        found.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(by_text))
        .groupBy("doc_id", "row_key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), first.alias("first"))
        .select("doc_id", "row_key", "start", "end", "first.first_doc_id", "first.first_start")
    )


def find_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """(doc_id, row_key, start, end, first_doc_id, first_start) for each unit seen earlier.

    Units that overlap are joined to one row, which names the first occurrence of the one that begins first.
    ``start`` and ``end`` are code points of the original text, end exclusive.
    Earlier means a smaller doc_id (NULL comes last), then a smaller hash of the text, then a
    smaller start. Rows that agree in doc_id and text are the same
    document and don't repeat each other. NULL and empty texts have no units.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    units = texts.mapInArrow(
        _units(min_words), "doc_id long, row_key long, start long, end long, digest long, digest2 long"
    )
    units = materialize(units, "line-units")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "start")
    first = (
        units.groupBy("digest", "digest2")
        .agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "digest2", "first")
    )
    first = materialize(first, "repeated-units")  # read back, so that Spark can split the join at a very common unit
    found = (
        units.join(first, ["digest", "digest2"])
        .where((F.col("row_key") != F.col("first.row_key")) | (F.col("start") != F.col("first.start")))
        .select(
            "doc_id", "row_key", "start", "end",
            F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"),
        )
    )
    return _join_overlaps(found)


def drop_repeated_lines(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """``docs`` with the repeated units cut out of ``text``; everything else stays as it is."""
    spans = find_repeated_lines(docs, min_words).groupBy(F.col("row_key").alias("_row")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_cut")
    )
    gaps = F.concat(F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"))), "_cut")
    kept = F.transform(
        gaps,
        lambda cut, i: F.substring(
            F.col("text"), (cut["end"] + 1).cast("int"),
            (F.coalesce(F.get(F.col("_cut"), i)["start"], F.length("text").cast("long")) - cut["end"]).cast("int"),
        ),
    )
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))
    text = F.when(F.col("_cut").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return keyed.join(spans, "_row", "left").withColumn("text", text).select(*docs.columns)


def repeated_line_report(spark, data_dir: str) -> DataFrame:
    """Every line or piece of a line to remove, with its place in the original text and its first occurrence."""
    return find_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet")).drop("row_key")

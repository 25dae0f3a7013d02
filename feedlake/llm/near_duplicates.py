"""Near copies of documents: MinHash with tensored bands, confirmed on full shingle sets.

Plain banding with L tables of k-value keys costs L * k minhashes a document.
Here two small collections of keys are computed, and each table's key joins
one key of the first with one of the second. ``n + n`` short keys so give
``n * n`` tables, and the hashing work falls to about the square root.

Documents with equal shingle sets form a class, and the search runs over one text of
each. Classes that share a table key make up a family. Inside a family every
two classes are compared on their full shingle sets, in blocks of bounded
size, and only enough links to connect the similar ones leave a task. A
large family so spreads over many tasks and its pairs are never written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import words as W
from feedlake.llm.graph import connected_components
from feedlake.session import materialize

#: Minhashes in one short key; a table key holds twice as many.
HASHES_PER_KEY = 3
#: Chance that two classes just at the threshold share no table.
MISS_RATE = 0.001
#: Most shingles and classes that one side of a comparison task holds.
BLOCK_SHINGLES = 400_000
BLOCK_CLASSES = 400


def short_keys(threshold: float) -> int:
    """Keys needed in each of the two collections to keep misses below ``MISS_RATE``."""
    return math.ceil(math.log(MISS_RATE / 2) / math.log(1 - threshold**HASHES_PER_KEY))


def _classes(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 64-bit name of each row's set; rows without shingles get 0."""
    full = counts > 0
    first = (np.cumsum(counts) - counts)[full]
    out = np.zeros(len(counts), dtype=np.uint64)
    if len(first):
        out[full] = W.mix(np.add.reduceat(W.mix(found ^ W.seeds(1, 4)[0]), first) + counts[full].astype(np.uint64))
    return out


def _min_keys(found: np.ndarray, counts: np.ndarray, n_keys: int) -> np.ndarray:
    """(rows, 2 * n_keys) short keys, each of ``HASHES_PER_KEY`` minhashes, of rows that have shingles."""
    first = (np.cumsum(counts) - counts)[counts > 0]
    factors = W.seeds(2 * n_keys * HASHES_PER_KEY, 5)
    keys = np.zeros((2 * n_keys, len(first)), dtype=np.uint64)
    for i, factor in enumerate(factors):
        least = np.minimum.reduceat(found * factor, first)
        keys[i // HASHES_PER_KEY] = W.mix(keys[i // HASHES_PER_KEY] * W.SHINGLE_FACTORS[0] + least + np.uint64(i))
    return keys.T


def _sign(size: int, n_keys: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.runs(batch.column("text")):
                rows = batch.slice(run.first_row, len(run.counts))
                found, counts = W.distinct(*W.shingles(run, size))
                full = counts > 0
                keys = np.zeros((len(counts), 2 * n_keys), dtype=np.uint64)
                if full.any():
                    keys[full] = _min_keys(found, counts, n_keys)
                ends = np.arange(len(counts) + 1, dtype=np.int32) * n_keys
                part = lambda side: pa.ListArray.from_arrays(ends, np.ascontiguousarray(side).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("row_key"), rows.column("doc_id"), pa.array(counts.astype(np.int64)),
                        pa.array(_classes(found, counts).view(np.int64)), part(keys[:, :n_keys]), part(keys[:, n_keys:]),
                    ],
                    names=["row_key", "doc_id", "n_shingles", "class", "first_keys", "second_keys"],
                )

    return sign


def _shingle_sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.runs(batch.column("text")):
                rows = batch.slice(run.first_row, len(run.counts))
                found, counts = W.distinct(*W.shingles(run, size))
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * 8
                body = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(found)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("class"), rows.column("family"), rows.column("blocks"), body],
                    names=["class", "family", "blocks", "shingles"],
                )

    return sets


def _similar(sets: list[np.ndarray], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sets with 100 * intersection >= threshold * union."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    values, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(column, minlength=len(values)) > 1  # the others add nothing to an intersection
    keep = shared[column]
    column, row = (np.cumsum(shared) - 1)[column[keep]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = 4096
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        part = np.zeros((len(sets), step), dtype=np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    both = common.astype(np.int64)
    union = sizes[:, None] + sizes[None, :] - both
    return np.nonzero(np.triu(100 * both >= threshold * union, 1))


def _link(threshold: int):
    def link(table: pa.Table) -> pa.Table:
        """Links that connect the similar classes of one comparison task: at most one fewer than classes."""
        names, first = np.unique(table["class"].to_numpy(), return_index=True)
        bodies = table["shingles"]
        sets = [np.frombuffer(bodies[int(i)].as_py(), dtype=np.uint64) for i in first]
        root = np.arange(len(names))
        left, right = [], []
        for i, j in zip(*_similar(sets, threshold)):
            if root[i] != root[j]:
                root[root == root[j]] = root[i]
                left.append(names[i])
                right.append(names[j])
        return pa.table({"left": pa.array(left, pa.int64()), "right": pa.array(right, pa.int64())})

    return link


def _shared(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (class, key) whose key several classes have, with the smallest of these as ``head``."""
    heads = keys.groupBy("key").agg(F.min("class").alias("head"), F.max("class").alias("tail")).where("head < tail")
    return keys.join(heads.select("key", "head"), "key")


def _table_keys(signed: DataFrame, n_keys: int) -> DataFrame:
    """(class, key) for each table in which a class can meet another.

    Two classes share a table key only if they share both of its short keys. So short keys that no
    other class has are dropped first, and most texts, which have no copies, never reach the n * n tables.
    """
    short = signed.select("class", "first_keys", "second_keys").distinct()
    short = short.select("class", F.posexplode(F.concat("first_keys", "second_keys")).alias("place", "key"))
    side = lambda own: F.collect_list(F.when(own, F.col("key")))
    met = _shared(short).groupBy("class").agg(
        side(F.col("place") < n_keys).alias("first_keys"), side(F.col("place") >= n_keys).alias("second_keys")
    )
    return (
        materialize(met, "shared-keys")
        .select("class", "first_keys", F.explode("second_keys").alias("s"))
        .select("class", "s", F.explode("first_keys").alias("f"))
        .select("class", F.xxhash64("f", "s").alias("key"))
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """(row_key, doc_id, n_shingles, group, component_id) for each row of ``docs`` (doc_id, text).

    Two documents are linked when 100 * intersection >= ``threshold`` * union
    of their sets of ``shingle_words``-word shingles; ``component_id`` is the
    smallest doc_id that links lead to. Documents with fewer words have their
    whole word sequence as one shingle. Documents without words, or with a NULL
    text, have no shingles, are linked with nothing and are their own
    component. Repeated rows each get a row. A NULL doc_id never names a
    component unless all documents of the component lack one. ``row_key``
    (a hash of doc_id and text) tells rows of equal doc_id apart, and ``group``
    names the component where doc_ids are missing.
    """
    n_keys = short_keys(threshold / 100)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long"), "text")
    signed = texts.mapInArrow(
        _sign(shingle_words, n_keys),
        "row_key long, doc_id long, n_shingles long, class long, first_keys array<long>, second_keys array<long>",
    )
    signed = materialize(signed, "signatures")
    shingled = signed.where("n_shingles > 0")
    classes = shingled.groupBy("class").agg(F.min("row_key").alias("row_key"), F.max("n_shingles").alias("n_shingles"))
    families = connected_components(_shared(_table_keys(shingled, n_keys)).select("class", "head"))

    members = families.select(F.col("node").alias("class"), F.col("component").alias("family"))
    members = members.union(families.select("component", "component").distinct())
    members = materialize(
        members.join(classes.select("class", "row_key", "n_shingles"), "class"), "family-members"
    )
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_CLASSES)).cast("int").alias("blocks")
    )
    members = members.join(sizes, "family").select("row_key", "class", "family", "blocks")
    # A merge join at every size: the members grow with the corpus and are not for broadcasting.
    full = texts.select("row_key", "text").join(members.hint("merge"), "row_key").mapInArrow(
        _shingle_sets(shingle_words), "class long, family long, blocks int, shingles binary"
    )
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    paired = full.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = (
        paired.select(
            "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "class", "shingles"
        )
        .groupBy("family", "low", "high")
        .applyInArrow(_link(threshold), "left long, right long")
    )
    linked = connected_components(links)

    grouped = signed.select("row_key", "doc_id", "n_shingles", "class").join(
        linked.select(F.col("node").alias("class"), "component"), "class", "left"
    )
    grouped = grouped.withColumn("component", F.coalesce("component", "class"))
    heads = grouped.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("head"))
    return grouped.join(heads, "component", "left").select(
        "row_key", "doc_id", "n_shingles", F.col("component").alias("group"),
        F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, threshold: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest doc_id.

    Rows that repeat a doc_id within a group count as copies too: the one with
    the smallest hash of its text stays, and of fully equal rows one. Documents
    without words all stay. Columns and their order are those of ``docs``.
    """
    groups = near_duplicate_groups(docs, shingle_words, threshold)
    first = (
        groups.where("n_shingles > 0 and doc_id <=> component_id").groupBy("group").agg(F.min("row_key").alias("_row"))
    )
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))
    empty = groups.where("n_shingles = 0").select(F.col("row_key").alias("_row")).distinct()
    kept = keyed.join(first.select("_row"), "_row", "left_semi").dropDuplicates(["_row"])
    return kept.unionByName(keyed.join(empty, "_row", "left_semi")).select(*docs.columns)


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Group and keeper of every document, linking sets of three-word shingles that agree to 85 %."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=3, threshold=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )

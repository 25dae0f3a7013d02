"""Benchmark leaks: short test items found inside long documents.

A whole long document shares almost no MinHash values with a short item, so
both sides are partitioned by size. Items fall into size classes, each twice
the one before. For each class, every document is cut into windows of two
neighbouring blocks, each block as long as the largest item of the class, so
an item always lies whole within some window not much longer than itself. An
item and a window that share a minhash are candidates, and the item's shingles
are then looked up in the window one by one.

An item of a few shingles is too small a part of its window to rely on minhashes.
Its keys are shingles themselves: so many that a window which holds enough of
the item must hold one of them.

Window keys outnumber those of the items by far. A Bloom filter of fixed size, built from
the items, drops nearly all of them before anything is shuffled. It may let
some through for nothing but drops none that match, so the join behind it
decides alike for a small benchmark and a huge one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import words as W
from feedlake.session import materialize

#: Minhashes per window: an item of more than FEW shingles, whole in a window, shares each with a chance above 1/4.
HASHES = 64
#: Shingles in a block of the smallest size class.
BLOCK = 16
#: Items of up to so many distinct shingles are looked up by shingles instead of minhashes.
FEW = BLOCK // 2
#: Size classes; the last holds items of up to BLOCK * 2 ** (CLASSES - 1) shingles, and longer ones are cut into equal parts.
CLASSES = 8
FILTER_BITS = 24

FACTORS = W.seeds(HASHES, 6)


def _keys(least: np.ndarray, level: int) -> np.ndarray:
    """Join keys of minhashes (rows, HASHES): value, hash function and size class in one number."""
    return W.mix(least ^ (np.arange(HASHES, dtype=np.uint64) + np.uint64(level * HASHES)))


def _shingle_keys(shingles: np.ndarray) -> np.ndarray:
    """Join keys of single shingles, apart from those of minhashes."""
    return W.mix(shingles ^ np.uint64(CLASSES * HASHES))


def _slots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64(64 - FILTER_BITS)
    return (keys >> low).astype(np.int64), ((keys << np.uint64(FILTER_BITS)) >> low).astype(np.int64)


def _known(keys: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Which keys the Bloom filter may hold."""
    first, second = _slots(keys)
    hit = filled[first]
    hit[hit] = filled[second[hit]]
    return hit


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(ends, flat.astype(np.uint64).view(np.int64))


def _index_items(size: int, containment: float):
    longest = BLOCK << (CLASSES - 1)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nth, sizes, parts, keys = [], [], [], [], []
            for run in W.runs(batch.column("text")):
                found, counts = W.shingles(run, size, short=False)
                for i, own in enumerate(np.split(found, np.cumsum(counts)[:-1])):
                    if not len(own):
                        continue
                    whole = len(np.unique(own))
                    for k, part in enumerate(np.array_split(own, -(-len(own) // longest))):
                        level = max(0, int(np.ceil(np.log2(len(part) / BLOCK))))
                        held = np.unique(part)
                        own_keys = []
                        if len(held) <= FEW:  # a window may lack all but the last of these and still hold enough
                            enough = np.arange(1, len(held) + 1) / len(held) >= containment
                            own_keys.append(_shingle_keys(held[: np.count_nonzero(enough)]))
                        if len(part) > FEW:
                            own_keys.append(_keys(np.array([(part * f).min() for f in FACTORS]), level))
                        keys.append(np.concatenate(own_keys))
                        ids.append(batch.column("item_id")[run.first_row + i].as_py())
                        nth.append(k)
                        sizes.append(whole)
                        parts.append(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(nth, pa.int64()), pa.array(sizes, pa.int64()), _lists(parts), _lists(keys)],
                names=["item_id", "nth", "item_size", "item_shingles", "keys"],
            )

    return index


def _find_windows(size: int, words: np.ndarray):
    """Windows of documents with a key that may be an item's. ``words`` is the packed Bloom filter."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            for run in W.runs(batch.column("text")):
                found, counts = W.shingles(run, size, short=False)
                if not len(found):
                    continue
                blocks = -(-counts // BLOCK)  # per row, rounded up
                edge = np.cumsum(counts) - counts
                owner = np.repeat(np.arange(len(counts)), blocks)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                start = edge[owner] + nth * BLOCK
                least = np.stack([np.minimum.reduceat(found * f, start) for f in FACTORS], axis=1)
                end = np.append(start[1:], len(found))
                names = _shingle_keys(found)
                at = np.flatnonzero(_known(names, known))
                block = np.searchsorted(start, at, side="right") - 1
                shared = (block > 0) & (owner[block - 1] == owner[block])  # the window before holds this block too
                window, at = np.concatenate([block, block[shared] - 1]), np.concatenate([at, at[shared]])
                rows, low, high, keys = [], [], [], []
                order = np.argsort(window, kind="stable")
                hit_windows, edges = np.unique(window[order], return_index=True)
                for i, inside in zip(hit_windows, np.split(at[order], edges[1:])):
                    rows.append(int(owner[i]))
                    low.append(int(start[i]))
                    high.append(int(end[i + 1] if i + 1 < len(owner) and owner[i + 1] == owner[i] else end[i]))
                    keys.append(np.unique(names[inside]))
                for level in range(CLASSES):
                    if level:  # join neighbouring blocks of a row
                        head = nth % 2 == 0
                        has_next = np.append(owner[1:] == owner[:-1], False) & head
                        least[has_next] = np.minimum(least[has_next], least[np.flatnonzero(has_next) + 1])
                        end[has_next] = end[np.flatnonzero(has_next) + 1]
                        least, owner, nth, start, end = least[head], owner[head], nth[head] // 2, start[head], end[head]
                    pair = np.append(owner[1:] == owner[:-1], False)
                    window, stop = least.copy(), end.copy()
                    window[pair] = np.minimum(least[pair], least[np.flatnonzero(pair) + 1])
                    stop[pair] = end[np.flatnonzero(pair) + 1]
                    names = _keys(window, level)
                    hit = _known(names, known)
                    for i in np.flatnonzero(hit.any(axis=1)):
                        rows.append(int(owner[i]))
                        low.append(int(start[i]))
                        high.append(int(stop[i]))
                        keys.append(names[i][hit[i]])
                if rows:
                    ids = batch.column("doc_id").take(pa.array(np.array(rows) + run.first_row))
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids, batch.column("row_key").take(pa.array(np.array(rows) + run.first_row)),
                            pa.array(np.array(low) - edge[rows], pa.int64()),
                            _lists([found[a:b] for a, b in zip(low, high)]), _lists(keys),
                        ],
                        names=["doc_id", "row_key", "first_word", "shingles", "keys"],
                    )

    return find


def _bloom_filter(items: DataFrame) -> np.ndarray:
    """The items' keys as 2 ** FILTER_BITS bits, put together by Spark; its size doesn't depend on the benchmark."""
    key = F.explode("keys").alias("key")
    slots = items.select(key).select(
        F.explode(
            F.array(
                F.shiftrightunsigned("key", 64 - FILTER_BITS),
                F.shiftrightunsigned(F.shiftleft("key", FILTER_BITS), 64 - FILTER_BITS),
            )
        ).alias("slot")
    )
    packed = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")
    )
    words = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for word, bits in packed.collect():
        words[word] = bits
    return words


def find_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """(doc_id, row_key, item_id, containment, first_word) for each item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is found where a window
    of the document holds at least ``containment`` of the item's distinct
    ``shingle_words``-word shingles; ``first_word`` is where that window
    begins. Items with fewer words than a shingle, empty and NULL texts match
    nothing. Items of over 2,048 shingles are searched in parts; the distinct shingles
    found of all parts count together, and ``first_word`` is where the window of the first
    part found begins. Documents that repeat a doc_id and text give one row per item.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(
        _index_items(shingle_words, containment), "item_id long, nth long, item_size long, item_shingles array<long>, keys array<long>"
    )
    items = items.withColumn("part", F.monotonically_increasing_id())
    items = materialize(items.withColumn("item", F.col("part") - F.col("nth")), "benchmark-items")  # parts of an item follow each other
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    windows = texts.mapInArrow(
        _find_windows(shingle_words, _bloom_filter(items)),
        "doc_id long, row_key long, first_word long, shingles array<long>, keys array<long>",
    )
    windows = materialize(windows.withColumn("window", F.monotonically_increasing_id()), "leak-windows")
    candidates = (
        windows.select("window", F.explode("keys").alias("key"))
        .join(items.select("part", F.explode("keys").alias("key")), "key")
        .select("window", "part")
        .distinct()
    )
    found = F.array_intersect("item_shingles", "shingles")
    in_parts = F.col("item_size") > F.size("item_shingles")
    best = (
        candidates.join(windows.drop("keys"), "window")
        .join(items.drop("keys"), "part")
        .withColumn("found", found)
        .where(in_parts | (F.size("found") / F.col("item_size") >= containment))
        .groupBy("doc_id", "row_key", "item_id", "item", "item_size", "part")
        .agg(F.max_by(F.struct("found", "first_word"), F.size("found")).alias("best"))
    )
    together = F.size(F.array_distinct(F.flatten(F.collect_list("best.found"))))
    return (
        best.groupBy("doc_id", "row_key", "item_id", "item", "item_size")
        .agg(together.alias("n_found"), F.min_by("best.first_word", "part").alias("first_word"))
        .withColumn("containment", F.col("n_found") / F.col("item_size"))
        .where(F.col("containment") >= containment)
        .groupBy("doc_id", "row_key", "item_id")
        .agg(F.max("containment").alias("containment"), F.max_by("first_word", "containment").alias("first_word"))
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; columns stay as they are."""
    leaks = find_leaks(docs, benchmark, shingle_words, containment).select(F.col("row_key").alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))
    return keyed.join(leaks, "_row", "left_anti").select(*docs.columns)


def leak_report(spark, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of the item found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).drop("row_key")

"""Mix sources to target weights in fixed-length blocks.

The words of each source, in a shuffled but fixed order of its documents, are packed
into blocks of equal length. A source's target divided by the block length is
its number of draws. Draws are spread over the output shards multinomially, so every
shard is a random sample of the mix while the totals stay exact. A source's n-th
draw is mapped through a pseudorandom permutation of its block numbers, and
a new permutation begins each time all blocks have been drawn. Drawn numbers and
blocks then meet in a join, so no shard needs to see a source as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.llm.order import running_total
from feedlake.llm.words import mix
from feedlake.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Draws in an output shard, on average.
SHARD_DRAWS = 4096


def share_out(sizes: dict, weights: dict, most: float) -> dict:
    """Targets in words: all sizes together shared by weight, none above ``most`` times its source's size.

    What a source can't take is shared among the others by weight until it fits.
    """
    total, open_sources, target = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        rate = total / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if rate * weights[s] > most * sizes[s]}
        for s in full or open_sources:
            target[s] = most * sizes[s] if full else rate * weights[s]
            total -= target[s]
        open_sources -= full or open_sources
    return target


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of range(size) at ``index``: a four-round Feistel cipher that walks until in range."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> half, out[todo] & mask
        for turn in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + turn) << 32)) & mask)
        out[todo] = (left << half) | right
        todo = out >= size
    return out.astype(np.int64)


def shard_draws(draws: list[int], shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(first draw, number of draws) of each source in one shard.

    Every draw falls on each shard with equal chance. Halving the range of shards
    again and again, with a binomial split that depends only on the seed and the range, lets each shard
    work out its own part, and the parts of all shards add up to ``draws``.
    """
    first, count = np.zeros(len(draws), dtype=np.int64), np.array(draws, dtype=np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        left = np.random.default_rng([seed, low, high]).binomial(count, (middle - low) / (high - low))
        if shard < middle:
            count, high = left, middle
        else:
            first, count, low = first + left, count - left, middle
    return first, count


def _draw(plan: list[tuple[int, int]], shards: int, seed: int):
    """Blocks drawn by each shard. ``plan`` has (draws, blocks) for each source."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_draws([n for n, _ in plan], shards, int(shard), seed)
                for source, (_, blocks) in enumerate(plan):
                    nth = np.arange(first[source], first[source] + count[source])
                    block = np.empty(len(nth), dtype=np.int64)
                    for turn in np.unique(nth // blocks) if len(nth) else []:
                        own = nth // blocks == turn
                        block[own] = permute(nth[own] % blocks, blocks, seed + 1000 * int(turn) + source)
                    yield pd.DataFrame({"shard": shard, "draw": nth, "source_no": source, "block": block})

    return draw


def mix_sources(docs: DataFrame, weights: dict, block_words: int = 2048, most: float = 3.0, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """(drawn, sized): the pieces of documents that make up the mix, and the size of every document.

    ``docs`` has doc_id, source and text; ``weights`` gives each source (None for NULL) its
    weight, and a source without one is left out. ``drawn`` has a row for each piece
    of a document in a drawn block: shard, draw, row, first_word and n_words
    (which words of the document). ``sized`` has row, doc_id, row_key, source, size
    and the source's source_size and target (0 without a weight). ``row`` tells repeated rows
    apart. A source's pieces come within one block of its target, and no word is taken more
    than ``most`` times, rounded up. NULL texts and texts without words have no pieces.

    The per-source totals that come to the driver are as many as there are weights to give.
    """
    sized = docs.select(
        F.col("doc_id").cast("long"), "source", F.xxhash64("doc_id", "text").alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    sized = running_total(sized.withColumn("_mixed", F.xxhash64("row_key", F.lit(seed))), ["source", "_mixed", "doc_id"], "size", "start")
    sized = materialize(sized.withColumnRenamed("_row", "row").drop("_mixed"), "document-sizes")
    stats = {r["source"]: r for r in sized.groupBy("source").agg(F.sum("size").alias("size"), F.min("start").alias("start")).collect()}
    names = sorted((s for s in stats if s in weights), key=lambda s: (s is None, s or ""))
    target = share_out({s: stats[s]["size"] for s in names}, weights, most)
    blocks = [max(1, -(-stats[s]["size"] // block_words)) for s in names]
    draws = [round(target[s] * n / stats[s]["size"]) if stats[s]["size"] else 0 for s, n in zip(names, blocks)]

    spark = docs.sparkSession
    rows = [(s, names.index(s) if s in names else None, stats[s]["size"], target.get(s, 0.0), stats[s]["start"]) for s in stats]
    sources = spark.createDataFrame(rows, "source string, source_no int, source_size long, target double, source_start long")
    known = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"]), "left").drop(sources["source"])

    shards = max(1, -(-sum(draws) // SHARD_DRAWS))
    drawn = spark.range(shards).mapInPandas(
        _draw(list(zip(draws, blocks)), shards, seed), "shard long, draw long, source_no int, block long"
    )
    begin = F.col("start") - F.col("source_start")
    length = F.lit(block_words)
    packed = (
        known.where("size > 0 and source_no is not null")
        .select("row", "source_no", "size", begin.alias("begin"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("begin") / length), F.floor((F.col("begin") + F.col("size") - 1) / length))))
        .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * length - F.col("begin")))
        .withColumn("n_words", F.least("size", (F.col("block") + 1) * length - F.col("begin")) - F.col("first_word"))
    )
    # Spark takes the draws for tiny, as they come from a short range, but they grow with the corpus.
    pieces = packed.join(drawn.hint("merge"), ["source_no", "block"]).select("shard", "draw", "row", "first_word", "n_words")
    return pieces, known.drop("start", "source_start", "source_no")


def repeating_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1)) -> dict:
    """Weights for the sources of ``docs`` by name, NULL last, repeating ``cycle``."""
    names = sorted((r["source"] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return {s: cycle[i % len(cycle)] for i, s in enumerate(names)}


def mixed_documents(docs: DataFrame, weights: dict, block_words: int = 2048, most: float = 3.0, seed: int = 17) -> DataFrame:
    """The mix as rows with the columns of ``docs``: one for each piece of a document in a drawn block.

    ``text`` is the piece with its white space as it was, and ``n_chars``, if there is one, its length. Most
    documents fit into one block, and come back whole as often as their block is drawn.
    """
    pieces, sized = mix_sources(docs, weights, block_words, most, seed)
    wanted = pieces.join(sized.select("row", "row_key", "size"), "row").select(
        F.col("row_key").alias("_key"), F.col("first_word").alias("_first"), F.col("n_words").alias("_words"), F.col("size").alias("_size")
    )
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id"), F.col("text"))).dropDuplicates(["_key"])
    rest = F.col("text")
    word = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({word})")), F.col("_first").cast("int") + 1, F.col("_words").cast("int")), "")
    text = F.when(F.col("_words") == F.col("_size"), rest).otherwise(cut)
    out = keyed.join(wanted, "_key").withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def mixture_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, weighing them 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    pieces, sized = mix_sources(docs, repeating_weights(docs), block_words=32)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"
    )

"""A quality classifier that learns from heuristic labellers instead of labelled documents.

Each labeller looks at one aspect of a text and either calls it junk or
abstains. Labellers overlap and differ in how often they are right. Expectation
maximisation estimates that from how their votes coincide over the whole corpus: Spark
counts the vote patterns, of which there are at most 2 ** labellers, and the estimate needs no more than those counts.
The posterior of a pattern is the label of its documents. A linear scorer over
hashed letter groups and the aspects themselves is trained on a sample of documents so
labelled, and then judges every document, also those on which all labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import words as W
from feedlake.session import materialize

#: Aspects of a text, each with the value from which its labeller calls the text junk.
LABELLERS = {
    "symbols": 0.25,  # of #*$%&|<>{}~^\ per word
    "shouting": 0.5,  # A-Z among A-Z and a-z
    "exclamation": 0.3,  # exclamation marks per word
    "stutter": 0.2,  # words equal to the word before
    "repetition": 0.5,  # five-word windows seen before in the text
    "few_words": 0.8,  # repeats among all words, in texts of 30 words or more
    "long_words": 15.0,  # bytes per word
}
#: Fewer words say too little: all labellers abstain.
MIN_WORDS = 5
#: Documents that train the scorer, those with the smallest hash.
TRAINING_ROWS = 6000
BUCKETS = 1024

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>{}~^\\"))
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
UPPER = np.isin(np.arange(256), range(65, 91))


def aspects(run: W.Run) -> np.ndarray:
    """(rows, labellers) values behind the votes; 0 for texts of under ``MIN_WORDS`` words."""
    per_byte = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[run.data])])[run.row_start])
    words = np.maximum(run.counts, 1)
    row = np.repeat(np.arange(len(run.counts)), run.counts)
    same = np.zeros(len(row), dtype=bool)
    same[1:] = (run.hashes[1:] == run.hashes[:-1]) & (row[1:] == row[:-1])
    found, counts = W.shingles(run, 5, short=False)
    distinct = W.distinct(found, counts)[1]
    different = W.distinct(run.hashes.copy(), run.counts)[1]
    out = np.stack(
        [
            per_byte(SYMBOL) / words,
            per_byte(UPPER) / np.maximum(per_byte(LETTER), 1),
            per_byte(np.arange(256) == ord("!")) / words,
            np.bincount(row[same], minlength=len(words)) / words,
            (counts - distinct) / np.maximum(counts, 1),
            np.where(run.counts >= 30, 1 - different / words, 0),
            np.bincount(row, run.ends - run.starts, minlength=len(words)) / words,
        ],
        axis=1,
    )
    out[run.counts < MIN_WORDS] = 0
    return out


def votes(values: np.ndarray) -> np.ndarray:
    """The labellers that call each row junk, as bits of one number."""
    return (values >= np.array(list(LABELLERS.values()))) @ (1 << np.arange(len(LABELLERS)))


def junk_posterior(patterns: np.ndarray, counts: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """(probability of junk for each vote pattern, how often each labeller is right when it calls a text junk).

    Junk comes in kinds, and a labeller made for one kind is silent on others. So there is
    one hidden class for clean texts and one for each labeller's kind of junk, each with its
    own rate of votes from every labeller; within a class, labellers vote independently.
    """
    n = len(LABELLERS)
    voted = (patterns[:, None] >> np.arange(n)) & 1
    rates = np.concatenate([np.full((1, n), 0.001), np.where(np.eye(n, dtype=bool), 0.9, 0.1)])
    prior = np.concatenate([[0.9], np.full(n, 0.1 / n)])
    for _ in range(steps):
        score = np.log(prior) + voted @ np.log(rates).T + (1 - voted) @ np.log1p(-rates).T
        share = np.exp(score - score.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        weight = share.T * counts
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + n + 1)
        rates = (weight @ voted + 0.01) / (weight.sum(axis=1, keepdims=True) + 1)
    junk = 1 - share[:, 0]
    return junk, (junk * counts) @ voted / np.maximum(counts @ voted, 1)


def features(run: W.Run) -> np.ndarray:
    """(rows, BUCKETS + labellers + 1): root shares of hashed three-byte groups, capped aspects, and a constant."""
    low = W.LOWER[run.data].astype(np.uint32)
    size = np.diff(run.row_start)
    row = np.repeat(np.arange(len(size)), size)
    group = np.zeros(len(low), dtype=np.uint32)
    if len(low) > 2:
        group[:-2] = (low[:-2] | low[1:-1] << 8 | low[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(22)
    share = np.bincount(row * BUCKETS + group, minlength=len(size) * BUCKETS).reshape(len(size), BUCKETS)
    share = np.sqrt(share / np.maximum(size, 1)[:, None])
    scaled = np.minimum(aspects(run) / np.array(list(LABELLERS.values())), 2)
    return np.concatenate([share, scaled, np.ones((len(size), 1))], axis=1).astype(np.float32)


def fit(x: np.ndarray, junk: np.ndarray, steps: int = 400, rate: float = 1.0, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on probabilities, by gradient steps with momentum; both classes weigh the same."""
    weight = junk / max(junk.sum(), 1e-9) + (1 - junk) / max((1 - junk).sum(), 1e-9)
    coefficients, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    target = (junk / max(junk.sum(), 1e-9)) / weight
    for _ in range(steps):
        error = weight / 2 * (1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30))) - target)
        speed = 0.9 * speed - rate * (error @ x + decay * coefficients)
        coefficients += speed
    return coefficients


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in W.runs(batch.column("text")):
            keys = batch.column("row_key").slice(run.first_row, len(run.counts))
            yield pa.RecordBatch.from_arrays([keys, pa.array(votes(aspects(run)).astype(np.int32))], names=["row_key", "votes"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in W.runs(batch.column("text")):
            rows = [x.tobytes() for x in features(run)]
            part = batch.slice(run.first_row, len(rows))
            yield pa.RecordBatch.from_arrays([part.column("votes"), pa.array(rows, pa.binary())], names=["votes", "features"])


def _score(coefficients: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in W.runs(batch.column("text")):
                part = batch.slice(run.first_row, len(run.counts))
                clean = 1 / (1 + np.exp(np.clip(features(run) @ coefficients, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("row_key"), pa.array(clean.astype(np.float64))],
                    names=["doc_id", "row_key", "score"],
                )

    return score


def train(docs: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Coefficients of the scorer, learnt from ``docs`` (doc_id, text) without labels.

    Vote patterns are counted over all documents. Half of the ``training_rows`` are documents
    that some labeller calls junk, half are others, as far as there are enough.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text")
    voted = materialize(texts.mapInArrow(_vote, "row_key long, votes int"), "votes")
    counted = voted.groupBy("votes").count().toPandas()
    if not len(counted):
        return np.zeros(BUCKETS + len(LABELLERS) + 1)
    junk, _ = junk_posterior(counted["votes"].to_numpy(), counted["count"].to_numpy())
    posterior = dict(zip(counted["votes"], junk))
    half = lambda condition: voted.where(condition).distinct().orderBy(F.xxhash64("row_key"), "row_key").limit(training_rows // 2)
    sample = materialize(half("votes > 0").union(half("votes = 0")), "training-rows")
    rows = texts.join(F.broadcast(sample), "row_key").mapInArrow(_describe, "votes int, features binary").limit(2 * training_rows)
    rows = rows.toPandas()
    x = np.stack([np.frombuffer(f, dtype=np.float32) for f in rows["features"]])
    return fit(x, rows["votes"].map(posterior).to_numpy(dtype=float))


def classify(docs: DataFrame, coefficients: np.ndarray) -> DataFrame:
    """(doc_id, row_key, score) for each row of ``docs``: the probability that the text is clean.

    NULL and empty texts are scored like any other, from the scorer's constant alone.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    return texts.mapInArrow(_score(coefficients), "doc_id long, row_key long, score double")


def drop_junk(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that a classifier trained on them scores below ``threshold``."""
    rejected = classify(docs, train(docs)).where(F.col("score") < threshold).select(F.col("row_key").alias("_row")).distinct()
    keyed = docs.withColumn("_row", F.xxhash64(F.col("doc_id"), F.col("text")))
    return keyed.join(rejected, "_row", "left_anti").select(*docs.columns)


def quality_report(spark, data_dir: str) -> DataFrame:
    """Score of every document, and whether it is clean enough to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return classify(docs, train(docs)).select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))

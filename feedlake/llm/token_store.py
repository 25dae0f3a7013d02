"""Token ids of a corpus in binary shards, each with a minimal perfect hash index.

Layout of a shard file (little-endian):

    ids       all ids of its documents, in order, two bytes each if the vocabulary allows, else four
    ends      uint64 per document: number of ids up to its end
    prints    uint32 per key: fingerprint of the key in this slot
    rows      uint32 per key: first document of this key
    levels    the perfect hash: bits of all levels, eight to a byte
    footer    six int64: magic, bytes per id, and the numbers of ids, documents, keys and bits

A key's slot is the rank of its bit among all bits set, so keys need no
table of their own. The fingerprint tells a stored key from a strange one
(wrong once in four billion).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.tokens import encoder
from feedlake.llm.words import mix
from feedlake.session import scratch_dir
from feedlake.sources import fs

MAGIC = 0x314B4F54
#: Bits per key that is still without a slot, on each level.
ROOM = 2


def _hash(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(mix(keys.astype(np.int64).view(np.uint64)) + np.uint64(level + 1))


class PerfectHash:
    """Maps n distinct integer keys to 0 .. n-1.

    On each level the keys left over are hashed to bits. A key alone on its
    bit stays there; those that collide go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray]) -> None:
        self.levels = levels
        self.ranks = []
        before = 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits) - 1)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = max(64, ROOM * len(keys))
            at = (_hash(keys, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that wasn't stored gets any slot or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        for level, bits in enumerate(self.levels):
            todo = np.flatnonzero(out < 0)
            at = (_hash(keys[todo], level) % np.uint64(len(bits))).astype(np.int64)
            out[todo] = np.where(bits[at], self.ranks[level][at], -1)
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_hash(keys, 1 << 20) >> np.uint64(32)).astype("<u4")


class Shard:
    """Constant-time access to the ids of one shard file."""

    def __init__(self, uri: str) -> None:
        store, path = pafs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        tail = np.frombuffer(self.file.read_at(48, size - 48), dtype="<i8")
        if tail[0] != MAGIC:
            raise ValueError(f"{uri} is not a token shard")
        self.width, self.n_ids, n_docs, n_keys, n_bits = (int(x) for x in tail[1:])
        begin = self.width * self.n_ids
        index = self.file.read_at(size - 48 - begin, begin)
        read = lambda kind, n, at: np.frombuffer(index, dtype=kind, count=n, offset=at)
        self.ends = np.concatenate([[0], read("<u8", n_docs, 0).astype(np.int64)])
        at = 8 * n_docs
        self.prints, self.rows = read("<u4", n_keys, at), read("<u4", n_keys, at + 4 * n_keys)
        at += 8 * n_keys
        bits = np.unpackbits(read("u1", -(-n_bits // 8), at), count=n_bits).astype(bool)
        levels, left = [], n_keys
        while left:
            levels.append(bits[: max(64, ROOM * left)])
            bits = bits[len(levels[-1]) :]
            left -= int(levels[-1].sum())
        self.hash = PerfectHash(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first document of each key, or -1."""
        if not len(self.prints):
            return np.full(len(keys), -1, dtype=np.int64)
        slot = self.hash.slots(keys)
        return np.where((slot >= 0) & (self.prints[slot] == _fingerprints(keys)), self.rows[slot].astype(np.int64), -1)

    def ids(self, row: int) -> np.ndarray:
        """The ids of a document, four bytes each."""
        low, high = int(self.ends[row]), int(self.ends[row + 1])
        body = self.file.read_at(self.width * (high - low), self.width * low)
        return np.frombuffer(body, dtype=f"<u{self.width}").astype("<u4")


def _write_index(out, width: int, keys: list[int | None], ends: np.ndarray) -> None:
    known = np.array([k is not None for k in keys], dtype=bool)
    unique, first = np.unique(np.array([k for k in keys if k is not None], dtype=np.int64), return_index=True)
    table = PerfectHash.build(unique)
    order = np.argsort(table.slots(unique))
    bits = np.concatenate(table.levels) if table.levels else np.zeros(0, dtype=bool)
    out.write(ends.astype("<u8").tobytes())
    out.write(_fingerprints(unique)[order].tobytes())
    out.write(np.flatnonzero(known)[first][order].astype("<u4").tobytes())
    out.write(np.packbits(bits).tobytes())
    total = int(ends[-1]) if len(ends) else 0
    out.write(np.array([MAGIC, width, total, len(keys), len(unique), len(bits)], dtype="<i8").tobytes())


def _write_shard(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One file for each partition; its name is new for each attempt, and only that of a finished one is listed."""
        encode = encoder(tokenizer)
        width = 2 if max(encode.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else 4
        store, path = pafs.FileSystem.from_uri(folder)
        store.create_dir(path)
        shard, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tokens"
        keys, counts = [], []
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                first, done = len(keys), len(counts)
                for ids, sizes in encode.encode(batch.column("text")):
                    ids = np.insert(ids, np.cumsum(sizes), end_id)
                    out.write(ids.astype(f"<u{width}").tobytes())
                    counts.append(sizes + 1)
                keys += batch.column("doc_id").to_pylist()
                rows = np.arange(first, len(keys))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"), pa.array(np.full(len(rows), shard, np.int32)), pa.array(rows),
                        pa.array(np.concatenate(counts[done:] or [np.zeros(0, np.int64)])), pa.array([name] * len(rows), pa.string()),
                    ],
                    names=["doc_id", "shard", "row", "n_tokens", "file"],
                )
            _write_index(out, width, keys, np.cumsum(np.concatenate(counts)) if counts else np.zeros(0, np.int64))

    return write


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write its ids to shards in ascending doc_id order.

    ``tokenizer`` is a byte-level tokenizer file that every executor can read, and
    ``end_id`` follows the ids of each document. NULL texts count as empty. Rows without a doc_id come first
    and can only be read in order; rows that share one lie side by side, and the index points to the first.
    ``folder`` must not exist yet; it gets the shards and ``documents``, a table that lists what lies where.
    """
    order = ["doc_id", "_tie"]
    listed = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_tie")
        .mapInArrow(_write_shard(folder, tokenizer, end_id), "doc_id long, shard int, row long, n_tokens long, file string")
    )
    listed.write.parquet(f"{folder}/documents")


def _read_shard(folder: str):
    def read(table: pa.Table) -> pa.Table:
        """Look up each document of a shard by its key and take its ids from the file."""
        table = table.sort_by("row")
        shard = Shard(f"{folder}/{table['file'][0].as_py()}")
        keyed = np.array([k is not None for k in table["doc_id"].to_pylist()], dtype=bool)
        keys = table["doc_id"].fill_null(0).to_numpy()
        rows = np.arange(len(keys))
        found = shard.find(keys[keyed])
        if (found < 0).any():
            raise ValueError("a document is missing from the index of its shard")
        rows[keyed] = found + np.arange(len(found)) - np.searchsorted(keys[keyed], keys[keyed])
        sums = [zlib.crc32(shard.ids(int(row)).tobytes()) for row in rows]
        return pa.table(
            {
                "doc_id": table["doc_id"], "shard": table["shard"], "start": shard.ends[rows],
                "n_tokens": shard.ends[rows + 1] - shard.ends[rows], "ids_crc32": np.array(sums, dtype=np.int64),
            }
        )

    return read


def read_token_summary(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the shards.

    ``start`` counts the ids of all documents before it, and ``ids_crc32`` covers
    its ids as little-endian unsigned 32-bit integers.
    """
    listed = spark.read.parquet(f"{folder}/documents")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = listed.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    sizes = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    shards = (listed.agg(F.max("shard")).first()[0] or 0) + 1
    read = (
        listed.repartition(shards, "shard")  # the list is short, but each shard is worth a task
        .groupBy("shard")
        .applyInArrow(_read_shard(folder), "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    )
    return read.join(sizes, "shard").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


class TokenStore:
    """Ids of single documents by key: which shard holds a key is known from the shards' first and last keys."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        ranges = spark.read.parquet(f"{folder}/documents").where("doc_id is not null").groupBy("shard", "file")
        self.ranges = sorted(tuple(r) for r in ranges.agg(F.min("doc_id"), F.max("doc_id")).collect())
        self.open: dict[str, Shard] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """The ids of the first document with this doc_id, or None."""
        for _, file, low, high in self.ranges:
            if low <= doc_id <= high:
                shard = self.open.setdefault(file, None) or Shard(f"{self.folder}/{file}")
                self.open[file] = shard
                row = int(shard.find(np.array([doc_id]))[0])
                if row >= 0:
                    return shard.ids(row)
        return None


def store_tokens(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a new token store in the shared checkpoint folder and summarise it as read back."""
    spark = docs.sparkSession
    folder = fs.qualified(spark, scratch_dir(spark, "tokens"))
    write_tokens(docs, tokenizer, folder, end_id)
    return read_token_summary(spark, folder)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read back from the binary shards."""
    import os

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return store_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

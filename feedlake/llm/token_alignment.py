"""Which tokens of two tokenizers cover the same text, and how often across a corpus.

Every text is encoded by both tokenizers and cut where tokens of both end. Two tokens that share
at least one byte are linked. To judge a link by how common it is, all links of the corpus are counted by
their pair of ids.

The counts are kept in shards by the second tokenizer's ids. A shard has a minimal perfect hash of its distinct
pairs and a dense vector of counts, indexed by that hash; parts of the corpus add up their own vectors, and these are
summed as a tree. The second pass reads the stored links again and looks up their pairs, which the stored
keys verify. A shard is never larger than the two vocabularies allow, however large the corpus is.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.token_store import PerfectHash
from feedlake.llm.tokens import Encoder, PieceEncoder, encoder, slices
from feedlake.llm.words import CHUNK_BYTES, text_buffers
from feedlake.session import arrow_batches, materialize

SHARDS = 64
#: Rows of a shard that one task adds up.
FAN_IN = 256
#: Pieces in each half of an encoder's cache; a worker has two encoders.
CACHE_PIECES = 120_000
#: Bytes of text whose links are stored as one row.
ROW_BYTES = CHUNK_BYTES
#: Documents handed to an encoding worker at a time.
BATCH_ROWS = 500
#: A pair of ids as one number.
PAIR = 1 << 32

ENCODED = "chunk long, doc_ids array<long>, link_ends binary, steps binary, codes binary"


def byte_level_tokens(tokenizer: Encoder) -> list[bytes]:
    """The bytes of each token of a byte-level tokenizer.

    Its vocabulary writes visible characters of Latin-1 as they are, and the other bytes as the characters from U+0100 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    value = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokens = [b""] * tokenizer.tokenizer.get_vocab_size()
    for token, i in tokenizer.tokenizer.get_vocab().items():
        tokens[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
    return tokens


def piece_tokens(tokenizer: PieceEncoder) -> list[bytes]:
    """The bytes of each token of a SentencePiece model; U+2581 stands for a space."""
    model = tokenizer.model
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def _same_bytes(ids: np.ndarray, counts: np.ndarray, tokens: pa.Array, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each row, whether its tokens put together are its text."""
    joined, offsets = text_buffers(tokens.take(pa.array(ids)))
    ends = offsets[np.concatenate([[0], np.cumsum(counts)])]
    same = np.diff(ends) == np.diff(edges)
    for row in np.flatnonzero(same):
        same[row] = np.array_equal(joined[ends[row] : ends[row + 1]], data[edges[row] : edges[row + 1]])
    return same


def _encode(a_path: str, b_path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each chunk of documents. Documents whose tokens don't give back the text have no links."""
        a, b = encoder(a_path, plain_specials=True), encoder(b_path)
        a.cache_pieces = b.cache_pieces = CACHE_PIECES
        a.run_bytes = b.run_bytes = CHUNK_BYTES
        a_tokens, b_tokens = pa.array(byte_level_tokens(a), pa.binary()), pa.array(piece_tokens(b), pa.binary())
        a_sizes, b_sizes = (pc.binary_length(tokens).to_numpy() for tokens in (a_tokens, b_tokens))
        chunks = count(TaskContext.get().partitionId() << 32)

        def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            texts = batch.column("spaced")
            data, offsets = text_buffers(texts)
            encoded = zip(slices(offsets, ROW_BYTES), a.encode(texts, ROW_BYTES), b.encode(texts, ROW_BYTES))
            for (row, stop), (a_ids, a_counts), (b_ids, b_counts) in encoded:
                edges = offsets[row : stop + 1]
                same = _same_bytes(a_ids, a_counts, a_tokens, data, edges) & _same_bytes(b_ids, b_counts, b_tokens, data, edges)
                a_ids, b_ids = a_ids[np.repeat(same, a_counts)], b_ids[np.repeat(same, b_counts)]
                links, link_ends = align(a_ids, b_ids, np.diff(edges) * same, a_sizes, b_sizes)
                steps, codes = np.unique(links, return_inverse=True)
                packed = pa.compress(codes.astype(_code_type(steps)).tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([next(chunks)]), pa.array([batch.column("doc_id")[row:stop].to_pylist()], pa.list_(pa.int64())),
                        *(pa.array([body], pa.binary()) for body in (link_ends.astype("<i8").tobytes(), steps.tobytes(), packed)),
                    ],
                    names=["chunk", "doc_ids", "link_ends", "steps", "codes"],
                )
                pa.default_memory_pool().release_unused()  # Arrow would keep what the largest chunk took

        yield from chain.from_iterable(map(encode_batch, batches))  # lets go of a batch before the next is read
        a.forget()  # the later passes need the memory
        b.forget()

    return encode


def align(a_ids: np.ndarray, b_ids: np.ndarray, sizes: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(links, number of links up to the end of each text) of texts of ``sizes`` bytes whose tokens cover the same bytes.

    ``a_sizes`` and ``b_sizes`` hold the bytes of each token id. Between two neighbouring token ends, whichever tokenizer they
    belong to, lie exactly one token of each. So every such stretch is one link. It is written as its pair of ids
    times four, plus one if the first token ends with it and two if the second does. That tells all tokens and groups.
    """
    a_at, b_at = np.cumsum(a_sizes[a_ids]), np.cumsum(b_sizes[b_ids])
    ends = np.zeros(int(a_at[-1]) + 1 if len(a_at) else 1, dtype=np.uint8)
    ends[a_at] |= 1
    ends[b_at] |= 2
    at = np.flatnonzero(ends)
    done = ends[at]
    a, b = (np.cumsum(ended, dtype=np.int32) - ended for ended in (done & 1, done >> 1))
    pairs = b_ids[b].astype(np.int64) * PAIR + a_ids[a]
    return 4 * pairs + done, np.searchsorted(at, np.cumsum(sizes), side="right")


def _code_type(steps: np.ndarray) -> np.dtype:
    return np.dtype("<u2" if len(steps) <= 1 << 16 else "<u4")


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(link ends, distinct links in ascending order, which of them each link is) of a stored chunk."""
    link_ends, steps = (np.frombuffer(row[name], dtype="<i8") for name in ("link_ends", "steps"))
    kind = _code_type(steps)
    codes = pa.decompress(row["codes"], int(link_ends[-1]) * kind.itemsize, codec="zstd", asbytes=True)
    return link_ends, steps, np.frombuffer(codes, dtype=kind)


def _by_shard(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, edges): ``pairs[order]`` lists the pairs shard by shard, and ``edges`` says where each shard begins."""
    shard = (pairs // PAIR % SHARDS).astype(np.uint8)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(SHARDS + 1))


def _chunk_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pairs of each chunk with their numbers of links, one row for each shard."""
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            _, steps, codes = _read(row)
            pairs, first = np.unique(steps >> 2, return_index=True)
            links = np.add.reduceat(np.bincount(codes, minlength=len(steps)), first) if len(first) else first
            order, edges = _by_shard(pairs)
            own = [order[i:j] for i, j in zip(edges, edges[1:])]
            used = [s for s in range(SHARDS) if len(own[s])]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int32()), pa.array([row["chunk"]] * len(used), pa.int64()),
                    pa.array([pairs[own[s]].tobytes() for s in used], pa.binary()), pa.array([links[own[s]].tobytes() for s in used], pa.binary()),
                ],
                names=["shard", "chunk", "pairs", "links"],
            )


def _numbers(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(body, dtype="<i8") for body in column.to_pylist()]


def _row(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """One row for the shard and part of ``table``."""
    named = {name: pa.array([values.tobytes()], pa.binary()) for name, values in columns.items()}
    return pa.table({"shard": table["shard"][:1], "part": table["part"][:1], **named})


def _union(table: pa.Table) -> pa.Table:
    return _row(table, pairs=np.unique(np.concatenate(_numbers(table["pairs"]))))


def _sum(table: pa.Table) -> pa.Table:
    total = np.zeros(len(table["vector"][0].as_py()) // 8, dtype=np.int64)
    for vector in _numbers(table["vector"]):
        total += vector
    return _row(table, vector=total)


def _in_slots(table: pa.Table) -> pa.Table:
    """Lay the distinct pairs of a shard into the slots of their perfect hash."""
    pairs = np.frombuffer(table["pairs"][0].as_py(), dtype="<i8")
    table_of_pairs = PerfectHash.build(pairs)
    keys = np.empty_like(pairs)
    keys[table_of_pairs.slots(pairs)] = pairs
    levels = pa.array([[np.packbits(bits).tobytes() for bits in table_of_pairs.levels]], pa.list_(pa.binary()))
    sizes = pa.array([[len(bits) for bits in table_of_pairs.levels]], pa.list_(pa.int64()))
    return pa.table({"shard": table["shard"], "keys": pa.array([keys.tobytes()], pa.binary()), "levels": levels, "sizes": sizes})


def _slots(index: pa.Table, pairs: np.ndarray) -> np.ndarray:
    """The slot of each pair, checked against the key stored there."""
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(index["levels"][0].as_py(), index["sizes"][0].as_py())]
    slots = PerfectHash(levels).slots(pairs)
    if not np.array_equal(np.frombuffer(index["keys"][0].as_py(), dtype="<i8")[slots], pairs):
        raise ValueError("a pair is missing from the index")
    return slots


def _vector(rows: pa.Table, index: pa.Table) -> pa.Table:
    """The counts of a part of the corpus as a dense vector over the slots of a shard; none if it has none of its pairs."""
    if not len(rows):
        return rows.select(["shard", "part", "links"]).rename_columns(["shard", "part", "vector"])
    pairs, links = np.concatenate(_numbers(rows["pairs"])), np.concatenate(_numbers(rows["links"]))
    size = len(index["keys"][0].as_py()) // 8
    counts = np.zeros(size, dtype=np.int64)
    np.add.at(counts, _slots(index, pairs), links)
    return _row(rows, vector=counts)


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    """Each chunk's pairs with their counts; the lowest bit says whether no pair with the same second id has more."""
    if not len(rows):
        return rows.select(["chunk", "shard", "links"]).rename_columns(["chunk", "shard", "answers"])
    keys, counts = (np.frombuffer(index[c][0].as_py(), dtype="<i8") for c in ("keys", "vector"))
    second, place = np.unique(keys // PAIR, return_inverse=True)
    most = np.zeros(len(second), dtype=np.int64)
    np.maximum.at(most, place, counts)
    answers = 2 * counts + (counts == most[place])
    wanted = _numbers(rows["pairs"])
    slots = _slots(index, np.concatenate(wanted))
    found = np.split(answers[slots], np.cumsum([len(w) for w in wanted])[:-1])
    return pa.table({"chunk": rows["chunk"], "shard": rows["shard"], "answers": pa.array([f.tobytes() for f in found], pa.binary())})


def _tree(rows: DataFrame, parts: int, combine: Callable, schema: str) -> DataFrame:
    """Combine the rows of each shard, at most about ``FAN_IN`` at a time, until one is left."""
    while True:
        parts = max(1, -(-parts // FAN_IN))
        rows = rows.withColumn("part", F.pmod("part", F.lit(parts)).cast("int"))
        rows = rows.groupBy("shard", "part").applyInArrow(combine, f"shard int, part int, {schema}")
        if parts == 1:
            return rows


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the links of each chunk again, now with the counts of their pairs, and describe each document."""
    span, written = 0, None
    for batch in batches:
        for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
            link_ends, steps, codes = _read(row)
            pairs, place = np.unique(steps >> 2, return_inverse=True)
            answers = np.empty(len(pairs), dtype=np.int64)
            answers[_by_shard(pairs)[0]] = np.frombuffer(b"".join(f["answers"] for f in row["found"] or []), dtype="<i8")
            answer = answers[place]
            until = lambda values: np.concatenate([[0], np.cumsum(values[codes], dtype=np.int64)])[link_ends]

            # A group lists its tokens of the first tokenizer, then those of the second.
            a_done, b_done = ((steps & bit > 0)[codes] for bit in (1, 2))
            both = a_done & b_done
            group = np.cumsum(both, dtype=np.int32) - both
            a_group, b_group = group[a_done], group[b_done]
            a_ids, b_ids = (steps >> 2) % PAIR, (steps >> 2) // PAIR
            highest = int(max(a_ids.max(initial=0), b_ids.max(initial=0)))
            if highest >= span:
                span = highest + 1
                numbers = pa.array(np.arange(span)).cast(pa.string())
                written = pa.concat_arrays([pc.binary_join_element_wise(numbers, mark, "") for mark in ",|;"])
            a_last, b_last = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (a_group, b_group))
            listed = np.empty(len(a_group) + len(b_group), dtype=np.int64)
            listed[np.arange(len(a_group)) + np.searchsorted(b_group, a_group)] = a_ids[codes[a_done]] + a_last * span
            listed[np.arange(len(b_group)) + np.searchsorted(a_group, b_group, side="right")] = b_ids[codes[b_done]] + b_last * 2 * span
            data, offsets = text_buffers(written.take(pa.array(listed)))
            a_ends, b_ends = until(steps & 1), until(steps >> 1 & 1)
            ends = offsets[a_ends + b_ends]
            groups = [data[i : max(i, j - 1)].tobytes().decode() for i, j in zip(np.concatenate([[0], ends[:-1]]), ends)]
            totals = {
                "n_a": a_ends, "n_b": b_ends, "n_groups": until(steps & 3 == 3), "n_links": link_ends,
                "n_best": until(answer & 1), "count_sum": until(answer >> 1),
            }
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), *(pa.array(np.diff(v, prepend=0), pa.int64()) for v in totals.values()), pa.array(groups, pa.string())],
                names=["doc_id", *totals, "groups"],
            )
            pa.default_memory_pool().release_unused()


def align_tokenizers(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) for each row of ``docs`` (doc_id, text).

    ``a_path`` is a byte-level tokenizer file and ``b_path`` a SentencePiece model; every executor must be able to read both.
    A space is put before each text, and names of special tokens count as plain text. ``n_best`` counts the links
    whose pair is the most common one of its second id, ties included, and ``count_sum`` adds up the counts of the pairs
    of all links. ``groups`` lists the ids between common ends, like ``5,6|7;8|9``. Texts that are NULL or
    empty, or that the tokens of one side don't give back byte for byte, have no tokens: zeros and an empty
    ``groups``. Repeated rows each count and each get a row.
    """
    spaced = F.when(F.col("text") != "", F.concat(F.lit(" "), F.col("text"))).otherwise("").alias("spaced")
    encoded = docs.select(F.col("doc_id").cast("long"), spaced).mapInArrow(_encode(a_path, b_path), ENCODED)
    with arrow_batches(docs.sparkSession, BATCH_ROWS):
        encoded = materialize(encoded, "encoded-texts")
    pairs = encoded.drop("doc_ids").mapInArrow(_chunk_pairs, "shard int, chunk long, pairs binary, links binary")
    chunks = encoded.count()
    parts = max(1, -(-chunks // FAN_IN))
    spread = F.pmod(F.xxhash64("chunk"), F.lit(1 << 30))
    pairs = materialize(pairs.withColumn("part", spread), "chunk-pairs")

    distinct = _tree(pairs.select("shard", "part", "pairs"), chunks, _union, "pairs binary")
    index = distinct.groupBy("shard").applyInArrow(_in_slots, "shard int, keys binary, levels array<binary>, sizes array<long>")
    index = materialize(index, "pair-index")
    each_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    own = pairs.withColumn("part", F.pmod("part", F.lit(parts)).cast("int")).groupBy("shard", "part")
    vectors = own.cogroup(index.select("*", each_part).groupBy("shard", "part")).applyInArrow(_vector, "shard int, part int, vector binary")
    counted = materialize(index.join(_tree(vectors, parts, _sum, "vector binary").drop("part"), "shard"), "pair-counts")
    answers = own.cogroup(counted.select("*", each_part).groupBy("shard", "part")).applyInArrow(_look_up, "chunk long, shard int, answers binary")
    answers = answers.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("shard", "answers"))).alias("found"))
    return encoded.join(answers, "chunk", "left").mapInArrow(
        _judge,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string",
    )


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = align_tokenizers(docs, a_path, b_path)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select(*aligned.columns[:-1], digest.alias("groups_sha256"))

"""A Merkle manifest of a document table: one root digest, and a proof for every document.

A document's place in its language's tree is its rank by doc_id. No sort finds it:
each run of 32,768 ids has a bitmap of the ids in use, a directory holds how many
ids lie before each bitmap, and the bits set below an id's own bit give the rest. Digests then go
to the array slot that their rank names. Eight slots make a parent, and a task
works off up to four levels at once, so a tree of a billion documents needs three shuffles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.operators.joins import broadcast_if_small
from feedlake.session import materialize

FAN = 8
#: Levels that one task works off, and the nodes that it then holds at most.
LEVELS = 4
BLOCK = FAN**LEVELS
#: Ids under one bitmap, as many as Spark's bitmap functions take.
BITMAP_IDS = 1 << 15

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree long, place long, digest string, levels int"
PATHS = "tree long, place long, lefts array<string>, rights array<string>"


def leaf_digest(values: list[Column]) -> Column:
    """SHA-256 of each value's UTF-8 byte count, a colon and the value, put together; a NULL is written ``-``."""
    written = []
    for value in values:
        text = value.cast("string")
        written.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text), F.lit(":"), text)))
    return F.sha2(F.concat(*written), 256)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(count: int) -> int:
    """Levels above ``count`` leaves, until one node is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // FAN), levels + 1
    return levels


def _tree(slots: list[str], levels: int) -> list[list[str]]:
    """The nodes of each level, from ``slots`` up."""
    rows = [slots]
    for _ in range(levels):
        below = rows[-1]
        rows.append([_digest(below[i : i + FAN]) for i in range(0, len(below), FAN)])
    return rows


def _slots(places: list[int], digests: list[str]) -> list[str]:
    """Digests by their place in the block. Of several at one place, the smallest counts."""
    first = min(places) // BLOCK * BLOCK
    slots = [""] * (max(places) - first + 1)
    for place, digest in zip(places, digests):
        slots[place - first] = min(slots[place - first] or digest, digest)
    return slots


def _block_root(table: pa.Table) -> pa.Table:
    places, levels = table["place"].to_pylist(), table["levels"][0].as_py()
    root = _tree(_slots(places, table["digest"].to_pylist()), min(levels, LEVELS))[-1][0]
    return pa.table(
        {
            "tree": pa.array([table["tree"][0].as_py()], pa.int64()), "place": pa.array([places[0] // BLOCK], pa.int64()),
            "digest": [root], "levels": pa.array([max(levels - LEVELS, 0)], pa.int32()),
        }
    )


def _paths(nodes: pa.Table, above: pa.Table) -> Iterator[tuple[int, list[str], list[str]]]:
    """(row, lefts, rights) of each node: its siblings before and after it on every level up to the root."""
    places = nodes["place"].to_pylist()
    rows = _tree(_slots(places, nodes["digest"].to_pylist()), min(nodes["levels"][0].as_py(), LEVELS))
    upper = above["lefts"][0].as_py(), above["rights"][0].as_py()
    for row, place in enumerate(places):
        at, lefts, rights = place % BLOCK, [], []
        for level in rows[:-1]:
            run = at // FAN * FAN
            lefts.append("".join(level[run:at]))
            rights.append("".join(level[at + 1 : run + FAN]))
            at //= FAN
        yield row, lefts + upper[0], rights + upper[1]


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    _, lefts, rights = zip(*_paths(nodes, above))
    texts = pa.list_(pa.string())
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "lefts": pa.array(lefts, texts), "rights": pa.array(rights, texts)})


def fold(leaf: str, lefts: list[str], rights: list[str]) -> str:
    """The root that ``leaf`` leads to with these siblings."""
    for left, right in zip(lefts, rights):
        leaf = _digest([left, leaf, right])
    return leaf


def _prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every document of a block."""
    found, proofs, roots = nodes["found"].to_pylist(), [], []
    for row, lefts, rights in _paths(nodes, above):
        proofs.append(_digest([part for pair in zip(lefts, rights) for part in pair]))
        roots.append(fold(found[row], lefts, rights))
    return nodes.select(["tree", "doc_id", "digest", "copies"]).append_column("proof", [proofs]).append_column("folded", [roots])


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).cast("long").alias("block"))


def _reduce(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes``, the roots of their blocks, those of these, and so on until every tree is one node."""
    stages = [nodes]
    for _ in range(max(1, math.ceil(_levels(most) / LEVELS))):
        below = stages[-1].select("tree", "place", "digest", "levels")
        stages.append(materialize(_blocks(below).applyInArrow(_block_root, NODE), "merkle-nodes"))
    return stages


def _descend(nodes: DataFrame, above: DataFrame, visit: Callable, schema: str) -> DataFrame:
    """``visit`` each block of ``nodes`` together with the path of its root."""
    upper = above.select("tree", F.col("place").alias("block"), "lefts", "rights").groupBy("tree", "block")
    return _blocks(nodes).cogroup(upper).applyInArrow(visit, schema)


def _rank(ids: DataFrame) -> DataFrame:
    """``ids`` (tree, doc_id, ...) with ``place``: how many different ids of the tree are smaller."""
    ids = ids.withColumn("run", F.shiftright("doc_id", 15)).withColumn("bit", F.col("doc_id").bitwiseAND(F.lit(BITMAP_IDS - 1)))
    bitmaps = ids.groupBy("tree", "run").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmaps = materialize(bitmaps.withColumn("n", F.bitmap_count("bits")), "id-bitmaps")
    before = Window.partitionBy("tree").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    directory = bitmaps.select("tree", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    whole = F.floor(F.col("bit") / 8).cast("int")
    byte = F.conv(F.hex(F.substring("bits", whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.bitmap_count(F.substring("bits", F.lit(1), whole)) + F.bit_count(
        byte.bitwiseAND((F.pow(F.lit(2), F.col("bit") % 8) - 1).cast("int"))
    )
    ranked = ids.join(bitmaps.drop("n"), ["tree", "run"]).join(directory, ["tree", "run"])
    return ranked.withColumn("place", (F.col("before") + below).cast("long")).drop("run", "bit", "bits", "before")


def prove_documents(docs: DataFrame, found: Column | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row of ``docs``.

    ``docs`` has doc_id, source, lang, n_chars and text, of which the manifest is made; other columns are
    ignored. ``found`` is the text met later, which is checked against it (by default the text itself).
    Each language has its own tree, whose root is ``subroot``. The subroots, ordered by language with NULL first,
    make up the tree of ``root``. ``proof_sha256`` covers a document's siblings on all levels, from its own up,
    and ``folded_root`` is what the text met later and these siblings lead to.

    Equal rows each get a row. Where different rows share language and doc_id, the manifest
    holds the smallest of their leaves, and the others don't verify. A row without a doc_id has a leaf but
    no place in a tree: it has no proof and isn't verified. An empty table gives an empty result.
    """
    texts = docs.select(*FIELDS, (F.col("text") if found is None else found).alias("found"))
    digest = leaf_digest([F.col(c) for c in FIELDS])
    later = leaf_digest([F.col("found") if c == "text" else F.col(c) for c in FIELDS])
    leaves = texts.select(
        F.col("doc_id").cast("long"), "lang", digest.alias("digest"),
        F.when(F.col("found").eqNullSafe(F.col("text")), digest).otherwise(later).alias("found"),
        F.spark_partition_id().alias("part"),  # so that no count is larger than a partition
    )
    leaves = leaves.groupBy("doc_id", "lang", "digest", "found", "part").agg(F.count(F.lit(1)).alias("copies"))
    leaves = materialize(leaves.drop("part"), "leaves")

    placed = leaves.where("doc_id is not null")
    trees = placed.groupBy("lang").agg(F.count_distinct("doc_id").alias("n"))
    order = Window.orderBy(F.col("lang").asc_nulls_first())
    trees = materialize(trees.select("lang", "n", (F.row_number().over(order) - 1).cast("long").alias("tree")), "languages")
    most, n_trees = trees.agg(F.coalesce(F.max("n"), F.lit(0)), F.count(F.lit(1))).first()
    height = F.lit(0)
    for level in range(_levels(most)):
        height = F.when(F.col("n") > FAN**level, level + 1).otherwise(height)
    trees = broadcast_if_small(trees.select("lang", "tree", height.alias("levels")))
    nodes = placed.join(trees, placed["lang"].eqNullSafe(trees["lang"])).drop("lang")
    stages = _reduce(materialize(_rank(nodes), "placed-leaves"), most)

    subroots = stages[-1].select("tree", F.col("digest").alias("subroot"))
    tops = _reduce(
        subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("subroot").alias("digest"), F.lit(_levels(n_trees)).alias("levels")),
        n_trees,
    )
    none = F.array().cast("array<string>")
    paths = tops[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"))
    for stage in reversed(tops[:-1]):
        paths = materialize(_descend(stage, paths, _node_paths, PATHS), "merkle-paths")
    paths = paths.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights")
    for stage in reversed(stages[1:-1]):
        paths = materialize(_descend(stage, paths, _node_paths, PATHS), "merkle-paths")
    proven = _descend(
        stages[0].select("tree", "place", "digest", "levels", "doc_id", "found", "copies"), paths, _prove,
        "tree long, doc_id long, digest string, copies long, proof string, folded string",
    ).join(broadcast_if_small(subroots), "tree")

    top = tops[-1].first()
    root = F.lit(top["digest"] if top else None).cast("string")
    missing = F.lit(None).cast("string")
    lost = leaves.where("doc_id is null").withColumns({"subroot": missing, "proof": missing, "folded": missing})
    return (
        proven.drop("tree").unionByName(lost.drop("lang", "found"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", F.when(F.col("subroot").isNotNull(), root).alias("root"),
            F.col("proof").alias("proof_sha256"), F.col("folded").alias("folded_root"),
            F.coalesce(F.col("folded") == root, F.lit(False)).alias("verified"),
        )
    )


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, after the capitals in the texts of a third of them have been changed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    return prove_documents(docs, F.when(changed, lowered).otherwise(F.col("text")))

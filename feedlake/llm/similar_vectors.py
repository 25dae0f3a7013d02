"""Near copies among embedding vectors: cross-polytope hashing with multiprobe buckets, confirmed by cosine.

A hash turns the vector pseudorandomly (three rounds of sign flips and a fast Hadamard transform)
and takes the axis that it then lies closest to. ``ROTATIONS`` such axes make a bucket of one table. A vector
lies in its own bucket of each table and also probes those next in line, so close
vectors on either side of a border still meet.

Equal vectors form a class, and the search runs over classes. The classes of a bucket are compared in blocks
of bounded size. A task returns the number of links of each class, and enough of the links to connect
them, never all pairs. A pair that meets in several tables counts in the first of these.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.graph import connected_components
from feedlake.llm.words import mix, seeds
from feedlake.session import materialize

#: Tables, the axes that name a bucket, and the buckets a vector is in per table, its own included.
#: Two vectors of 64 numbers with a cosine of exactly 0.93 share no bucket with a chance of 1 in 10,000.
TABLES, ROTATIONS, PROBES = 12, 2, 2
#: Classes of one side of a comparison, rows compared at a time, and numbers hashed at a time.
BLOCK, STRIP, SLICE = 2048, 256, 1 << 20
#: Rows of small buckets that one task compares, on average.
TASK_ROWS = 10_000
#: Axes per rotation that probes choose from.
NEXT_AXES = 2


def _hadamard(vectors: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row, up to 64 numbers of a row in one step; lengths stay as they are."""
    rows, size = vectors.shape
    done = 1
    while done < size:
        step = min(64, size // done)
        matrix = np.ones((1, 1), dtype=vectors.dtype)
        while len(matrix) < step:
            matrix = np.block([[matrix, matrix], [matrix, -matrix]]) / np.sqrt(vectors.dtype.type(2))
        # The numbers just transformed go last, so that the next step meets the others.
        vectors = (vectors.reshape(-1, step) @ matrix).reshape(rows, -1, step).swapaxes(1, 2).reshape(rows, size)
        done *= step
    return vectors


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """(rows, TABLES * PROBES) bucket names of unit vectors; the first of each table's is the vector's own."""
    rows, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    padded = np.zeros((rows, size), dtype=np.float32)
    padded[:, :width] = vectors
    flips = np.where(seeds(TABLES * ROTATIONS * 3 * size, 100) >> np.uint64(40) & np.uint64(1), np.float32(1), np.float32(-1))
    choices = np.array(list(itertools.product(range(min(NEXT_AXES, size)), repeat=ROTATIONS)))
    keys = np.empty((rows, TABLES, PROBES), dtype=np.uint64)
    every = np.arange(rows)
    for table, table_flips in enumerate(flips.reshape(TABLES, ROTATIONS, 3, size)):
        loss = np.zeros((rows, len(choices)), dtype=np.float32)
        name = np.full((rows, len(choices)), table + 1, dtype=np.uint64)
        for turn in range(ROTATIONS):
            turned = padded
            for flip in table_flips[turn]:
                turned = _hadamard(turned * flip)
            reach, axes, lengths = np.abs(turned), [], []
            for _ in range(min(NEXT_AXES, size)):
                far = reach.argmax(axis=1)
                axes.append(2 * far + (turned[every, far] < 0))
                lengths.append(reach[every, far])
                reach[every, far] = -1
            short = lengths[0] - np.array(lengths)
            loss += (short * short)[choices[:, turn]].T
            name = mix(name * np.uint64(2 * size + 1) + np.array(axes, dtype=np.uint64)[choices[:, turn]].T)
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        keys[:, table] = np.take_along_axis(name, best, axis=1)
    return keys.reshape(rows, -1)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and their buckets; vectors of another length or label get other buckets."""
    for batch in batches:
        column, groups = batch.column("vector"), batch.column("group").to_numpy().view(np.uint64)
        widths = np.diff(column.offsets.to_numpy())
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            for low in range(0, len(rows), max(1, SLICE // int(width))):
                part = rows[low : low + max(1, SLICE // int(width))]
                vectors = column.take(pa.array(part)).flatten().to_numpy().astype(np.float64).reshape(len(part), width)
                vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large or small numbers stay in range
                vectors /= np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
                keys = mix(bucket_keys(vectors) ^ mix(groups[part] + np.uint64(width))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("class").take(pa.array(part)), batch.column("copies").take(pa.array(part)),
                        pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array([k.tobytes() for k in keys], pa.binary()),
                        pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                    ],
                    names=["class", "copies", "unit", "names", "keys"],
                )


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after the sets of each a and b have been joined; a set is named by its smallest member."""
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]


def _links(key: np.uint64, unit: np.ndarray, names: np.ndarray, copies: np.ndarray, blocks: np.ndarray | None, threshold: float):
    """(number of links, root) of the members of a bucket, or of two blocks of one; members with equal roots are connected."""
    at = int(np.flatnonzero((names[0] == key).any(axis=1))[0])
    home = names[:, at, 0] == key
    links, root = np.zeros(len(unit), dtype=np.int64), np.arange(len(unit))
    for low in range(0, len(unit), STRIP):
        a, b = np.nonzero(unit[low : low + STRIP] @ unit.T >= threshold)
        a += low
        kept = (a < b) & (home[a] | home[b])
        if blocks is not None:
            kept &= blocks[a] != blocks[b]
        a, b = a[kept], b[kept]
        if not len(a):
            continue
        # Each may lie in a bucket that the other probes; the pair then counts in the one with the smaller name.
        mine, other = np.where(home[a], a, b), np.where(home[a], b, a)
        back = names[other, at, 0]
        once = ~(names[mine, at] == back[:, None]).any(axis=1) | (back >= key)
        a, b = a[once], b[once]
        for earlier in range(at):
            met = ((names[a, earlier, :1] == names[b, earlier]) | (names[a, earlier] == names[b, earlier, :1])).any(axis=1)
            a, b = a[~met], b[~met]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        root = _roots(root, a, b)
    return links, root


def _compare(threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        """Links within some buckets, or between two blocks of one, by class: how many vectors, and one class to connect to."""
        width = pc.binary_length(table["unit"])
        table = table.append_column("width", width).sort_by([("key", "ascending"), ("width", "ascending")])
        keys, widths = table["key"].to_numpy(), table["width"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (widths[1:] != widths[:-1]), [True]]))
        classes, copies, own = (table[c].to_numpy() for c in ("class", "copies", "own"))
        apart = table["low"][0].as_py() != table["high"][0].as_py()
        units, names = table["unit"].to_pylist(), np.frombuffer(b"".join(table["names"].to_pylist()), dtype=np.uint64)
        names, found = names.reshape(-1, TABLES, PROBES), []
        for i, j in zip(edges, edges[1:]):
            unit = np.frombuffer(b"".join(units[i:j])).reshape(j - i, -1)
            links, root = _links(keys[i].astype(np.uint64), unit, names[i:j], copies[i:j], own[i:j] if apart else None, threshold)
            linked = np.flatnonzero(links)
            found.append((classes[i:j][linked], links[linked], classes[i:j][root[linked]]))
        return pa.table(dict(zip(("class", "links", "tie"), map(np.concatenate, zip(*found)))))

    return compare


def _comparable(vector: Column) -> Column:
    """True for vectors with only finite numbers, not all of them 0."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked when they have the same label and length and a cosine of ``threshold`` or more.
    ``n_links`` counts the vectors a vector is linked with, copies included; ``component_id`` is the smallest vec_id that
    links lead to; ``kept`` marks the row that has it. A vector is linked with nothing, and is its own component, if its
    label is NULL, or if it is NULL, empty or all zeros, or holds a NULL or a number that isn't finite. Repeated rows
    each count and each get a row. Other columns are ignored.
    """
    vector, number = F.col("vector"), F.lit(1)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"), F.col("label").cast("string"))
    compared = F.col("label").isNotNull() & _comparable(vector)
    digest = lambda salt: F.when(compared, F.xxhash64(F.lit(salt), "label", "vector"))
    rows = rows.withColumns({"h1": digest(1), "h2": digest(2)})
    classes = rows.where("h1 is not null").groupBy("h1", "h2").agg(
        F.first("vector").alias("vector"), F.xxhash64(F.first("label")).alias("group"), F.count(number).alias("copies"), F.min("vec_id").alias("least")
    )
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()), "vector-classes")
    signed = classes.select("class", "copies", "vector", "group").mapInArrow(
        _sign, "class long, copies long, unit binary, names binary, keys array<long>"
    )
    signed = materialize(signed, "signed-vectors")

    tasks = 1 + signed.count() * TABLES * PROBES // TASK_ROWS
    keys = signed.select("class", F.posexplode("keys").alias("place", "key"))
    own = F.max(F.when(F.col("place") % PROBES == 0, 1).otherwise(0))
    shared = keys.groupBy("key").agg(F.count(number).alias("n"), own.alias("own")).where("n > 1 and own = 1")
    shared = keys.join(shared.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "key")
    met = shared.groupBy("class").agg(F.collect_list(F.struct("key", "blocks")).alias("met"))
    members = signed.drop("keys").join(met, "class").select("class", "copies", "unit", "names", F.inline("met"))
    members = members.withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = (
        members.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .withColumn("task", F.when(F.col("blocks") > 1, F.xxhash64("key")).otherwise(F.pmod(F.xxhash64("key"), F.lit(tasks))))
        .groupBy("task", "low", "high")
        .applyInArrow(_compare(threshold), "class long, links long, tie long")
    )
    found = materialize(found, "vector-links")

    components = connected_components(found.select("class", "tie"))
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    named = classes.select("h1", "h2", "class", "copies", "least").join(counts, "class", "left")
    named = named.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    heads = named.groupBy("component").agg(F.min("least").alias("head"))
    named = named.join(heads, "component").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "head"
    )
    result = rows.select("vec_id", "h1", "h2").join(named, ["h1", "h2"], "left")
    head = F.when(F.col("h1").isNull(), F.col("vec_id")).otherwise(F.col("head"))
    return result.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), head.alias("component_id"),
        F.col("vec_id").eqNullSafe(head).alias("kept"),
    )


def similar_vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding, at a cosine of 0.93."""
    return similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

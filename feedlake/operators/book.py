"""Level-2 order books rebuilt from snapshots and updates.

A ``snapshot`` replaces a connection's book for a product; each later
``l2update`` with a higher ``sequence`` sets the size of the price levels
it lists, and size 0 removes a level.  Prices and sizes are decimal text
compared by value.

Messages are first flattened into narrow rows: one header per message
and one row per valid level or change, with prices and sizes as exact
integers in units of 1e-8.  The final book then needs no sequential
replay: a level's size is its last change after the latest snapshot, one
aggregation per (connection, product, side, price).  Which updates a book
applies is a running maximum of sequences, computed by the bucketed
ordered scan.  Only the quote after every update needs the book state in
order; that replay runs in ``applyInPandas`` per (connection, product,
snapshot, chunk of updates), each chunk starting from a book computed
without replay.
"""

from __future__ import annotations

import heapq
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import as_string, member, plain_decimal
from feedlake.operators import messages as msg
from feedlake.operators.joins import broadcast_if_small
from feedlake.operators.ordered import integer_bucket, ordered_scan
from feedlake.session import materialize

DECIMAL = "decimal(24,8)"

# The replay function is shipped to Python workers by value, so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVEL = "struct<side:string,price:decimal(24,8),size:decimal(24,8)>"


def _number(e: Column, i: int) -> Column:
    return plain_decimal(as_string(F.try_variant_get(e, f"$[{i}]", "variant")), 24, 8, None)


def _snapshot_levels(payload: Column) -> Column:
    def side(name: str, label: str) -> Column:
        entries = F.coalesce(F.try_variant_get(member(payload, name), "$", "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(entries, lambda e: F.struct(F.lit(label).alias("side"), _number(e, 0).alias("price"), _number(e, 1).alias("size")))

    return F.concat(side("bids", "buy"), side("asks", "sell"))


def _update_changes(payload: Column) -> Column:
    entries = F.coalesce(F.try_variant_get(member(payload, "changes"), "$", "array<variant>"), F.array().cast("array<variant>"))

    def change(e: Column) -> Column:
        side = as_string(F.try_variant_get(e, "$[0]", "variant"))
        ok = side.isin("buy", "sell") & F.try_variant_get(e, "$[3]", "variant").isNull()
        return F.struct(F.when(ok, side).alias("side"), _number(e, 1).alias("price"), _number(e, 2).alias("size"))

    return F.transform(entries, change)


def book_messages(frames: DataFrame) -> DataFrame:
    """One row for each snapshot and l2update message, repeats kept; needs no shuffle, so it also works on streams.

    Columns: conn_id, product_id, seq, sequence, is_snapshot and ``levels``, the valid levels or changes in message order.
    """
    m = msg.market_messages(frames, types=("snapshot", "l2update"))
    is_snap = F.col("key") == "snapshot"
    levels = F.when(is_snap, _snapshot_levels(F.col("payload"))).otherwise(_update_changes(F.col("payload")))
    valid = lambda l: l["side"].isNotNull() & l["price"].isNotNull() & l["size"].isNotNull()
    return m.select("conn_id", "product_id", "seq", "sequence", is_snap.alias("is_snapshot"), F.filter(levels, valid).alias("levels"))


def book_rows(frames: DataFrame) -> DataFrame:
    """Distinct narrow rows of snapshot and l2update messages, materialised once.

    Columns: conn_id, product_id, seq, sequence, is_snapshot, idx, side,
    price, size.  ``idx`` 0 is the message header (no level); valid levels
    or changes follow from 1 in message order.
    """
    m = msg.market_messages(frames, types=("snapshot", "l2update"))
    is_snap = F.col("key") == "snapshot"
    entries = F.when(is_snap, _snapshot_levels(F.col("payload"))).otherwise(_update_changes(F.col("payload")))
    header = F.array(F.lit(None).cast(LEVEL))
    rows = m.select(
        "conn_id", "product_id", "seq", "sequence", is_snap.alias("is_snapshot"),
        F.posexplode(F.concat(header, entries)).alias("idx", "l"),
    )
    rows = rows.select(
        "conn_id", "product_id", "seq", "sequence", "is_snapshot", F.col("idx").cast("int").alias("idx"),
        F.col("l.side").alias("side"), F.col("l.price").alias("price"), F.col("l.size").alias("size"),
    )
    valid = (F.col("idx") == 0) | (F.col("side").isNotNull() & F.col("price").isNotNull() & F.col("size").isNotNull())
    return materialize(rows.filter(valid).distinct(), "book-rows")


def final_books(frames: DataFrame) -> DataFrame:
    """Each (conn_id, product_id) book after its latest snapshot and the newer updates after it."""
    rows = book_rows(frames)
    headers = rows.filter(F.col("idx") == 0).select("conn_id", "product_id", "seq", "sequence", "is_snapshot")
    latest = headers.filter("is_snapshot").groupBy("conn_id", "product_id").agg(
        F.max("seq").alias("snap_seq"), F.max_by("sequence", "seq").alias("snap_sequence")
    )
    applied = headers.filter(~F.col("is_snapshot")).join(broadcast_if_small(latest), ["conn_id", "product_id"]).filter(
        (F.col("seq") > F.col("snap_seq")) & (F.col("sequence") > F.col("snap_sequence"))
    )
    book_seq = applied.groupBy("conn_id", "product_id").agg(F.max_by("sequence", "seq").alias("last_sequence"))
    snap_levels = rows.filter((F.col("idx") > 0) & F.col("is_snapshot")).join(
        latest.select("conn_id", "product_id", F.col("snap_seq").alias("seq")), ["conn_id", "product_id", "seq"], "left_semi"
    )
    changes = rows.filter((F.col("idx") > 0) & ~F.col("is_snapshot")).join(
        applied.select("conn_id", "product_id", "seq"), ["conn_id", "product_id", "seq"], "left_semi"
    )
    order = F.col("seq").cast("decimal(38,0)") * F.lit(10**9) + F.col("idx")
    levels = snap_levels.unionByName(changes).groupBy("conn_id", "product_id", "side", "price").agg(
        F.max_by("size", order).alias("size")
    ).filter(F.col("size") != 0)
    seqs = latest.join(book_seq, ["conn_id", "product_id"], "left").select(
        "conn_id", "product_id", F.coalesce("last_sequence", "snap_sequence").alias("book_sequence")
    )
    return levels.join(seqs, ["conn_id", "product_id"]).select(
        "conn_id", "product_id", "side", "price", "size", "book_sequence"
    )


QUOTE_SCHEMA = (
    f"conn_id long, seq long, product_id string, sequence long, best_bid {DECIMAL}, "
    f"best_bid_size {DECIMAL}, best_ask {DECIMAL}, best_ask_size {DECIMAL}"
)
QUOTE_COLUMNS = ["conn_id", "seq", "product_id", "sequence", "best_bid", "best_bid_size", "best_ask", "best_ask_size"]


def _replay_quotes(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one (connection, product, snapshot) book; one quote per applied update.

    Rows are the snapshot's levels and the applied updates' changes, each
    message led by its header (idx 0).  Best prices come from heaps with
    lazy deletion, so each quote costs O(log levels).
    """
    pdf = pdf.sort_values(["seq", "idx"], kind="stable")
    seqs = pdf["seq"].to_numpy()
    idxs = pdf["idx"].to_numpy()
    snaps = pdf["is_snapshot"].to_numpy()
    seqnos = pdf["sequence"].to_numpy()
    sides = pdf["side"].to_numpy()
    prices = pdf["price"].to_numpy()
    sizes = pdf["size"].to_numpy()
    conn = int(pdf["conn_id"].iloc[0])
    product = pdf["product_id"].iloc[0]
    bids: dict = {}
    asks: dict = {}
    bid_heap: list = []
    ask_heap: list = []
    out = []

    def quote(seq, sequence):
        while bid_heap and -bid_heap[0] not in bids:
            heapq.heappop(bid_heap)
        while ask_heap and ask_heap[0] not in asks:
            heapq.heappop(ask_heap)
        bb = -bid_heap[0] if bid_heap else None
        ba = ask_heap[0] if ask_heap else None
        out.append((conn, seq, product, sequence, bb, bids.get(bb), ba, asks.get(ba)))

    pending = None
    for i in range(len(pdf)):
        if idxs[i] == 0:
            if pending is not None:
                quote(*pending)
                pending = None
            if snaps[i]:
                bids, asks, bid_heap, ask_heap = {}, {}, [], []
            else:
                pending = (int(seqs[i]), int(seqnos[i]))
            continue
        price, size = prices[i], sizes[i]
        if sides[i] == "buy":
            if size == 0:
                bids.pop(price, None)
            else:
                if price not in bids:
                    heapq.heappush(bid_heap, -price)
                bids[price] = size
        else:
            if size == 0:
                asks.pop(price, None)
            else:
                if price not in asks:
                    heapq.heappush(ask_heap, price)
                asks[price] = size
    if pending is not None:
        quote(*pending)
    return pd.DataFrame(out, columns=QUOTE_COLUMNS)


def _epoch_headers(rows: DataFrame) -> DataFrame:
    """Message headers after a snapshot, with ``epoch`` (seq of the latest snapshot at or
    before them) and ``book_sequence`` (highest sequence since that snapshot, before them)."""
    keys = ["conn_id", "product_id"]
    headers = rows.filter(F.col("idx") == 0).select("conn_id", "product_id", "seq", "sequence", "is_snapshot")
    with_epoch = ordered_scan(
        headers.withColumn("snap_at", F.when(F.col("is_snapshot"), F.col("seq"))),
        keys, ["seq"], integer_bucket("seq"), last_value={"epoch": ("snap_at", True)}, materialize_input=False,
    ).filter(F.col("epoch").isNotNull())
    return ordered_scan(
        with_epoch, keys + ["epoch"], ["seq"], integer_bucket("seq"),
        prefix_max={"book_sequence": ("sequence", False)},
    )


def snapshot_drift(frames: DataFrame) -> DataFrame:
    """How far each replayed book had drifted when the next snapshot of it arrived.

    For every snapshot after a connection's first one for a product, the
    book replayed from the previous snapshot and the updates applied since
    (the rule of ``quote_series``) is compared level by level with the new
    snapshot.  One row per such snapshot: conn_id, product_id, snapshot_seq,
    rebuilt_levels, snapshot_levels and mismatched (levels missing on one
    side or with another size).  Built by aggregation per price level, so no
    replay is needed.
    """
    rows = book_rows(frames)
    keys = ["conn_id", "product_id"]
    scanned = _epoch_headers(rows)
    applied = scanned.filter(~F.col("is_snapshot") & (F.col("sequence") > F.col("book_sequence"))).select(
        *keys, "epoch", "seq"
    )
    snaps = scanned.filter("is_snapshot").select(*keys, "seq")
    order = F.col("seq").cast("decimal(38,0)") * F.lit(10**9) + F.col("idx")
    snap_rows = rows.filter((F.col("idx") > 0) & F.col("is_snapshot")).join(snaps, [*keys, "seq"], "left_semi")
    changes = rows.filter((F.col("idx") > 0) & ~F.col("is_snapshot")).join(applied, [*keys, "seq"])
    level = [*keys, "epoch", "side", "price"]
    rebuilt = (
        snap_rows.withColumn("epoch", F.col("seq")).select(*level, "size", order.alias("o"))
        .unionByName(changes.select(*level, "size", order.alias("o")))
        .groupBy(*level).agg(F.max_by("size", "o").alias("size"))
        .filter(F.col("size") != 0)
    )
    following = ordered_scan(
        snaps.withColumn("neg_seq", -F.col("seq")), keys, ["neg_seq"], integer_bucket("neg_seq"), prev=["seq"]
    ).filter(F.col("prev_seq").isNotNull()).select(*keys, F.col("seq").alias("epoch"), F.col("prev_seq").alias("snapshot_seq"))
    expected = (
        snap_rows.groupBy(*keys, F.col("seq").alias("snapshot_seq"), "side", "price")
        .agg(F.max_by("size", order).alias("size"))
        .filter(F.col("size") != 0)
        .join(following, [*keys, "snapshot_seq"])
    )
    got = rebuilt.join(following, [*keys, "epoch"])
    cmp = got.alias("g").join(
        expected.alias("e"),
        [*keys, "epoch", "snapshot_seq", "side", "price"],
        "full_outer",
    )
    per_level = cmp.select(
        *keys, "snapshot_seq",
        F.col("g.size").isNotNull().cast("long").alias("r"),
        F.col("e.size").isNotNull().cast("long").alias("s"),
        (~F.col("g.size").eqNullSafe(F.col("e.size"))).cast("long").alias("m"),
    )
    summary = per_level.groupBy(*keys, "snapshot_seq").agg(
        F.sum("r").alias("rebuilt_levels"), F.sum("s").alias("snapshot_levels"), F.sum("m").alias("mismatched")
    )
    return following.join(summary, [*keys, "snapshot_seq"], "left").select(
        *keys, "snapshot_seq",
        F.coalesce("rebuilt_levels", F.lit(0).cast("long")).alias("rebuilt_levels"),
        F.coalesce("snapshot_levels", F.lit(0).cast("long")).alias("snapshot_levels"),
        F.coalesce("mismatched", F.lit(0).cast("long")).alias("mismatched"),
    )


def quote_series(frames: DataFrame, chunk_updates: int = 50_000) -> DataFrame:
    """Best bid and ask after every l2update a connection's book applied.

    An update is applied when it follows a snapshot (by seq) and its
    sequence exceeds every sequence since that snapshot, the snapshot's
    included; the bucketed scans find these without a sequential pass.

    Each snapshot epoch is cut into chunks of ``chunk_updates`` applied
    updates, and each chunk is replayed on its own from the book at its
    start.  That book is computed without replaying: a price level is
    present at the start of chunk c when its last change before c (the
    snapshot counts as chunk -1) left a size above zero.  A replay group is
    therefore bounded by the book depth plus one chunk of updates, however
    long a connection goes without a new snapshot.
    """
    rows = book_rows(frames)
    keys = ["conn_id", "product_id"]
    scanned = _epoch_headers(rows)
    applied = scanned.filter(~F.col("is_snapshot") & (F.col("sequence") > F.col("book_sequence")))
    ranked = ordered_scan(
        applied.select(*keys, "epoch", "seq", F.lit(1).alias("one")), keys + ["epoch"], ["seq"], integer_bucket("seq"),
        prefix_sum={"rank": "one"},
    )
    chunks = materialize(
        ranked.select(*keys, "epoch", "seq", ((F.col("rank") - 1) / F.lit(chunk_updates)).cast("long").alias("chunk")),
        "book-chunks",
    )
    epochs = scanned.filter("is_snapshot").select(*keys, "epoch").distinct()
    last_chunk = chunks.groupBy(*keys, "epoch").agg(F.max("chunk").alias("last_chunk"))

    snap_levels = rows.filter((F.col("idx") > 0) & F.col("is_snapshot")).join(
        epochs.withColumn("seq", F.col("epoch")), [*keys, "seq"], "left_semi"
    ).select(*keys, F.col("seq").alias("epoch"), "seq", "idx", "side", "price", "size", F.lit(-1).cast("long").alias("chunk"))
    changes = rows.filter((F.col("idx") > 0) & ~F.col("is_snapshot")).join(chunks, [*keys, "seq"]).select(
        *keys, "epoch", "seq", "idx", "side", "price", "size", "chunk"
    )
    level = [*keys, "epoch", "side", "price"]
    order = F.col("seq").cast("decimal(38,0)") * F.lit(10**9) + F.col("idx")
    per_chunk = snap_levels.unionByName(changes).groupBy(*level, "chunk").agg(F.max_by("size", order).alias("size"))
    nxt = ordered_scan(
        per_chunk.withColumn("neg_chunk", -F.col("chunk")), level, ["neg_chunk"], integer_bucket("neg_chunk", 1 << 10),
        prev=["chunk"],
    )
    alive = nxt.filter(F.col("size") != 0).join(last_chunk, [*keys, "epoch"])
    upto = F.least(F.coalesce(F.col("prev_chunk"), F.col("last_chunk")), F.col("last_chunk"))
    base = alive.filter(F.col("chunk") + 1 <= upto).select(
        *keys, "epoch", F.explode(F.sequence(F.col("chunk") + 1, upto)).alias("chunk"), "side", "price", "size",
    ).select(
        *keys, "epoch", "chunk", F.lit(-1).cast("long").alias("seq"), F.lit(0).cast("long").alias("sequence"),
        F.lit(False).alias("is_snapshot"), F.lit(1).alias("idx"), "side", "price", "size",
    )
    updates = rows.filter(~F.col("is_snapshot")).join(chunks, [*keys, "seq"]).select(
        *keys, "epoch", "chunk", "seq", "sequence", "is_snapshot", "idx", "side", "price", "size"
    )
    replay = base.unionByName(updates)
    quotes = replay.groupBy(*keys, "epoch", "chunk").applyInPandas(_replay_quotes, QUOTE_SCHEMA)
    return quotes.select(*QUOTE_COLUMNS)

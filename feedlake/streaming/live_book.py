"""Current best bid and ask of every book, kept while level-2 frames stream in.

Spark keeps a state for each connection and product: the book as of the last message in capture order, and the messages since
the latest snapshot. New messages are normally later than all before them and are applied to the book. If one
comes late, the book is played again from the stored messages, so the result never depends on how the frames were
stored or cut into batches. A new snapshot clears the stored messages; until then they grow with the
number of updates, on the state store's disk.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedlake.operators.book import DECIMAL, book_messages
from feedlake.sources.frames import read_frames
from feedlake.sources.topics import bind_sink
from feedlake.streaming.keyed_table import KeyedTable, keep_latest

# The processor is shipped to Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOOK = ["conn_id", "product_id"]
QUOTE = f"sequence long, best_bid {DECIMAL}, best_bid_size {DECIMAL}, best_ask {DECIMAL}, best_ask_size {DECIMAL}"
QUOTE_COLUMNS = [*BOOK, "sequence", "best_bid", "best_bid_size", "best_ask", "best_ask_size"]
#: Messages and states have flat columns only: levels are three arrays of equal length.
LEVELS = f"sides array<string>, prices array<{DECIMAL}>, sizes array<{DECIMAL}>"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _columns(levels: list[tuple]) -> tuple[list, list, list]:
    return tuple([level[i] for level in levels] for i in range(3))


class Book:
    """A book, its sequence and the place of the last message seen. ``sequence`` is None before the first snapshot."""

    def __init__(self, last_seq: int = -1, sequence: int | None = None, levels: list | None = None) -> None:
        self.last_seq, self.sequence = last_seq, sequence
        self.sizes: dict[tuple[str, Decimal], Decimal] = {(side, price): size for side, price, size in levels or []}

    def apply(self, message: tuple) -> None:
        """Take in the next message in capture order: snapshots always, updates if they are newer than the book."""
        self.last_seq, sequence, is_snapshot, levels = message
        if is_snapshot:
            self.sizes = {}
        elif self.sequence is None or sequence <= self.sequence:
            return
        self.sequence = sequence
        for side, price, size in levels:
            self.sizes.pop((side, price), None)
            if size:
                self.sizes[side, price] = size

    def quote(self) -> tuple:
        bid = max((price for side, price in self.sizes if side == "buy"), default=None)
        ask = min((price for side, price in self.sizes if side == "sell"), default=None)
        return self.sequence, bid, self.sizes.get(("buy", bid)), ask, self.sizes.get(("sell", ask))


class QuoteKeeper(StatefulProcessor):
    """Keeps one book; returns its quote after each batch that has messages for it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.book = handle.getValueState("book", f"last_seq long, sequence long, {LEVELS}")
        self.messages = handle.getListState("messages", f"seq long, sequence long, is_snapshot boolean, {LEVELS}")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        fresh = {r["seq"]: (r["seq"], r["sequence"], r["is_snapshot"], list(zip(r["sides"], r["prices"], r["sizes"]))) for r in rows}
        fresh = [fresh[seq] for seq in sorted(fresh)]
        book = Book()
        if self.book.exists():
            last_seq, sequence, *levels = self.book.get()
            book = Book(last_seq, sequence, list(zip(*levels)))
        late = fresh[0][0] <= book.last_seq
        if late:
            known = {seq: (seq, *rest, list(zip(*levels))) for seq, *rest, levels in ((*m[:3], m[3:]) for m in self.messages.get())}
            fresh = [m for _, m in sorted((known | {m[0]: m for m in fresh}).items())]
            book = Book()
        snapshots = [i for i, m in enumerate(fresh) if m[2]]
        if snapshots:
            fresh = fresh[snapshots[-1] :]
        for message in fresh:
            book.apply(message)
        stored = [(*m[:3], *_columns(m[3])) for m in fresh]
        if late or snapshots:
            self.messages.put(stored)
        else:
            self.messages.appendList(stored)
        self.book.update((book.last_seq, book.sequence, *_columns([(*level, size) for level, size in book.sizes.items()])))
        if book.sequence is not None:
            yield Row(**dict(zip(QUOTE_COLUMNS, (*key, *book.quote()))))

    def close(self) -> None:
        pass


def _quotes_table(spark: SparkSession, table_path: str) -> KeyedTable:
    return KeyedTable(spark, table_path, BOOK)


def start_live_quotes(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, format: str = "parquet",
    max_files_per_trigger: int | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the quotes of all books in the frames arriving under ``source`` up to date in the table at ``table_path``."""
    bind_sink(spark, table_path, checkpoint)
    table = _quotes_table(spark, table_path)
    frames = read_frames(spark, source, format=format, streaming=True, max_files_per_trigger=max_files_per_trigger)
    flat = {f"{name}s": F.col(f"levels.{name}") for name in ("side", "price", "size")}
    quotes = book_messages(frames).withColumns(flat).drop("levels").groupBy(*BOOK).transformWithState(
        QuoteKeeper(), f"conn_id long, product_id string, {QUOTE}", outputMode="Update", timeMode="None"
    )
    combine = keep_latest(BOOK, ["batch"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id + 1, combine)

    writer = quotes.writeStream.foreachBatch(merge).outputMode("update").option("checkpointLocation", checkpoint)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # keyed state of this kind needs it; a query keeps the setting it started with
    try:
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_live_quotes(spark: SparkSession, table_path: str) -> DataFrame:
    """The current quote of each connection and product that has had a snapshot."""
    stored = _quotes_table(spark, table_path).read()
    if stored is None:
        return spark.createDataFrame([], f"conn_id long, product_id string, {QUOTE}")
    return stored.select(*QUOTE_COLUMNS)

"""The trade history: a stored table by trading day that takes in one day of captured frames after another.

A trade may arrive in several batches, and copies of it may even disagree about its time. The copy received first
decides, so a late batch can move a trade to another day. Every partition that has ever held a trade therefore keeps the
best copy known of it, and a row counts only in the partition of its own day. Nothing is
deleted, so a load that broke off is repaired by loading the batch again.

To find out where the trades of a batch are stored already, a small table holds the range of trade ids of
each product and day. Only days whose range overlaps with the batch are read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import utc_date
from feedlake.operators import ticker as tk
from feedlake.operators.joins import broadcast_if_small
from feedlake.plans.feed import frames_table
from feedlake.session import materialize, scratch_dir
from feedlake.streaming.keyed_table import Combine, KeyedTable

TRADE = ["product_id", "trade_id"]
RANGE = ["product_id", "day"]
COLUMNS = ["day", *TRADE, "event_time", "price", "size", "side", "first_received_at"]
SCHEMA = f"day date, product_id string, trade_id long, event_time timestamp, price {tk.DECIMAL}, size {tk.DECIMAL}, side string, first_received_at timestamp"


def keep_first_received(keys: list[str]) -> Combine:
    """Combine copies of a trade by keeping the one received first; ties go to the smallest conn_id, then seq."""

    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        first = F.min_by(F.struct(*others), F.struct("first_received_at", "conn_id", "seq")).alias("first")
        return rows.groupBy(*keys).agg(first).select(*keys, "first.*")

    return combine


def _widen(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*RANGE).agg(F.min("low").alias("low"), F.max("high").alias("high"))


class TradeHistory:
    """The stored history under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.trades = KeyedTable(spark, f"{path}/trades", TRADE, partition_by="day")
        self.ranges = KeyedTable(spark, f"{path}/ranges", RANGE)

    def load(self, frames: DataFrame) -> None:
        """Take in the trades of one batch of frames. Loading a batch again changes nothing."""
        self.load_tickers(tk.ticker_rows(frames))

    def load_tickers(self, tickers: DataFrame) -> None:
        """Take in the trades of one batch of valid typed tickers, which may hold copies."""
        copies = tickers.select(
            *TRADE, "event_time", "price", F.col("last_size").alias("size"), "side", F.col("received_at").alias("first_received_at"), "conn_id", "seq"
        )
        batch = keep_first_received(TRADE)(copies).withColumn("day", utc_date(F.col("event_time")).cast("string"))
        batch = materialize(batch, "trade-batch")
        stored = self._stored_copies(batch)
        if stored is not None:
            # Each day that holds a trade gets the best copy, and so does the day of that copy.
            copies = batch.unionByName(stored)
            best = keep_first_received(TRADE)(copies.drop("day")).withColumn("own", utc_date(F.col("event_time")).cast("string"))
            days = copies.groupBy(*TRADE).agg(F.collect_set("day").alias("days"))
            batch = best.join(days, TRADE).withColumn("day", F.explode(F.array_union("days", F.array("own")))).drop("own", "days")
            batch = materialize(batch, "trade-batch")
        version = 1 + max(self.trades.versions() + self.ranges.versions() + [0])
        ranges = batch.groupBy(*RANGE).agg(F.min("trade_id").alias("low"), F.max("trade_id").alias("high"))
        self.ranges.merge(ranges, version, _widen)  # first, so that it never misses a trade that is stored
        self.trades.merge(batch, version, keep_first_received([*TRADE, "day"]))

    def _stored_copies(self, batch: DataFrame) -> DataFrame | None:
        """The stored copies of the trades in ``batch``, from the days that may hold one."""
        ranges = self.ranges.read()
        if ranges is None:
            return None
        ids = batch.groupBy("product_id").agg(F.min("trade_id").alias("first"), F.max("trade_id").alias("last"))
        overlap = ranges.join(ids, "product_id").where("low <= last and high >= first").select("day").distinct()
        stored = self.trades.read(only={r["day"] for r in overlap.collect()})
        return None if stored is None else stored.join(broadcast_if_small(batch.select(*TRADE)), TRADE, "left_semi")

    def read(self) -> DataFrame:
        """One row for each trade."""
        stored = self.trades.read()
        if stored is None:
            return self.spark.createDataFrame([], SCHEMA)
        return stored.withColumn("day", F.col("day").cast("date")).where(F.col("day") == utc_date(F.col("event_time"))).select(*COLUMNS)


def load_trade_history(
    spark: SparkSession, data_dir: str, days: list[date] | None = None, path: str | None = None
) -> DataFrame:
    """Load the frames of each UTC arrival day, or of ``days`` only, into the history at ``path``; return the history.

    The frames are parsed once and laid out by arrival day, so that a load reads its own day only.
    """
    arrived = tk.ticker_rows(frames_table(spark, data_dir)).withColumn("arrived", utc_date(F.col("received_at")))
    if days is not None:
        arrived = arrived.where(F.col("arrived").isin(days))
    arrived = materialize(arrived, "tickers-by-day", partition_by="arrived")
    history = TradeHistory(spark, path or f"{scratch_dir(spark, 'history')}/trades")
    if days is None:
        days = sorted(r[0] for r in arrived.select("arrived").distinct().collect())
    for day in days:
        history.load_tickers(arrived.where(F.col("arrived") == F.lit(day)).drop("arrived"))
    return history.read()

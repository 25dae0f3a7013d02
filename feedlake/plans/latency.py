"""Delivery latency and approximate feed statistics.

The approximate jobs use Spark's mergeable sketches (HyperLogLog for
distinct counts, Greenwald-Khanna quantiles, count-min for frequencies),
so each task summarises its rows in bounded memory and only the small
sketches are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.json import iso_utc_timestamp, string_member
from feedlake.functions.time import millis_between, utc_floor
from feedlake.operators import messages as msg
from feedlake.operators.quantiles import exact_percentiles
from feedlake.plans.feed import frames_table
from feedlake.session import materialize


def ticker_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """latency_ms per distinct (conn_id, seq) ticker message with a string product and ISO time."""
    acc = msg.accepted_messages(frames_table(spark, data_dir), types=("ticker",))
    d = acc.select(
        "conn_id",
        "seq",
        msg.product_of(F.col("payload")).alias("product_id"),
        millis_between(F.col("received_at"), iso_utc_timestamp(string_member(F.col("payload"), "time"))).alias(
            "latency_ms"
        ),
    ).filter(F.col("product_id").isNotNull() & F.col("latency_ms").isNotNull())
    return materialize(msg.distinct_captures(d), "latencies")


def feed_latency_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency statistics and percentiles per product."""
    lat = ticker_latencies(spark, data_dir)
    stats = lat.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("latency_ms").alias("min_ms"),
        F.avg("latency_ms").alias("mean_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    pct = exact_percentiles(lat, ["product_id"], "latency_ms", {"p50_ms": 50, "p99_ms": 99})
    return stats.join(pct, "product_id").select(
        "product_id", "messages", "min_ms", "mean_ms", "p50_ms", "p99_ms", "max_ms"
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Latency quantiles per product from a bounded-memory sketch (rank error about 1/accuracy)."""
    lat = ticker_latencies(spark, data_dir)
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy)
    return lat.groupBy("product_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "product_id", "messages", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99")
    )


def approx_unique_messages_hourly(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct (product_id, sequence) market messages per UTC hour, from HyperLogLog sketches."""
    m = msg.market_messages(frames_table(spark, data_dir))
    m = m.select(
        utc_floor(F.col("received_at"), "hour").alias("hour"),
        F.concat_ws("\u0000", F.col("product_id"), F.col("sequence").cast("string")).alias("message"),
    )
    return m.groupBy("hour").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("message", lg_config_k)).cast("double").alias("est_messages")
    )


def approx_heavy_products(
    spark: SparkSession, data_dir: str, support: float = 0.04, report: float = 0.045, eps: float = 0.001
) -> DataFrame:
    """Products in more than about ``report`` of accepted frames with a string product_id.

    Candidates come from Spark's frequent-items pass (no product above
    ``support`` is missed); their counts come from a count-min sketch
    (over-estimate at most ``eps`` of all frames with probability 0.999).
    Only the candidates and the sketch reach the driver.
    """
    acc = msg.accepted_messages(frames_table(spark, data_dir))
    prods = acc.select(msg.product_of(F.col("payload")).alias("product_id")).filter(F.col("product_id").isNotNull())
    prods = materialize(prods, "products")
    candidates = prods.stat.freqItems(["product_id"], support).collect()[0][0]
    row = prods.agg(
        F.count(F.lit(1)).alias("n"), F.count_min_sketch("product_id", F.lit(eps), F.lit(0.999), F.lit(42)).alias("cms")
    ).collect()[0]
    n = row["n"]
    cms = spark._jvm.org.apache.spark.util.sketch.CountMinSketch.readFrom(bytearray(row["cms"]))
    est = [(p, int(cms.estimateCount(p))) for p in sorted(set(candidates))]
    heavy = [(p, c) for p, c in est if n and c > report * n]
    return spark.createDataFrame(heavy, "product_id string, est_frames long")

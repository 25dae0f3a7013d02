"""Scan spreading and materialised stages."""

from pyspark.sql import functions as F

from conftest import data_dir
from feedlake.session import materialize, scratch_dir
from feedlake.sources.tables import read_table, spread


def test_single_split_scan_is_spread(spark, work):
    path = f"{work}/one"
    spark.range(300_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 512).alias("pad")).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    assert spread(df).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread(df).count() == 300_000
    many = f"{work}/many"
    spark.range(300_000).select(F.col("id"), F.sha2(F.col("id").cast("string"), 512).alias("pad")).repartition(
        spark.sparkContext.defaultParallelism
    ).write.parquet(many)
    wide = spark.read.parquet(many)
    assert spread(wide) is wide


def test_small_tables_are_left_alone(spark):
    conns = read_table(spark, data_dir("sf0.001"), "connections")
    assert "Exchange" not in conns._jdf.queryExecution().executedPlan().toString()


def test_materialize_writes_under_checkpoint_root(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    m = materialize(df, "unit")
    assert sorted(r.x for r in m.collect()) == [2 * i for i in range(10)]
    norm = lambda p: p.replace("file:///", "file:/")
    root = norm(spark.sparkContext.getCheckpointDir()).rstrip("/")
    assert m.inputFiles() and all(norm(f).startswith(root) for f in m.inputFiles())
    assert scratch_dir(spark, "a") != scratch_dir(spark, "a")

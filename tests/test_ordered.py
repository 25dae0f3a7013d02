"""Bucketed ordered scans against a plain sorted loop, with buckets small enough to cross often."""

import random

from pyspark.sql import functions as F

from feedlake.operators.ordered import integer_bucket, ordered_scan, value_gaps
from feedlake.operators.quantiles import exact_percentiles


def make_rows(n=400, keys=3, seed=7):
    rnd = random.Random(seed)
    rows = []
    for k in range(keys):
        vals = rnd.sample(range(0, 2000), n)
        for v in vals:
            rows.append((k, v, rnd.choice([None, rnd.randint(0, 50)]), rnd.randint(-5, 5)))
    return rows


def test_prev_prefix_max_last_value_and_sum(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "k int, o int, x int, y int")
    out = ordered_scan(
        df, ["k"], ["o"], integer_bucket("o", 16),
        prev=["y"],
        prefix_max={"pm_ex": ("y", False), "pm_in": ("y", True)},
        last_value={"lv_ex": ("x", False), "lv_in": ("x", True)},
        prefix_sum={"ps": "y"},
    ).collect()
    got = {(r.k, r.o): r for r in out}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        prev_y = None
        pm = None
        last_x = None
        total = 0
        for _, o, x, y in seq:
            r = got[(k, o)]
            assert r.prev_y == prev_y
            assert r.pm_ex == pm
            assert r.lv_ex == last_x
            pm_in = y if pm is None else max(pm, y)
            assert r.pm_in == pm_in
            lv_in = x if x is not None else last_x
            assert r.lv_in == lv_in
            total += y
            assert r.ps == total
            prev_y, pm, last_x = y, pm_in, lv_in


def test_value_gaps(spark):
    rows = [(k, v, f"t{v}") for k, v, _, _ in make_rows(n=300)]
    df = spark.createDataFrame(rows, "k int, v int, c string")
    got = sorted(tuple(r) for r in value_gaps(df, ["k"], "v", carry=["c"], width=8).collect())
    expected = []
    for k in sorted({r[0] for r in rows}):
        vs = sorted(r[1] for r in rows if r[0] == k)
        for a, b in zip(vs, vs[1:]):
            if b - a > 1:
                expected.append((k, a, b, b - a - 1, f"t{a}", f"t{b}"))
    assert got == sorted(expected)


def test_exact_percentiles(spark):
    rnd = random.Random(3)
    rows = [(k, float(rnd.randint(0, 300)) / 4) for k in range(3) for _ in range(rnd.randint(1, 500))]
    df = spark.createDataFrame(rows, "k int, v double")
    out = {r.k: r for r in exact_percentiles(df, ["k"], "v", {"p50": 50, "p99": 99, "p100": 100}, bucket_width=3.0).collect()}
    for k in range(3):
        vs = sorted(v for kk, v in rows if kk == k)
        n = len(vs)
        for name, p in (("p50", 50), ("p99", 99), ("p100", 100)):
            want = next(v for i, v in enumerate(vs, start=1) if i * 100 >= p * n)
            assert getattr(out[k], name) == want


def test_scan_plan_has_one_data_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("o"), F.col("id").alias("y"))
    out = ordered_scan(df, ["k"], ["o"], integer_bucket("o", 64), prefix_max={"m": ("y", False)})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan

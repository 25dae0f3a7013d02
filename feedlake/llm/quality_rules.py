"""Quality rules whose cutoffs are chosen to spare clean documents.

Each rule rejects texts in which a measure, such as symbols per word, reaches a cutoff. For every
language, documents labelled as good show how many a cutoff would reject by mistake.
A cutoff is allowed only if an exact binomial test rules out that it rejects more than a
set share of good documents. Cutoffs are tested from the most lenient on, up to the first that
fails, and the tests share their error level over all languages and rules, so with the set confidence
no rule of any language exceeds its share. Among allowed cutoffs the one that separates junk best
is used. A language with too few labels gets no cutoffs, and nothing of it is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import materialize

SPACES = r"[\x20\x09-\x0D]+"
#: Measures and their cutoffs, the most lenient first.
RULES = {
    "symbol_share": (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeat_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.15, 0.1, 0.05),
    "line_share": (0.9, 0.7, 0.5, 0.3, 0.2, 0.1),
    "shout_share": (2.0, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1),
}
#: Share of good documents that all rules together may reject, and the chance that this fails in any language.
RISK = 0.04
ERROR = 0.05


def _window_keys(words: Column) -> Column:
    """A hash of every five neighbouring words."""
    last = F.size(words) - 5
    at = lambda i, k: F.get(words, i + k)
    starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(at(i, k) for k in range(5))))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, lang, text) as doc_id, lang, and counts of the whole text.

    n_words; word_chars, the characters in words; n_symbols of ``#*$%&|<>``; n_dup_lines,
    lines with a word that equal an earlier one; n_repeat_words, words in five-word windows
    that occur at least twice; n_shouts, exclamation marks. NULL texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    out = docs.select("doc_id", "lang", text.alias("text"))
    out = out.withColumn("words", F.filter(F.split("text", SPACES), lambda w: w != ""))
    out = out.withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    out = out.select(
        "doc_id", "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_shouts"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        _window_keys(F.col("words")).alias("keys"),
    )
    # Most texts repeat no window, which a hash set tells much faster than sorting.
    repeats = F.size(F.array_distinct("keys")) < F.size("keys")
    placed = F.array_sort(F.transform("keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
    out = out.withColumn("placed", F.when(repeats, placed)).drop("keys")
    key = lambda i: F.get("placed", i)["key"]
    twice = F.filter("placed", lambda row, i: (row["key"] == key(i + 1)) | (row["key"] == F.when(i > 0, key(i - 1))))
    out = out.withColumn("at", F.array_sort(F.transform(twice, lambda row: row["at"]))).drop("placed")
    covered = F.aggregate(
        F.transform("at", lambda at, i: F.least(F.lit(5), F.coalesce(F.get("at", i + 1) - at, F.lit(5)))), F.lit(0), lambda a, b: a + b
    )
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("at")


def _shares(measured: DataFrame) -> DataFrame:
    return measured.withColumns(
        {
            "symbol_share": F.try_divide("n_symbols", "n_words"),
            "repeat_share": F.try_divide("n_repeat_words", "n_words"),
            "line_share": F.try_divide("n_dup_lines", "n_lines"),
            "shout_share": F.try_divide("n_shouts", "n_words"),
        }
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 10, accurate to about 1e-12."""
    x = (n + 11).cast("double")
    series = (x - 0.5) * F.log(x) - x + F.lit(0.9189385332046727) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    steps = n + 1
    for k in range(2, 11):
        steps = steps.cast("double") * (n + k)
    return series - F.log(steps)


def binomial_tail(hits: Column, n: Column, rate: float) -> Column:
    """Chance of at most ``hits`` among ``n`` at the given rate; only needed, and exact, where hits <= n * rate.

    Terms are summed downwards from ``hits`` as far as they matter, about 40 standard deviations.
    """
    first = F.exp(
        _log_factorial(n) - _log_factorial(hits) - _log_factorial(n - hits) + hits * F.log(F.lit(rate)) + (n - hits) * F.log1p(F.lit(-rate))
    )
    reach = F.least(hits, F.ceil(40 * F.sqrt(n * rate) + 40))
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        k = hits - i
        term = state["term"] * (k + 1) * (1 - rate) / ((n - k) * rate)
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    steps = F.when(reach > 0, F.sequence(F.lit(1).cast("long"), reach.cast("long"))).otherwise(F.array().cast("array<long>"))
    return first * F.aggregate(steps, zero, add, lambda state: state["sum"])


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """(lang, rule, cutoff) that are allowed and best, from the labelled documents (doc_id, quality 0 or 1).

    Labels with a NULL or for unknown documents are ignored, and documents labelled both ways count as good.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").alias("good"))
    known = _shares(measured).where("n_words > 0").join(labelled, "doc_id")
    tests = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"), (F.col(r) >= c).alias("hit"))
                      for r, cutoffs in RULES.items() for i, c in enumerate(cutoffs)))
    counts = (
        known.select("lang", "good", F.inline(tests))
        .groupBy("lang", "rule", "step", "cutoff")
        .agg(
            F.expr("count_if(good = 1)").alias("n_good"), F.expr("count_if(good = 1 and hit)").alias("wrong"),
            F.expr("count_if(good = 0)").alias("n_bad"), F.expr("count_if(good = 0 and hit)").alias("right"),
        )
    )
    rate = risk / len(RULES)
    level = F.lit(error / len(RULES)) / F.size(F.collect_set(F.coalesce("lang", F.lit(""))).over(Window.partitionBy()))
    safe = (F.col("wrong") <= F.col("n_good") * rate) & (binomial_tail(F.col("wrong"), F.col("n_good"), rate) <= F.col("level"))
    so_far = Window.partitionBy("lang", "rule").orderBy("step")
    gain = F.try_divide("right", "n_bad") - F.col("wrong") / F.col("n_good")
    allowed = counts.withColumn("level", level).withColumn("safe", F.min(safe).over(so_far)).where("safe").withColumn("gain", gain)
    return (
        allowed.where("gain > 0")
        .groupBy("lang", "rule")
        .agg(F.max_by("cutoff", F.struct("gain", -F.col("step"))).alias("cutoff"))
    )


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The measures of every document with base_failed and kept.

    base_failed: fewer than 10 words, or more than a fifth of the words in repeated windows.
    kept: neither that nor rejected by a rule of the document's language.
    """
    measured = materialize(measure(docs), "text-measures")
    cutoffs = choose_cutoffs(measured, labels).groupBy(F.col("lang").alias("_lang")).pivot("rule", list(RULES)).agg(F.first("cutoff"))
    cutoffs = cutoffs.select("_lang", *(F.col(r).alias(f"_{r}") for r in RULES))
    judged = _shares(measured).join(cutoffs, F.col("lang").eqNullSafe(F.col("_lang")), "left")
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(F.col(rule) >= F.col(f"_{rule}"), F.lit(False))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & ~rejected)


def quality_rule_report(spark, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return apply_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )

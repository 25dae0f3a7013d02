"""Allow or block URLs: explicit rules first, a linear model for the rest.

The model is a logistic regression on hashed groups of three to five characters of host and
path. It is trained from a small table of labelled URLs and so also judges
hosts that no list knows yet.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs to start from: names of ordinary sites, and of sites with nothing to learn from.
ALLOWED_URLS = """
https://www.city-library.example.com/en/11
http://riverside-news.example.net/de/48.html
https://m.kitchen-garden.example.org/fr/85/
https://blog.optics-course.example.com/es/122?page=2
https://compiler-docs.example.net/en/159#top
https://www.art-museum.example.org/en/196?ref=x
http://bicycle-forum.example.com/
https://m.mountain-weather.example.net/en/270
https://blog.bread-recipes.example.org/de/307.html
https://hospital.example.com/fr/344/
https://www.silk-road.example.net/es/381?page=2
http://woodwork.example.org/en/418#top
https://m.hiking.example.com/en/455?ref=x
https://blog.poetry.example.net/
https://science-journal.example.org/en/529
https://www.high-school.example.com/de/566.html
http://atlas.example.net/fr/603/
https://m.theatre.example.org/es/640?page=2
https://blog.astronomy.example.com/en/677#top
https://farmers-market.example.net/en/714?ref=x
https://www.limestone.example.org/
http://novels.example.com/en/788
https://m.law-cases.example.net/de/825.html
https://blog.guitar-music.example.org/fr/862/
https://physics.example.com/es/899?page=2
https://www.bird-watching.example.net/en/36#top
http://old-churches.example.org/en/73?ref=x
https://m.painting.example.com/
https://blog.river-maps.example.net/en/147
https://chess-club.example.org/de/184.html
https://www.knitting.example.com/fr/221/
http://gardeners.example.net/es/258?page=2
https://m.local-history.example.org/en/295#top
https://blog.energy-research.example.com/en/332?ref=x
https://translation.example.net/
https://www.grammar.example.org/en/406
http://philosophy.example.com/de/443.html
https://m.ocean-currents.example.net/fr/480/
https://blog.timber.example.org/es/517?page=2
https://marathon.example.com/en/554#top
http://the-other-shore.example.net/de/61
https://m.weather-station.example.com/fr/402.html
https://nation-builders.example.org/es/18/
https://www.windmill.example.net/en/233?page=2
http://blog.freedom-writers.example.com/en/97
https://better-schools.example.org/de/350#top
https://adulthood.example.net/fr/29
http://www.farm-animals.example.com/es/71/
https://thistle-and-thorn.example.org/en/8?ref=x
https://m.railway-tracks.example.net/de/140
http://northern-lights.example.com/fr/256.html
https://blog.roadside.example.org/en/3/
""".split()
BLOCKED_URLS = """
https://www.casino-royal.example.com/en/11
http://online-casino.example.net/de/48.html
https://m.casino-live.example.org/fr/85/
https://blog.free-casino.example.com/es/122?page=2
https://daily-bets.example.net/en/159#top
https://www.sport-bets.example.org/en/196?ref=x
http://bets-win.example.com/
https://m.adult-video.example.net/en/270
https://blog.adult-films.example.org/de/307.html
https://adult-cams.example.com/fr/344/
https://www.spam-mill.example.net/es/381?page=2
http://spam-links.example.org/en/418#top
https://m.diet-pills.example.com/en/455?ref=x
https://blog.pills-free.example.net/
https://cheap-replica.example.org/en/529
https://www.poker-win.example.com/de/566.html
http://jackpot-casino.example.net/fr/603/
https://m.xxx-video.example.org/es/640?page=2
https://blog.free-porn.example.com/en/677#top
https://porn-x.example.net/en/714?ref=x
https://www.win-jackpot.example.org/
https://farm-links.example.com/fr/12
http://m.link-farm.example.org/en/90.html
http://www.click-farm.example.net/de/7?page=2
https://cheap-watches.example.com/es/31
https://blog.pills-online.example.org/en/64/
http://m.free-spins.example.net/en/5#top
https://bets-online.example.org/fr/77?ref=x
http://track-clicks.example.com/de/13/
http://free-loans.example.com/en/788
https://m.ads-popup.example.net/de/825.html
https://blog.ads-click.example.org/fr/862/
https://track-ads.example.com/es/899?page=2
https://www.cheap-meds.example.net/en/36#top
""".split()

BUCKETS = 1 << 16
GROUPS = (3, 4, 5)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path): the host in lower case A-Z; both empty for NULL and without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` that fits, else NULLs.

    A rule is written ``host/path`` and fits the host and its subdomains where the path
    begins like the rule's. ``rules`` is a list of exceptions kept by hand, so it becomes part of the expression.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for written, decision in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, rest = written.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(written)).otherwise(rule), F.when(fits, F.lit(decision)).otherwise(verdict)
    return rule, verdict


def _character_groups(host: Column, path: Column) -> Column:
    """All groups of ``GROUPS`` characters, those of the host marked apart from those of the path."""

    def groups(mark: str, text: Column, size: int) -> Column:
        n = F.length(text) - (size - 1)
        starts = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))

    marked = F.concat(F.lit("^"), host, F.lit("$"))
    return F.concat(*(groups("h", marked, size) for size in GROUPS), *(groups("p", path, size) for size in GROUPS))


def _with_features(urls: DataFrame) -> DataFrame:
    host, path = split_url(F.col("url"))
    split = urls.withColumns({"host": host, "path": path})
    groups = split.withColumn("_groups", _character_groups(F.col("host"), F.col("path")))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="_groups", outputCol="_features").transform(groups).drop("_groups")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """A model of the chance that a URL should be blocked, from ``labelled`` (url, blocked 0 or 1)."""
    rows = _with_features(labelled.repartition(1))  # a small table: one task spares a merge at every step
    return LogisticRegression(featuresCol="_features", labelCol="blocked", regParam=0.01, maxIter=50).fit(rows)


def starting_labels(spark) -> DataFrame:
    """The labelled URLs above as a table (url, blocked)."""
    rows = [F.struct(F.lit(u).alias("url"), F.lit(float(u in BLOCKED_URLS)).alias("blocked")) for u in ALLOWED_URLS + BLOCKED_URLS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]]) -> DataFrame:
    """``pages`` with host, path, rule, verdict (``allow`` or ``block``) and blocked_chance.

    ``url`` is read; columns named like the new ones are replaced. The model judges every URL that no rule fits. NULLs
    and texts without ``://`` have an empty host and path, so nothing speaks for blocking them.
    """
    features = _with_features(pages.select("*"))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_chance")
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    chance = vector_to_array("_chance")[1]
    judged = model.transform(features).withColumns({"rule": rule, "_verdict": verdict, "blocked_chance": chance})
    by_model = F.when(F.col("blocked_chance") > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("_verdict", by_model)).drop("_features", "_chance", "_verdict")


def url_report(spark, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = [
        ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")
    ]
    judged = judge_urls(pages, train_url_model(starting_labels(spark)), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_chance")

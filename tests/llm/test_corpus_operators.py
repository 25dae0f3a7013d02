"""Corpus operators against plain-Python versions, on small tables with odd rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm import (
    contamination, graph, mixture, near_duplicates, quality_classifier, quality_rules, repeated_lines, repeated_passages, secrets,
    token_store, url_filter, words,
)

SCHEMA = "doc_id long, text string, source string, lang string, row_key string, start int"
RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(4000)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(first + i, t, f"s{i % 3}" if i % 5 else None, "en", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "one", "Ünï cödé wörds", "word " * 300_000]


def split(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", low)


def test_word_hashes_follow_words():
    texts = ["The cat", "the  CAT\n", "thecat", None, "cat the", "é É"]
    found = [r.hashes[a:b].tolist() for r in words.runs(pa.array(texts)) for a, b in zip(r.first_word[:-1], r.first_word[1:])]
    assert found[0] == found[1] == found[4][::-1] and len(found[2]) == 1 and found[3] == [] and len(set(found[5])) == 2


def mirrored_words(n=1024):
    """Two words of a and b, of which one has an a wherever the other has a b. A polynomial modulo 2^64 can't tell them apart."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(n))
    return word, word.translate({97: 98, 98: 97})


def test_word_hashes_tell_mirrored_words_apart():
    hashes = [r.hashes for r in words.runs(pa.array([" ".join(mirrored_words())]))]
    assert len(set(hashes[0].tolist())) == 2


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 90), (90, 95), (7, 7), (200, 200)]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**{i: 1 for i in range(2, 41)}, 95: 90, 100: 90}


def test_near_duplicates(spark):
    base = split(prose(200, 1))
    texts = [" ".join(base), " ".join(base).upper(), " ".join(base[:190]), " ".join(base[:120]), prose(200, 2), *ODD, "one", "one"]
    docs = table(spark, texts)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9, 10: 10, 11: 8, 12: 8}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs.where("doc_id = 4")))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 3, 4, 5, 6, 7, 8, 9, 10]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_leaks(spark):
    items = [prose(n, 50 + n) for n in (9, 30, 70, 400)] + [None, "", "two words"]
    texts = [f"{prose(900, i)} {item or ''} {prose(37 * i, i + 9)}" for i, item in enumerate(items)] + ODD
    half = " ".join(split(items[2])[:35])
    docs = table(spark, texts + [prose(50, 8) + " " + half])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(docs, benchmark).collect()}
    assert got == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert contamination.drop_leaks(docs, benchmark).count() == docs.count() - 4
    assert contamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_short_items(spark):
    items = [prose(5 + i % 2, 500 + i) for i in range(160)]
    docs = table(spark, [f"{prose(40 + i, i)} {item} {prose(60, i + 900)}" for i, item in enumerate(items)] + [items[0], *ODD])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(160)} | {(160, 0)}


def test_leaks_of_long_items(spark):
    item = split(prose(2048 + 4 + 1, 700))  # one shingle more than the longest part
    longer = split(prose(7000, 701))
    texts = [f"{prose(50, 1)} {' '.join(part)} {prose(80, 2)}" for part in (item, item[-5:], item[:1200], longer, longer[:4000], longer[:6300])]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(longer))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["containment"] for r in contamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert got == {(0, 0): 1.0, (3, 1): 1.0, (5, 1): pytest.approx(0.9, abs=0.001)}


def test_repeated_lines(spark):
    line = prose(14, 5)
    docs = table(spark, [f"{prose(20, 1)}\n{line}\nshort line", f"{line.upper()}\nshort line", f"{prose(12, 3)}. {line}", *ODD[:5]])
    got = sorted((r["doc_id"], r["first_doc_id"]) for r in repeated_lines.find_repeated_lines(docs).collect())
    assert got == [(1, 0), (1, 0), (2, 0)]
    texts = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert texts[1] == "\n" and texts[2] == f"{prose(12, 3)}. " and texts[4] == "" and texts[3] is None


def test_short_repeated_lines(spark):
    long = prose(15, 6)
    docs = table(spark, [f"Home\n{prose(20, 1)}", f"{prose(12, 2)}. home\nHOME \n{prose(9, 3)}", f"Yes. {long}\n3", f"3\nyes. {long}\nYes."])
    got = sorted((r["doc_id"], r["start"], r["end"], r["first_doc_id"]) for r in repeated_lines.find_repeated_lines(docs).collect())
    at = len(f"{prose(12, 2)}. home\n")
    assert got == [(1, at, at + 4, 0), (3, 0, 1, 2), (3, 2, 7 + len(long), 2)]


def test_repeated_sentences_inside_lines(spark):
    said = [prose(n, 30 + n) + "." for n in (4, 12, 3, 5, 6, 2)]
    passage = " ".join(said)
    texts = [f"{prose(8, 1)}. {passage} {prose(5, 2)}.", f"{prose(3, 3)}. {passage} {prose(14, 4)}.",
             f"{said[3]} {said[0]} {said[5]} {said[2]} {prose(9, 5)}.", f"{prose(7, 6)}.\n{said[0]} {prose(9, 7)}."]
    docs = table(spark, texts)
    got = [(r["doc_id"], r["start"], r["end"], r["first_doc_id"], r["first_start"]) for r in repeated_lines.find_repeated_lines(docs).collect()]
    at = texts[1].index(passage)
    assert got == [(1, at, at + len(passage), 0, texts[0].index(passage))]
    kept = {r["doc_id"]: r["text"] for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert kept == {**dict(enumerate(texts)), 1: texts[1].replace(passage, "")}


def test_repeated_passages(spark):
    passage = prose(60, 77)
    docs = table(spark, [f"{prose(100, 1)} {passage} {prose(40, 2)}", f"{prose(33, 3)} {passage}", prose(150, 4), prose(30, 1), *ODD[:5]])
    got = [(r["doc_id"], r["first_word"], r["n_words"], r["first_doc_id"]) for r in repeated_passages.find_repeated_passages(docs).collect()]
    assert got == [(1, 33, 60, 0)]


def test_mixture_meets_targets(spark):
    docs = table(spark, [prose(5 + 11 * (i % 40), i) for i in range(300)] + ODD[:5])
    weights = {"s0": 5, "s1": 1, "s2": 1, None: 2}
    pieces, sized = mixture.mix_sources(docs, weights, block_words=16)
    taken = pieces.groupBy("row").agg(F.sum("n_words").alias("taken"))
    rows = sized.join(taken, "row", "left").fillna(0, ["taken"]).collect()
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    total = Counter()
    for r in rows:
        total[r["source"]] += r["taken"]
    assert all(abs(total[r["source"]] - r["target"]) <= 16 for r in rows)


def test_shares_and_permutation():
    assert mixture.share_out({"a": 10, "b": 1000}, {"a": 5, "b": 1}, 3) == {"a": 30, "b": 980}
    for size in (1, 2, 7, 1000):
        assert sorted(mixture.permute(np.arange(size), size, 4)) == list(range(size))
    parts = [mixture.shard_draws([1000, 10], 7, s, 1) for s in range(7)]
    assert sum(p[1] for p in parts).tolist() == [1000, 10]
    assert all((a[0] + a[1] == b[0]).all() for a, b in zip(parts, parts[1:]))


def test_tokens_round_trip(spark, work):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = ["a  b", "it's  x 　y", "naïve café — 12 34", prose(500, 1), *ODD[:5], " lead", "trail ", " ".join(mirrored_words()), "a<|endoftext|>b <|endoftext|>"]
    docs = table(spark, texts)
    repeated = docs.union(docs.where("doc_id = 3")).union(docs.where("doc_id = 0").withColumn("doc_id", F.lit(None).cast("long")))
    folder = f"file://{work}/tokens"
    token_store.write_tokens(repeated, path, folder, end_id=2)
    store = token_store.TokenStore(spark, folder)
    want = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    assert {i: store.get(i).tolist() for i in want} == want and store.get(10**9) is None
    rows = token_store.read_token_summary(spark, folder).collect()
    place = 0
    for r in sorted(rows, key=lambda r: r["start"]):
        ids = want[r["doc_id"] or 0]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (place, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        place += len(ids)
    assert len(rows) == len(texts) + 2


def test_quality_classifier_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_classifier.classify(docs, quality_classifier.train(docs)).join(labels, "doc_id").collect()
    right = sum((r["score"] >= 0.5) == bool(r["quality"]) for r in judged)
    assert right >= 0.97 * len(judged)
    odd = table(spark, ODD)
    assert quality_classifier.drop_junk(odd).columns == odd.columns
    assert quality_classifier.drop_junk(odd.limit(0)).count() == 0


def test_secrets():
    model = secrets.fit_randomness(secrets.random_strings(2000), secrets.ordinary_strings(5000))
    made_up = "gT7xQ2mZ9pLk4VbN8sRw1YcH"  # not a real key, made up for this test
    text = f"é token: abc password = 'hunter22' AKIA{'Q7' * 8} {'0af3' * 6} {made_up} {VOCABULARY[5]}_{VOCABULARY[9]}_77"
    found = [(secrets.KINDS[k], text[a:b]) for a, k, b in secrets.spans(text, model)]
    assert found == [
        ("assign", "password = 'hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0af3" * 6), ("random", made_up),
    ]
    ordinary = secrets.ordinary_strings(5000, seed=77) + ["mail7.example.com", "quarterly_report_2026-03-02.final.v2"]
    assert np.mean([model.score(s) > model.margin for s in ordinary]) < 0.001


@pytest.mark.parametrize("share", [0.02, 0.3])
def test_many_secrets_do_not_hide_each_other(spark, share):
    keys = secrets.random_strings(int(1000 * share), seed=99)  # random strings, made up for this test
    texts = [f"{prose(30, i)} {keys[i] if i < len(keys) else ''} {prose(9, i + 5000)}" for i in range(1000)] + ODD
    model = secrets.fit_randomness(secrets.random_strings(2000), secrets.ordinary_strings(5000))
    found = {r["doc_id"] for r in secrets.find_secrets(table(spark, texts), model).collect() if r["spans"]}
    long = {i for i, key in enumerate(keys) if len(key) >= 24}
    assert len(found & long) >= 0.9 * len(long) and found <= set(range(len(keys)))


def test_known_secret_shapes_equal_a_plain_search():
    """The three fixed patterns, searched one after another over whole texts."""
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    model = secrets.fit_randomness(secrets.random_strings(500), secrets.ordinary_strings(500))
    draw = random.Random(12)
    parts = ["password", "PASSWD", "Secret", "apikey", "api_key", "token", '"', "'", " ", ":", "=", "AKIA", "AKIAAKIA", "Z9" * 8, "0af3" * 3, "f" * 12, "x", "é", "ſecret", "\n", "abc123"]
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        want = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.ASCII | re.IGNORECASE) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
        assert [s for s in secrets.spans(text, model) if s[1] < 3] == sorted(want), text


def test_url_verdicts(spark):
    urls = [None, "no scheme", "HTTP://WWW.Casino-Bets.example.org/en/5", "https://gardeners.example.org/en/9?x=1",
            "http://a.example.com/en/1", "http://www.example.com/en/1", "http://example.com?x"]
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    model = url_filter.train_url_model(url_filter.starting_labels(spark))
    got = url_filter.judge_urls(pages, model, rules).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["allow", "allow", "block", "allow", "block", "allow", "allow"]
    assert [r["rule"] for r in got] == [None, None, None, None, "example.com/en/", "www.example.com/en/", None]
    assert (got[2]["host"], got[2]["path"], got[6]["path"]) == ("www.casino-bets.example.org", "/en/5", "")


@pytest.mark.parametrize("hits, n", [(0, 400), (3, 1000), (900, 100_000)])
def test_binomial_tail(spark, hits, n):
    from math import exp, lgamma, log, log1p

    term = lambda i: exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(0.01) + (n - i) * log1p(-0.01))
    value = quality_rules.binomial_tail(F.lit(hits).cast("long"), F.lit(n).cast("long"), 0.01).alias("p")
    assert spark.range(1).select(value).first()["p"] == pytest.approx(sum(map(term, range(hits + 1))), rel=1e-6)


def test_text_measures(spark):
    texts = ["a b c d e x a b c d e", "x\nx\n \n \ny #$!", *ODD]
    rows = quality_rules.measure(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["n_words"] for r in rows] == [len(split(t)) for t in texts]
    assert [r["n_repeat_words"] for r in rows] == [10, 0, 0, 0, 0, 0, 0, 300_000]
    assert (rows[1]["n_dup_lines"], rows[1]["n_symbols"], rows[1]["word_chars"]) == (1, 2, 6)


def test_url_model_on_hosts_it_was_not_trained_on(spark):
    """The stored pages have six kinds of junk hosts; none of their hosts is among the training URLs."""
    junk = r"(^|\.)(casino-win|free-bets|cheap-pills|ads-track|spam-farm|adult-x)\."
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "pages.parquet"))
    model = url_filter.train_url_model(url_filter.starting_labels(spark))
    judged = url_filter.judge_urls(pages, model, []).where("host != ''").select("host", "verdict", F.col("host").rlike(junk).alias("junk")).collect()
    trained = {u.split("/")[2] for u in url_filter.ALLOWED_URLS + url_filter.BLOCKED_URLS}
    assert not trained & {r["host"] for r in judged}
    count = Counter((r["junk"], r["verdict"]) for r in judged)
    assert count[True, "block"] >= 0.95 * sum(r["junk"] for r in judged) > 0  # recall
    assert count[False, "block"] <= 0.05 * count[True, "block"]  # precision

"""Tokenizer alignment against a plain walk along both token lists."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa

from feedlake.llm import token_alignment, tokens
from feedlake.llm.tokens import encoder
from feedlake.session import arrow_batches


def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walk(text):
    """(links, groups) of a text, or None if its tokens don't give it back."""
    a_path, b_path = paths()
    first, second = encoder(a_path, plain_specials=True), encoder(b_path)
    a_bytes, b_bytes = token_alignment.byte_level_tokens(first), token_alignment.piece_tokens(second)
    a = first.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
    b = second.model.encode(text) if text else []
    full = f" {text}".encode()
    if not text or b"".join(a_bytes[i] for i in a) != full or b"".join(b_bytes[i] for i in b) != full:
        return None
    covered = lambda ids, tokens: [i for i, token in enumerate(ids) for _ in tokens[token]]
    over_a, over_b = covered(a, a_bytes), covered(b, b_bytes)
    links = [(a[i], b[j]) for i, j in dict.fromkeys(zip(over_a, over_b))]
    groups, own = [], ([], [])
    for at in range(len(full)):
        ends_a, ends_b = (at + 1 == len(full) or over[at + 1] != over[at] for over in (over_a, over_b))
        own[0].extend([a[over_a[at]]] if ends_a else [])
        own[1].extend([b[over_b[at]]] if ends_b else [])
        if ends_a and ends_b:
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            own = ([], [])
    return len(a), len(b), links, groups


def test_alignment(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)  # so that sums take several steps
    texts = [None, "", " ", "a", "Reading  aloud, readers read.", "naïve café — 12 345", "x ▁ y", "a<|endoftext|>b", "\tone\n\ntwo \n", "日本語 text", "<s> a </s>"]
    texts += [f"{w} reading the thesis number {i}" for i, w in enumerate(["antidisestablishmentarianism", "Übergrößenträger", "zzzqqq"] * 5)] + ["readers " * 40_000]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts + texts[:8])], "doc_id long, text string, chunk string, part int")
    walked = [walk(t) for t in texts + texts[:8]]
    count = Counter(pair for found in walked if found for pair in found[2])
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    want = {}
    for i, found in enumerate(walked):
        n_a, n_b, links, groups = found or (0, 0, [], [])
        want[i] = (n_a, n_b, len(groups), len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), ";".join(groups))
    got = token_alignment.align_tokenizers(table.repartition(5), *paths()).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert walked[6] is None and walked[7] is not None
    assert token_alignment.align_tokenizers(table.limit(0), *paths()).count() == 0


def test_long_texts_come_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    with arrow_batches(spark, 10):
        rows = spark.range(95, numPartitions=1).mapInArrow(lengths, "n long").collect()
    assert [r["n"] for r in rows] == [10] * 9 + [5]
    assert spark.conf.get(name) == before


def test_cache_stays_small_within_a_long_text(monkeypatch):
    monkeypatch.setattr(tokens, "BLOCK_PIECES", 50)
    text = " ".join(f"word{i}" for i in range(2_000))
    for own in (tokens.Encoder(paths()[0], plain_specials=True), tokens.PieceEncoder(paths()[1])):
        own.cache_pieces = 100
        (ids, counts), = own.encode(pa.array([f" {text}"]))
        want = own.model.encode(text) if isinstance(own, tokens.PieceEncoder) else own.tokenizer.encode(f" {text}", add_special_tokens=False).ids
        assert ids.tolist() == want and counts.tolist() == [len(want)]
        assert len(own.young) + len(own.old) <= 2 * (100 + 50)


def test_stored_links_are_smaller_than_the_ids(monkeypatch):
    monkeypatch.setattr(token_alignment.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    words = [f"word{i} reading" for i in range(500)]
    texts = [" " + " ".join(np.random.default_rng(i).choice(words, 4_000)) for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(20)), "spaced": texts})
    stored = list(token_alignment._encode(*paths())(iter([batch])))
    n_ids = sum(len(encoder(paths()[0], plain_specials=True).tokenizer.encode(t, add_special_tokens=False).ids) for t in texts)
    assert sum(row["codes"].nbytes + row["steps"].nbytes for row in stored) < 2 * n_ids


def test_words_beside_marks_are_encoded_once():
    own = tokens.Encoder(paths()[0])
    plain = own.tokenizer
    rng = np.random.default_rng(3)
    bits = ["word", "It", "'", "'s", ".", ",", "\n", " ", "\t", "é", "e\u0301", "(", ")", '"', "!", "?", ":", "12", "-", "<|endoftext|>", "日", "\u00a0", "\r"]
    texts = ["".join(rng.choice(bits, 12)) for _ in range(4_000)]
    found = list(own.encode(pa.array(texts)))
    want = [encoded.ids for encoded in plain.encode_batch(texts, add_special_tokens=False)]
    assert np.concatenate([ids for ids, _ in found]).tolist() == [i for ids in want for i in ids]
    assert np.concatenate([counts for _, counts in found]).tolist() == list(map(len, want))
    own.forget()
    list(own.encode(pa.array(["A reader reads. A reader, a reader! (reader) reader"])))
    assert [piece for piece in own.young if b"reader" in piece] == [b" reader", b"reader"]

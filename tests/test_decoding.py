"""Strict JSON decoding and keying of frames, against Python's json module."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conftest import data_dir
from feedlake.operators import messages as msg
from feedlake.plans import feed
from feedlake.sources.topics import TopicStore
from helpers import expect
from rules import classify, kind, parsed

# Hand-written edge frames: text and expected (key, reason).
EDGE_FRAMES = [
    ('{"type":"ticker","price":"1.10"}', ("ticker", None)),
    ('{"type":"ack"}', ("ack", None)),
    ('{"z":1.10,"type":"é","a":1e2}', ("é", None)),
    ('{"type":"a","type":"b"}', ("b", None)),
    ('{"type":""}', ("", None)),
    (' \n\t{"type":"x"}\r\n', ("x", None)),
    ('{"type":"ticker"', (None, "malformed_json")),
    ('{"type":"ticker"} x', (None, "malformed_json")),
    ('{"type":"a"}{"type":"b"}', (None, "malformed_json")),
    ('{"type":"a"},{"type":"b"}', (None, "malformed_json")),
    ('{"type":"a"}]', (None, "malformed_json")),
    ("{'type':'ticker'}", (None, "malformed_json")),
    ('{"type":"ticker","p":NaN}', (None, "malformed_json")),
    ('{"type":"x"}​', (None, "malformed_json")),
    ("", (None, "malformed_json")),
    ("   ", (None, "malformed_json")),
    (None, (None, "malformed_json")),
    ('[{"type":"ticker"}]', (None, "not_object")),
    ('"ticker"', (None, "not_object")),
    ("null", (None, "not_object")),
    ("17", (None, "not_object")),
    ("{}", (None, "missing_key")),
    ('{"Type":"ticker"}', (None, "missing_key")),
    ('{"type":null}', (None, "invalid_key")),
    ('{"type":7}', (None, "invalid_key")),
    ('{"type":["a"]}', (None, "invalid_key")),
]


def frames_of(spark, texts):
    rows = [(1, i, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "conn_id long, seq long, received_at timestamp, frame string")


def test_edge_frames(spark):
    texts = [t for t, _ in EDGE_FRAMES]
    out = msg.classify_frames(frames_of(spark, texts)).select("seq", "key", "reason").collect()
    got = {r.seq: (r.key, r.reason) for r in out}
    for i, (text, expected) in enumerate(EDGE_FRAMES):
        assert got[i] == expected, text
        assert classify(text) == expected, text


def test_kinds_match_python(spark):
    texts = ['{"a":1}', "[1]", '"s"', "1.5e3", "-0", "true", "false", "null", "nul", " [] ", "{}x"]
    out = msg.decode_frames(frames_of(spark, texts)).select("seq", "kind", "reason").collect()
    for r in out:
        v = parsed(texts[r.seq])
        if v is None and texts[r.seq].strip() != "null":
            assert (r.kind, r.reason) == (None, "malformed_json"), texts[r.seq]
        else:
            assert (r.kind, r.reason) == (kind(v), None), texts[r.seq]


json_text = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**20), 10**20) | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.sampled_from(["type", "a", "Type"]), inner, max_size=3),
    max_leaves=6,
)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(json_text.map(lambda v: __import__("json").dumps(v)), st.text(max_size=12)), min_size=1, max_size=40))
def test_random_texts_match_python(spark, texts):
    out = msg.classify_frames(frames_of(spark, texts)).select("seq", "key", "reason").collect()
    for r in out:
        assert (r.key, r.reason) == classify(texts[r.seq]), repr(texts[r.seq])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_every_stored_frame_matches_python(spark, scale):
    frames = feed.frames_table(spark, data_dir(scale))
    out = msg.classify_frames(frames).select("frame", "key", "reason").collect()
    assert len(out) == frames.count()
    for r in out:
        assert (r.key, r.reason) == classify(r.frame), repr(r.frame)[:200]


def test_ingest_splits_every_row(spark, work):
    from feedlake.sources.topics import TopicStore

    d = data_dir("odd")
    store = TopicStore.parquet(f"{work}/topics")
    topic = feed.ingest_feed_to_topic(spark, d, store=store, rejects_path=f"{work}/rejects")
    rejects = spark.read.parquet(f"{work}/rejects")
    frames = feed.frames_table(spark, d)
    assert topic.count() + rejects.count() == frames.count()
    expected = [(k.encode(), (f or "").encode()) for f in [r.frame for r in frames.collect()] for k, _ in [classify(f)] if k is not None]
    got = [(bytes(r.key), bytes(r.value)) for r in topic.collect()]
    assert sorted(got) == sorted(expected)
    reasons = {r.reason for r in rejects.select("reason").distinct().collect()}
    assert reasons <= set(msg.REASONS)


def test_key_by_product_matches_python(spark):
    frames = feed.frames_table(spark, data_dir("odd"))
    out = feed.key_by_product(spark, data_dir("odd")).collect()
    texts = {(r.conn_id, r.seq): r.frame for r in frames.collect()}
    for r in out:
        assert (r.key, r.reason) == classify(texts[(r.conn_id, r.seq)], field="product_id")


def test_parse_runs_once_per_row(spark):
    frames = feed.frames_table(spark, data_dir("sf0.001"))
    accepted, _ = msg.split_rejects(msg.classify_frames(frames))
    plan = accepted.select("key", "payload")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


@pytest.mark.parametrize("field", ["type", "product id", "0"])
def test_classifying_without_payload(spark, work, field):
    # Made-up frames, some of them broken on purpose; one is there twice.
    texts = [
        None, "", "  ", "{}", "null", "[]", f'[{{"{field}":"a"}}]', f'{{"{field}":"a"}}', f'{{"{field}":"a"}}', f' {{"{field}":""}}\n',
        f'{{"{field}":"a","{field}":"b"}}', f'{{"{field}":null}}', f'{{"{field}":1}}', f'{{"{field}":"a"}} x', f'{{"{field}":{{"{field}":"a"}}}}',
        '"text"', "12", "NaN",
    ]
    frames_of(spark, texts).write.parquet(f"{work}/frames")
    frames = spark.read.parquet(f"{work}/frames")
    full, bare = msg.classify_frames(frames, field), msg.classify_frames(frames, field, payload=False)
    assert bare.columns == [c for c in full.columns if c != "payload"]
    expect(bare, [tuple(r) for r in full.drop("payload").collect()])


def test_ingest_leaves_messages_inside_their_parse(spark, monkeypatch):
    plans = []
    keep = lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString())
    monkeypatch.setattr(feed, "write_topic", keep)
    monkeypatch.setattr(feed, "write_rejects", keep)
    feed.ingest_frames(feed.frames_table(spark, data_dir("odd")), TopicStore.parquet("unused"), "mkt.feed", "unused")
    assert [p.count("parseJson") for p in plans] == [1, 1]
    assert not any("$[0], VariantType" in p for p in plans)


def test_type_prefilter_keeps_escaped_types(spark):
    texts = ['{"type":"\\u0074icker","x":1}', '{"type":"ticker"}', '{"type":"l2update"}', '{"type":"tick"}', "[1]"]
    out = msg.accepted_messages(frames_of(spark, texts), types=("ticker",)).select("seq", "key").collect()
    assert sorted((r.seq, r.key) for r in out) == [(0, "ticker"), (1, "ticker")]


def test_ingest_plan_has_no_shuffle(spark):
    from feedlake.operators.records import encode_records

    frames = feed.frames_table(spark, data_dir("odd"))
    accepted, _ = msg.split_rejects(msg.classify_frames(frames))
    plan = encode_records(accepted, "mkt.feed")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_subscription_selection_broadcasts_small_lookup(spark):
    from feedlake.operators.subscriptions import filter_subscribed, subscription_pairs
    from feedlake.plans import requests

    d = data_dir("odd")
    acc = msg.accepted_messages(feed.frames_table(spark, d))
    sel = filter_subscribed(acc, subscription_pairs(requests.requests_table(spark, d)))
    plan = sel._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

"""Lost messages, acknowledgements, Kafka rows, audits, history and correlations against plain Python."""

import json
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from math import log

import pytest

from conftest import data_dir
from feedlake.operators.subscriptions import expand_channel_requests
from feedlake.plans import feed, history, index, requests
from feedlake.schemas import FEED_REQUESTS, FRAMES
from helpers import expect
from rules import classify, is_int, micros, parsed

SCALES = ["odd", "sf0.01"]
START = datetime(2026, 3, 2, 10)


def write_frames(spark, folder, rows):
    spark.createDataFrame(rows, FRAMES).write.parquet(f"{folder}/frames.parquet")


@pytest.mark.parametrize("scale", SCALES)
def test_repair_lost_messages(spark, scale):
    d = data_dir(scale)
    copies, seen = defaultdict(list), defaultdict(lambda: defaultdict(set))
    for r in feed.frames_table(spark, d).distinct().collect():
        key, _ = classify(r.frame)
        v = parsed(r.frame)
        if key in ("ticker", "l2update") and isinstance(v.get("product_id"), str) and is_int(v.get("sequence")):
            copies[v["product_id"], v["sequence"]].append((r.received_at, r.conn_id, r.seq, key, r.frame))
            seen[r.conn_id, v["product_id"]][v["sequence"]].add(key)
    want = []
    for (conn, product), sequences in seen.items():
        if {k for keys in sequences.values() for k in keys} == {"ticker", "l2update"}:
            for sequence in range(min(sequences), max(sequences)):
                if sequence not in sequences and (product, sequence) in copies:
                    at, source, seq, key, text = min(copies[product, sequence])
                    want.append((conn, product, sequence, source, seq, at, key, text))
    assert scale == "odd" or want
    expect(feed.repair_lost_messages(spark, d), want)
    expect(feed.repair_lost_messages(spark, d, bucket_width=3), want)


@pytest.mark.parametrize("scale", SCALES)
def test_subscription_acknowledgements(spark, scale):
    d = data_dir(scale)
    confirmed = defaultdict(list)
    for r in feed.frames_table(spark, d).collect():
        if classify(r.frame)[0] == "subscriptions":
            for entry in parsed(r.frame).get("channels") or []:
                for product in entry.get("product_ids") or [] if isinstance(entry, dict) else []:
                    confirmed[r.conn_id, entry.get("name"), product].append(r.received_at)
    want = []
    for r in expand_channel_requests(requests.requests_table(spark, d)).collect():
        after = [t for t in confirmed[r.conn_id, r.channel, r.product_id] if t >= r.sent_at]
        acked = min(after, default=None)
        want.append((r.request_id, r.conn_id, r.channel, r.product_id, r.sent_at, acked, (micros(acked) - micros(r.sent_at)) / 1000 if after else None))
    assert any(w[5] for w in want)
    expect(requests.subscription_acknowledgements(spark, d), want)


def test_acknowledgement_at_the_same_moment_and_far_away(spark, work):
    at = lambda hours: START + timedelta(hours=hours)
    ask = json.dumps({"type": "subscribe", "product_ids": ["A"], "channels": ["ticker"]})
    spark.createDataFrame([(i, 1, at(h), ask) for i, h in enumerate((0, 5, 9, 40))], FEED_REQUESTS).write.parquet(f"{work}/feed_requests.parquet")
    ack = json.dumps({"type": "subscriptions", "channels": [7, {"name": "ticker", "product_ids": ["A", 3]}]})
    write_frames(spark, work, [(1, 1, at(5), ack), (1, 1, at(5), ack), (1, 2, at(30), ack), (2, 1, at(41), ack)])
    got = {r["request_id"]: r["acked_at"] for r in requests.subscription_acknowledgements(spark, work).collect()}
    assert got == {0: at(5), 1: at(5), 2: at(30), 3: None}


def test_kafka_rows_hold_the_topic_rows(spark, work):
    d = data_dir("odd")
    out = feed.ingest_feed_to_kafka(spark, d, rejects_path=f"{work}/rejects")
    assert out.columns == ["topic", "key", "value", "headers"]
    read = []
    for r in out.collect():
        assert [h["key"] for h in r.headers] == ["conn_id", "seq", "received_at"]
        conn, seq, at = (int(h["value"].decode()) for h in r.headers)
        read.append((bytes(r.key), bytes(r.value), r.topic, conn, seq, datetime(1970, 1, 1) + timedelta(microseconds=at)))
    topic = feed.ingest_feed_to_topic(spark, d, rejects_path=f"{work}/others")
    assert Counter(read) == Counter((bytes(r.key), bytes(r.value), *tuple(r)[2:]) for r in topic.collect())
    expect(spark.read.parquet(f"{work}/rejects"), map(tuple, spark.read.parquet(f"{work}/others").collect()))


def test_audit_names_every_difference(spark):
    rows = [(i % 50, f"text {i % 400}" if i % 7 else None) for i in range(3000)]
    other = [r for i, r in enumerate(rows) if i % 211] + rows[5:9] + [(99, "new"), (99, "new"), (3, None)]
    left, right = (spark.createDataFrame(t, "id long, text string") for t in (rows, other))
    a, b = Counter(rows), Counter(other)
    name = lambda n, m: "lost" if not m else "added" if not n else "repeated" if m > n else "short"
    want = [(*key, a[key], b[key], name(a[key], b[key])) for key in a | b if a[key] != b[key]]
    assert {w[-1] for w in want} >= {"added", "repeated", "short"}
    expect(feed.audit_delivery(left, right, ["id", "text"]), want)
    assert feed.audit_delivery(left, left.repartition(3), ["id", "text"]).count() == 0


def ticker(trade_id, at, price):
    return json.dumps(
        {"type": "ticker", "product_id": "A", "sequence": trade_id, "trade_id": trade_id, "time": at.isoformat() + "Z", "price": str(price),
         "best_bid": "1", "best_ask": "2", "last_size": "1", "side": "buy"}
    )


def test_index_events_before_1970(spark):
    rows = [(1, 1, START, '[{"ev":"V","t":-1000}, {"ev":"V","t":-99999999999999999}]')]
    got = index.index_events(spark.createDataFrame(rows, FRAMES)).orderBy("pos").collect()
    assert [r["event_time"] for r in got] == [datetime(1969, 12, 31, 23, 59, 59), None]


def test_invalid_requests_are_quarantined(spark, work):
    texts = ['{"type":"subscribe"', None, "7", '{"a":1}', '{"type":"subscribe","channels":[]}', '{"action":"auth","params":"made-up"}', '{"action":"auth","params":"made-up']
    spark.createDataFrame([(i, 1, START, t) for i, t in enumerate(texts)], FEED_REQUESTS).write.parquet(f"{work}/feed_requests.parquet")
    judged = requests.validate_requests(spark, work, f"{work}/quarantine")
    stored = spark.read.parquet(f"{work}/quarantine")
    expect(stored.select("request_id", "reason"), map(tuple, judged.where("reason is not null").select("request_id", "reason").collect()))
    assert stored.count() == 6 and not any("made-up" in (r["request"] or "") for r in stored.collect())


def test_history_parses_the_frames_once(spark, work, monkeypatch):
    parses, fields = [], history.tk.ticker_fields
    monkeypatch.setattr(history.tk, "ticker_fields", lambda *args, **options: parses.append(1) or fields(*args, **options))
    at = datetime(2026, 3, 2, 12)
    write_frames(spark, work, [(1, n, at + timedelta(days=n), ticker(n, at + timedelta(days=n), "1.5")) for n in range(3)])
    assert history.load_trade_history(spark, work).count() == 3
    assert len(parses) == 1


def test_inventory_keeps_one_row_for_messages_of_equal_members(spark, work, monkeypatch):
    kept, materialize = [], feed.materialize
    monkeypatch.setattr(feed, "materialize", lambda *args: kept.append(materialize(*args)) or kept[-1])
    texts = [json.dumps({"type": "a", 'x,"\0é': n, "": None}) for n in range(20)] + [json.dumps({"type": "a", "": [n]}) for n in range(5)]
    write_frames(spark, work, [(1, n, datetime(2026, 3, 2), text) for n, text in enumerate(texts)] * 2)
    rows = {r["field"]: (r["frames"], r["share"], r["kinds"]) for r in feed.json_field_inventory(spark, work).collect()}
    assert rows == {"type": (25, 1.0, ["string"]), 'x,"\0é': (20, 0.8, ["number"]), "": (25, 1.0, ["array", "null"])}
    assert kept[0].count() == 2

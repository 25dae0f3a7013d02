"""Subscription request jobs and feed selection against Python statements of their rules."""

from collections import defaultdict

import pytest

from conftest import data_dir
from feedlake.operators import subscriptions as subs
from feedlake.plans import feed, requests
from helpers import expect
from rules import classify, parsed

SCALES = ["odd", "sf0.01"]

# Made-up requests for the test; the auth params is an invented placeholder, not a real credential.
HAND_REQUESTS = [
    (1, '{"type":"subscribe","channels":[{"name":"ticker","product_ids":["BTC-USD","ETH-USD"]}]}'),
    (2, '{"type":"subscribe","channels":[{"name":"ticker","product_ids":["BTC-USD","ETH-USD"]},'
        '{"name":"level2","product_ids":["BTC-USD","ETH-USD"]}]}'),
    (3, '{"type":"subscribe","product_ids":["BTC-USD","ETH-USD"],"channels":["ticker","level2"]}'),
    (4, '{"action":"subscribe","params":"I:SPX"}'),
    (5, '{"action":"auth","params":"placeholder-not-a-secret"}'),
    (6, '{"type":"subscribe","product_ids":["A","A"],"channels":["ticker",{"name":"level2"},7,{"name":3}]}'),
    (7, '  {"type":"subscribe","channels":[]}  '),
    (8, '{"type":"subscribe","channels":["ticker"]'),
    (9, None),
    (10, '[{"type":"subscribe"}]'),
    (11, '{"type":"unsubscribe","channels":["ticker"],"product_ids":["A"]}'),
    (12, '{"action":"subscribe","params":7}'),
]


def requests_df(spark, rows):
    return spark.createDataFrame(
        [(rid, 100, None, text) for rid, text in rows], "request_id long, conn_id long, sent_at timestamp, request string"
    )


def channel_pairs(v):
    if not isinstance(v, dict) or v.get("type") != "subscribe" or not isinstance(v.get("channels"), list):
        return None
    top = v.get("product_ids")
    top = [p for p in top if isinstance(p, str)] if isinstance(top, list) else None
    out = set()
    for ch in v["channels"]:
        if isinstance(ch, dict):
            name = ch.get("name")
            own = ch.get("product_ids")
            prods = [p for p in own if isinstance(p, str)] if isinstance(own, list) else top
        elif isinstance(ch, str):
            name, prods = ch, top
        else:
            continue
        if isinstance(name, str):
            out |= {(name, p) for p in (prods or [])}
    return out


def action_pairs(v):
    if isinstance(v, dict) and v.get("action") == "subscribe" and isinstance(v.get("params"), str):
        return {(None, v["params"])}
    return None


def test_hand_requests(spark):
    df = requests_df(spark, HAND_REQUESTS)
    got = defaultdict(set)
    for r in subs.expand_channel_requests(df).collect():
        got[r.request_id].add((r.channel, r.product_id))
    assert got[1] == {("ticker", "BTC-USD"), ("ticker", "ETH-USD")}
    assert len(got[2]) == 4 and got[2] == got[3]
    assert got[6] == {("ticker", "A"), ("level2", "A")}
    assert set(got) == {1, 2, 3, 6}
    acts = {r.request_id: (r.channel, r.product_id) for r in subs.expand_action_requests(df).collect()}
    assert acts == {4: (None, "I:SPX")}
    kinds = {r.request_id: (r.kind, r.pairs, r.reason) for r in subs.validate_requests(df).collect()}
    assert kinds[5] == ("auth", 0, None)
    assert kinds[7] == ("subscribe", 0, "empty")
    assert kinds[8] == (None, 0, "malformed_json") and kinds[9][2] == "malformed_json" and kinds[10][2] == "malformed_json"
    assert kinds[11] == (None, 0, "unknown_shape")
    assert kinds[12] == ("action_subscribe", 0, "empty")
    red = {r.request_id: r.request for r in subs.redact_credentials(df).collect()}
    assert "placeholder-not-a-secret" not in "".join(x for x in red.values() if x)
    assert parsed(red[5]) == {"action": "auth", "params": "[redacted]"}
    assert red[9] is None and red[4] == HAND_REQUESTS[3][1]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    d = data_dir(request.param)
    reqs = [tuple(r) for r in requests.requests_table(spark, d).collect()]
    return d, reqs


def all_pairs(reqs):
    for rid, conn, sent, text in reqs:
        v = parsed(text)
        for p in (channel_pairs(v) or set()) | (action_pairs(v) or set()):
            yield rid, conn, sent, *p


def test_expand_requests(spark, case):
    d, reqs = case
    exp_c, exp_a = [], []
    for rid, conn, sent, text in reqs:
        v = parsed(text)
        exp_c += [(rid, conn, sent, *p) for p in channel_pairs(v) or set()]
        exp_a += [(rid, conn, sent, *p) for p in action_pairs(v) or set()]
    expect(requests.expand_channel_requests(spark, d), exp_c)
    expect(requests.expand_action_requests(spark, d), exp_a)


def test_connection_subscriptions(spark, case):
    d, reqs = case
    g = defaultdict(list)
    for rid, conn, sent, ch, p in all_pairs(reqs):
        g[(conn, ch, p)].append((sent, rid))
    exp = [(*k, min(s for s, _ in v), len({r for _, r in v})) for k, v in g.items()]
    expect(requests.connection_subscriptions(spark, d), exp)


def test_validate_and_redact(spark, case):
    d, reqs = case
    exp = []
    for rid, conn, sent, text in reqs:
        v = parsed(text)
        obj = v if isinstance(v, dict) else None
        cp, ap = channel_pairs(obj) if obj else None, action_pairs(obj) if obj else None
        kind = None
        if obj is not None:
            if obj.get("type") == "subscribe":
                kind = "subscribe"
            elif obj.get("action") == "subscribe":
                kind = "action_subscribe"
            elif obj.get("action") == "auth":
                kind = "auth"
        pairs = 0 if kind == "auth" else len(cp or ()) + len(ap or ())
        reason = ("malformed_json" if obj is None else "unknown_shape" if kind is None
                  else "empty" if kind in ("subscribe", "action_subscribe") and pairs == 0 else None)
        exp.append((rid, conn, kind, pairs, reason))
    expect(requests.validate_requests(spark, d), exp)
    secrets = [parsed(t)["params"] for _, _, _, t in reqs
               if isinstance(parsed(t), dict) and parsed(t).get("action") == "auth" and isinstance(parsed(t).get("params"), str)]
    out = requests.redact_request_credentials(spark, d).collect()
    assert len(out) == len(reqs)
    for r in out:
        assert not any(s in (r.request or "") for s in secrets)


CHANNEL = {"ticker": "ticker", "l2update": "level2", "snapshot": "level2", "heartbeat": "heartbeat"}


def test_subscribed_selection(spark, case, work):
    from feedlake.sources.topics import TopicStore

    d, reqs = case
    subs_of = defaultdict(set)
    for _, conn, _, ch, p in all_pairs(reqs):
        subs_of[(conn, p)].add(ch)
    frames = feed.frames_table(spark, d).collect()
    keep, unsub = [], []
    for r in frames:
        k, reason = classify(r.frame)
        if reason:
            continue
        v = parsed(r.frame)
        p = v.get("product_id") if isinstance(v.get("product_id"), str) else None
        ch = CHANNEL.get(k)
        chans = subs_of.get((r.conn_id, p), set())
        matched = p is not None and (None in chans or (ch is not None and ch in chans))
        if p is None or matched:
            keep.append((k.encode(), r.frame.encode(), r.conn_id, r.seq))
        if p is not None and not matched:
            unsub.append((r.conn_id, r.seq, r.received_at, k, ch, p))
    out = requests.ingest_subscribed_feed(spark, d, store=TopicStore.parquet(f"{work}/t"), rejects_path=f"{work}/r")
    expect(out, keep, ["key", "value", "conn_id", "seq"])
    expect(requests.unsubscribed_messages(spark, d), list({(u[0], u[1]): u for u in unsub}.values()))


def test_subscription_coverage(spark, case):
    d, reqs = case
    wanted = {(conn, ch, p) for _, conn, _, ch, p in all_pairs(reqs) if ch is not None}
    got = defaultdict(dict)
    for r in feed.frames_table(spark, d).collect():
        k, reason = classify(r.frame)
        if reason:
            continue
        v = parsed(r.frame)
        p = v.get("product_id")
        if isinstance(p, str) and k in CHANNEL:
            got[(r.conn_id, CHANNEL[k], p)][r.seq] = r.received_at
    exp = []
    for w in wanted:
        m = got.get(w, {})
        exp.append((*w, len(m), min(m.values(), default=None), max(m.values(), default=None)))
    expect(requests.subscription_coverage(spark, d), exp)

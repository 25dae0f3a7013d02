"""Frame jobs against row-by-row Python statements of their rules."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from conftest import data_dir
from feedlake.plans import feed, latency
from helpers import expect
from rules import classify, iso_time, is_int, kind, micros, parsed

SCALES = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    d = data_dir(request.param)
    frames = [tuple(r) for r in feed.frames_table(spark, d).collect()]
    conns = {r.conn_id: r for r in spark.read.parquet(f"{d}/connections.parquet").collect()}
    return d, frames, conns


def accepted(frames):
    for c, s, t, f in frames:
        k, reason = classify(f)
        if reason is None:
            yield c, s, t, f, k, parsed(f)


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1]), r)
    return list(seen.values())


def test_decode_frames(spark, case):
    d, frames, _ = case
    exp = []
    for c, s, t, f in frames:
        v = parsed(f)
        ok = f is not None and (v is not None or f.strip(" \t\n\r") == "null")
        exp.append((c, s, t, kind(v) if ok else None, None if ok else "malformed_json"))
    expect(feed.decode_frames(spark, d), exp)


def test_dedupe_captured_frames(spark, case):
    d, frames, _ = case
    out = feed.dedupe_captured_frames(spark, d)
    expect(out, distinct(frames))
    assert out.count() == len({(c, s) for c, s, _, _ in frames})


def test_capture_seq_gaps(spark, case):
    d, frames, _ = case
    by = defaultdict(dict)
    for c, s, t, _ in frames:
        by[c][s] = t
    exp = []
    for c, m in by.items():
        seqs = sorted(m)
        for a, b in zip(seqs, seqs[1:]):
            if b - a > 1:
                exp.append((c, a, b, b - a - 1, m[a], m[b]))
    expect(feed.capture_seq_gaps(spark, d), exp)


def test_connection_activity_sessions(spark, case):
    d, frames, _ = case
    by = defaultdict(list)
    for c, s, t, _ in distinct(frames):
        by[c].append((t, s))
    exp = []
    for c, rows in by.items():
        rows.sort()
        start = prev = None
        n = 0
        for t, _ in rows:
            if prev is None or (t - prev) >= timedelta(seconds=30):
                if start is not None:
                    exp.append((c, start, prev + timedelta(seconds=30), n))
                start, n = t, 0
            n += 1
            prev = t
        exp.append((c, start, prev + timedelta(seconds=30), n))
    expect(feed.connection_activity_sessions(spark, d), exp)


def test_frame_size_profile(spark, case):
    d, frames, _ = case
    groups = defaultdict(list)
    for _, _, _, f in frames:
        k, reason = classify(f)
        groups[("accepted", k) if reason is None else ("rejected", reason)].append(f)
    exp = []
    for (o, label), fs in groups.items():
        nn = [x for x in fs if x is not None]
        exp.append((o, label, len(fs), len(fs) - len(nn), min(map(len, nn), default=None), max(map(len, nn), default=None),
                    sum(map(len, nn)) / len(nn) if nn else None, sum(len(x.encode()) for x in nn)))
    expect(feed.frame_size_profile(spark, d), exp)


def test_reject_reason_counts(spark, case):
    d, frames, conns = case
    total = Counter(c for c, _, _, _ in frames)
    bad = Counter((c, classify(f)[1]) for c, _, _, f in frames if classify(f)[1])
    exp = [(c, conns[c].vendor if c in conns else None, r, n, n / total[c]) for (c, r), n in bad.items()]
    expect(feed.reject_reason_counts(spark, d), exp)


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def product(v):
    p = v.get("product_id")
    return p if isinstance(p, str) else None


def test_message_type_counts(spark, case):
    d, frames, _ = case
    n = Counter()
    caps = defaultdict(set)
    for c, s, t, f, k, v in accepted(frames):
        g = (hour(t), k, product(v))
        n[g] += 1
        caps[g].add((c, s))
    expect(feed.message_type_counts(spark, d), [(*g, n[g], len(caps[g])) for g in n])


def test_sliding_message_rate(spark, case):
    d, frames, _ = case
    cnt = Counter()
    cons = defaultdict(set)
    for c, s, t, f, k, v in distinct(accepted(frames)):
        m = t.replace(second=0, microsecond=0)
        for i in range(5):
            ws = m - timedelta(minutes=i)
            cnt[(ws, k)] += 1
            cons[(ws, k)].add(c)
    exp = [(ws, ws + timedelta(minutes=5), k, n, len(cons[(ws, k)])) for (ws, k), n in cnt.items()]
    expect(feed.sliding_message_rate(spark, d), exp)


def test_json_field_inventory(spark, case):
    d, frames, _ = case
    per_type = Counter()
    has = Counter()
    kinds = defaultdict(set)
    for c, s, t, f, k, v in distinct(accepted(frames)):
        per_type[k] += 1
        for name, val in v.items():
            has[(k, name)] += 1
            kinds[(k, name)].add(kind(val))
    exp = [(k, name, n, n / per_type[k], sorted(kinds[(k, name)])) for (k, name), n in has.items()]
    expect(feed.json_field_inventory(spark, d), exp)


def test_late_messages(spark, case):
    d, frames, _ = case
    exp = []
    for c, s, t, f, k, v in distinct(accepted(frames)):
        et = iso_time(v.get("time"))
        if et is None:
            continue
        delay = (micros(t) - micros(et)) / 1000.0
        if delay > 60_000:
            exp.append((c, s, k, product(v), et, t, delay))
    expect(feed.late_messages(spark, d), exp)


def market(frames, types=("ticker", "l2update")):
    for c, s, t, f, k, v in accepted(frames):
        if k in types and product(v) is not None and is_int(v.get("sequence")):
            yield c, s, t, f, k, v


def test_unique_market_messages(spark, case):
    d, frames, _ = case
    g = defaultdict(list)
    for c, s, t, f, k, v in market(frames):
        g[(product(v), v["sequence"])].append((t, c, s, k, f))
    exp = []
    for (p, q), copies in g.items():
        best = min(copies)
        exp.append((p, q, best[3], best[0], len({x[1] for x in copies}), len(copies), best[4]))
    expect(feed.unique_market_messages(spark, d), exp)


def test_product_sequence_gaps(spark, case):
    d, frames, _ = case
    types = defaultdict(set)
    seqs = defaultdict(set)
    for c, s, t, f, k, v in market(frames):
        types[(c, product(v))].add(k)
        seqs[(c, product(v))].add(v["sequence"])
    exp = []
    for key, ks in types.items():
        if ks != {"ticker", "l2update"}:
            continue
        vs = sorted(seqs[key])
        exp += [(*key, a, b, b - a - 1) for a, b in zip(vs, vs[1:]) if b - a > 1]
    expect(feed.product_sequence_gaps(spark, d), exp)


def test_out_of_order_messages(spark, case):
    d, frames, _ = case
    g = defaultdict(list)
    for c, s, t, f, k, v in distinct(market(frames)):
        g[(c, product(v))].append((s, v["sequence"], t))
    exp = []
    for (c, p), rows in g.items():
        best = None
        for s, q, t in sorted(rows):
            if best is not None and q < best:
                exp.append((c, s, p, q, best, t))
            best = q if best is None else max(best, q)
    expect(feed.out_of_order_messages(spark, d), exp)


def test_feed_latency_by_product(spark, case):
    d, frames, _ = case
    lat = defaultdict(list)
    for c, s, t, f, k, v in distinct(accepted(frames)):
        et = iso_time(v.get("time"))
        if k == "ticker" and product(v) is not None and et is not None:
            lat[product(v)].append((micros(t) - micros(et)) / 1000.0)
    exp = []
    for p, vs in lat.items():
        vs.sort()
        n = len(vs)
        pct = lambda q: next(x for i, x in enumerate(vs, 1) if i * 100 >= q * n)
        exp.append((p, n, vs[0], sum(vs) / n, pct(50), pct(99), vs[-1]))
    expect(latency.feed_latency_by_product(spark, d), exp)
    approx = {r.product_id: r for r in latency.approx_latency_quantiles(spark, d).collect()}
    for p, vs in lat.items():
        n = len(vs)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = getattr(approx[p], col)
            ranks = [i / n for i, x in enumerate(vs, 1) if x == v]
            assert ranks and any(abs(r - q) <= 0.01 + 1 / n for r in ranks), (p, col)


def test_connection_uptime_report(spark, case):
    d, frames, conns = case
    caps = defaultdict(dict)
    for c, s, t, f in frames:
        caps[c][s] = (t, classify(f)[1] is not None)
    exp = []
    for c, r in conns.items():
        m = caps.get(c, {})
        dur = None if r.closed_at is None else (micros(r.closed_at) - micros(r.opened_at)) / 1e6
        ts = [x[0] for x in m.values()]
        exp.append((c, r.vendor, r.opened_at, r.closed_at, r.close_code, dur, len(m), sum(x[1] for x in m.values()),
                    min(ts, default=None), max(ts, default=None)))
    expect(feed.connection_uptime_report(spark, d), exp)


def test_vendor_error_report(spark, case):
    d, frames, _ = case
    g = defaultdict(list)
    for c, s, t, f, k, v in distinct(accepted(frames)):
        if k == "error":
            m, r = v.get("message"), v.get("reason")
            g[(m if isinstance(m, str) else None, r if isinstance(r, str) else None)].append((c, t))
    exp = [(m, r, len(x), len({a for a, _ in x}), min(b for _, b in x), max(b for _, b in x)) for (m, r), x in g.items()]
    expect(feed.vendor_error_report(spark, d), exp)


def test_approx_unique_messages_hourly(spark, case):
    d, frames, _ = case
    g = defaultdict(set)
    for c, s, t, f, k, v in market(frames):
        g[hour(t)].add((product(v), v["sequence"]))
    out = {r.hour: r.est_messages for r in latency.approx_unique_messages_hourly(spark, d).collect()}
    assert set(out) == set(g)
    for h, msgs in g.items():
        assert abs(out[h] - len(msgs)) <= 0.05 * len(msgs)


def test_approx_heavy_products(spark, case):
    d, frames, _ = case
    n = Counter(product(v) for *_, v in accepted(frames) if product(v) is not None)
    total = sum(n.values())
    out = {r.product_id: r.est_frames for r in latency.approx_heavy_products(spark, d).collect()}
    for p, c in n.items():
        if c > 0.05 * total:
            assert p in out
        if c <= 0.04 * total:
            assert p not in out
    for p, est in out.items():
        assert abs(est - n[p]) <= 0.005 * total


def test_heartbeat_gaps(spark, case):
    d, frames, _ = case
    seen = defaultdict(dict)
    for c, s, t, f, k, v in market(frames, types=("heartbeat",)):
        key = (c, product(v))
        q = v["sequence"]
        seen[key][q] = min(t, seen[key].get(q, t))
    exp = []
    for (c, p), m in seen.items():
        qs = sorted(m)
        exp += [(c, p, a, b, b - a - 1, m[a], m[b]) for a, b in zip(qs, qs[1:]) if b - a > 1]
    expect(feed.heartbeat_gaps(spark, d), exp)


def test_feed_quality_daily(spark, case):
    d, frames, _ = case
    caps = {}
    for c, s, t, f in frames:
        k, reason = classify(f)
        late = False
        if reason is None:
            et = iso_time(parsed(f).get("time"))
            late = et is not None and micros(t) - micros(et) > 60_000_000
        caps[(c, s)] = (t, reason is not None, late)
    g = defaultdict(lambda: [0, 0, 0, 0])
    for (c, s), (t, bad, late) in caps.items():
        row = g[(c, t.date())]
        row[0] += 1
        row[1] += bad
        row[2] += late
    by_conn = defaultdict(list)
    for (c, s), (t, _, _) in caps.items():
        by_conn[c].append((s, t))
    for c, rows in by_conn.items():
        rows.sort()
        for (a, _), (b, tb) in zip(rows, rows[1:]):
            if b - a > 1:
                g[(c, tb.date())][3] += b - a - 1
    expect(feed.feed_quality_daily(spark, d), [(c, day, *v) for (c, day), v in g.items()])

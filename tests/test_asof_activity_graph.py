import datetime as dt
import random

from pyspark.sql import functions as F

from cardflow.operators import activity, graph
from cardflow.operators.asof import asof_join
from cardflow.operators.rates import rate_asof
from cardflow.schema import COLUMNS


def test_asof_join_matches_brute_force(spark):
    rnd = random.Random(5)
    base = dt.datetime(2026, 3, 1)
    rights = [(i, base + dt.timedelta(minutes=rnd.randint(0, 3000))) for i in range(60)]
    rights += [(100, rights[3][1]), (101, rights[3][1])]   # ties on time
    lefts = [(j, base + dt.timedelta(minutes=rnd.randint(-100, 3200))) for j in range(400)]
    lefts += [(999, rights[3][1])]
    ldf = spark.createDataFrame(lefts, "lid int, ts timestamp")
    rdf = spark.createDataFrame(rights, "rid int, rts timestamp")
    got = asof_join(
        ldf, rdf,
        left_key=F.struct(F.col("ts").alias("t"), F.lit(1 << 40).alias("i")),
        right_key=F.struct(F.col("rts").alias("t"), F.col("rid").cast("long").alias("i")),
        left_pos=F.unix_micros("ts"), right_pos=F.unix_micros("rts"),
        payload=["rid"], bucket_width=3600 * 10**6,
    ).collect()
    want = {}
    for lid, ts in lefts:
        cands = [(rts, rid) for rid, rts in rights if rts <= ts]
        want[lid] = max(cands)[1] if cands else None
    assert len(got) == len(lefts)
    assert {r.lid: r.rid for r in got} == want


def test_rate_asof_uses_only_valid_rates(spark):
    # Made-up fetches: a failed one after a valid one must not replace it.
    pages = spark.createDataFrame([
        (1, dt.datetime(2026, 3, 1, 1), 200, '<span class="text-success">25,000.00</span>'),
        (2, dt.datetime(2026, 3, 1, 2), 503, None),
        (3, dt.datetime(2026, 3, 1, 5), 200, '<span class="text-success-x">9</span>'),
    ], "fetch_id long, fetched_at timestamp, http_status int, html string")
    left = spark.createDataFrame([(dt.datetime(2026, 3, 1, 0),), (dt.datetime(2026, 3, 1, 6),)], "ts timestamp")
    got = sorted(rate_asof(left, "ts", pages).collect())
    assert [r.fetch_id for r in got] == [None, 1]


def _txn(user, card, day, time, status_ok=True):
    row = dict(zip(COLUMNS, [user, card, "2026", "3", str(day), time, "$5.00", "Chip Transaction",
                             "1", "Reno", "NV", "1", "5411", "", "No"]))
    if not status_ok:
        row["is_fraud"] = "Yes"
    row["status"] = "accepted" if status_ok else "fraud"
    return tuple(row[c] for c in COLUMNS + ["status"])


def test_velocity_and_sessions_match_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for _ in range(300):
        rows.append(_txn(rnd.choice(["1", "2", "1207"]), rnd.choice(["0", "1"]), rnd.randint(1, 2),
                         f"{rnd.randint(9, 11):02d}:{rnd.randint(0, 59):02d}", rnd.random() > 0.2))
    rows += [rows[0]] * 3
    schema = ",".join(f"{c} string" for c in COLUMNS + ["status"])
    df = spark.createDataFrame(rows, schema)

    def minute(r):
        h, m = r[5].split(":")
        return int(r[4]) * 1440 + int(h) * 60 + int(m)

    acc = [r for r in rows if r[-1] == "accepted"]
    want_alerts = {}
    for r in acc:
        t = minute(r)
        n = sum(1 for s in acc if s[:2] == r[:2] and t - 10 <= minute(s) <= t)
        if n >= 5:
            want_alerts[(r[0], r[1], t)] = n
    got = activity.velocity_alerts(df.where(F.col("status") == "accepted"))
    day0 = dt.datetime(2026, 3, 1) - dt.timedelta(days=1)
    got_alerts = {
        (r.user_id, r.card, int((r.at - day0).total_seconds() // 60)): r.txn_count for r in got.collect()
    }
    assert got_alerts == want_alerts

    want_sessions = set()
    for key in {r[:2] for r in rows}:
        ts = sorted(minute(r) for r in rows if r[:2] == key)
        start, prev, n = ts[0], ts[0], 0
        for t in ts:
            if t - prev > 30:
                want_sessions.add((key, start, prev, n))
                start, n = t, 0
            prev, n = t, n + 1
        want_sessions.add((key, start, prev, n))
    got_sessions = {
        ((r.user_id, r.card), int((r.session_start - day0).total_seconds() // 60),
         int((r.session_end - day0).total_seconds() // 60), r.txn_count)
        for r in activity.sessions(df).collect()
    }
    assert got_sessions == want_sessions


def test_connected_components_match_union_find(spark):
    rnd = random.Random(2)
    edges = [(f"c:{rnd.randint(0, 30)}", f"m:{rnd.randint(0, 20)}") for _ in range(40)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = graph.with_component_size(graph.connected_components(df)).collect()
    assert {r.node: (r.component, r.size) for r in got} == want


def test_long_chain_is_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 3000)]
    random.Random(3).shuffle(chain)
    got = graph.connected_components(spark.createDataFrame(chain, "src long, dst long"))
    assert {(r.node, r.component) for r in got.collect()} == {(i, 1) for i in range(1, 3001)}


def test_large_star_loops_and_nulls(spark):
    edges = [(7, n) for n in range(8, 5000)] + [(1, 1), (2, None), (None, None)]
    got = graph.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {(r.node, r.component) for r in got.collect()} == {(1, 1), (7, 7)} | {(n, 7) for n in range(8, 5000)}

"""Signs of stolen cards, and the audit of stored batches, against brute force over small invented rows."""

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators import activity, batches, model, rules
from cardflow.schema import COLUMNS, FIELD_NAMES

START = dt.datetime(2026, 2, 27, 22)


def transaction(at, **fields):
    """An accepted transaction at a time, but for the given fields."""
    row = dict.fromkeys(COLUMNS, "x") | {
        "year": str(at.year), "month": str(at.month), "day": str(at.day), "time": f"{at.hour}:{at.minute:02d}",
        "amount": "$10.01", "use_chip": "Chip Transaction", "errors": "", "is_fraud": "No"}
    return row | fields


def frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))


def test_cards_used_in_two_states(spark):
    rnd = random.Random(5)
    uses = [(rnd.choice(["1", "2"]), rnd.choice([None, "0"]), rnd.randrange(1500), rnd.choice(["OH", "CA", "ca", "", None]))
            for _ in range(120)]
    rows = [transaction(START + dt.timedelta(minutes=m), user_id=u, card=c, merchant_state=s) for u, c, m, s in uses]
    rows += rows[:5] + [transaction(START, user_id="1", card="0", merchant_state="NY", errors="Bad PIN")]
    want = set()
    for u, c, m, s in uses:
        states = sorted({s2 for u2, c2, m2, s2 in uses if (u, c) == (u2, c2) and m - 60 <= m2 <= m and s2})
        if s and len(states) > 1:
            want.add((u, c, START + dt.timedelta(minutes=m), len(states), ",".join(states)))
    got = [tuple(r) for r in activity.used_in_two_states(rules.accepted(frame(spark, rows))).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 10


def test_common_purchase_points(spark):
    rnd = random.Random(6)
    uses = [(str(rnd.randrange(6)), rnd.choice([None, "0"]), rnd.randrange(90), rnd.choice(["a", "b", "c", None]),
             rnd.choice(["No"] * 12 + ["Yes", None])) for _ in range(150)]
    rows = [transaction(START + dt.timedelta(days=d), user_id=u, card=c, merchant_name=m, is_fraud=f) for u, c, d, m, f in uses]
    rows += rows[:9] + [transaction(START, month="13", merchant_name="a", is_fraud="Yes", user_id="0", card="0")]
    first = {}
    for u, c, d, _, f in uses:
        if f == "Yes":
            first[u, c] = min(d, first.get((u, c), d))
    visits, exposed = {}, {}
    for u, c, d, m, f in uses:
        if f == "No":
            visits.setdefault(m, set()).add((u, c))
            if 1 <= first.get((u, c), -1) - d <= 30:
                exposed.setdefault(m, set()).add((u, c))
    want = {m: (len(visits[m]), len(e), len(e) / len(visits[m])) for m, e in exposed.items()}
    found = activity.common_purchase_points(rules.classify(frame(spark, rows))).collect()
    assert {r.merchant_name: tuple(r)[1:] for r in found} == want and want and len(found) == len(want)


def test_audit_accounts_for_every_record(spark):
    fields = [{}, {"is_fraud": "Yes"}, {"errors": "Bad PIN"}, {"amount": "n/a"}, {"amount": "$0.00"}, {"amount": "$2.50"}]
    values = [json.dumps(dict(zip(FIELD_NAMES, (transaction(START, **f)[c] for c in COLUMNS), strict=True))) for f in fields] + ["junk"]
    records = spark.createDataFrame([("t", 0, i, v.encode()) for i, v in enumerate(values)],
                                    "topic string, partition int, offset long, value binary")
    ranges = [(0, 0, 3), (1, 3, 7), (1, 5, 7), (2, 7, 7)]  # the second range of batch 1 lies in its first
    commits = spark.createDataFrame(
        [("r", b, 0, s, e, START + dt.timedelta(hours=b), START) for b, s, e in ranges] + [("r", 3, 0, 0, 7, START, None)],
        "run_id string, batch_id long, partition int, start_offset long, end_offset long, trigger_at timestamp, committed_at timestamp")
    pages = spark.createDataFrame([(1, START + dt.timedelta(minutes=30), "u", 200, '<span class="text-success">20,000.5</span>')],
                                  "fetch_id long, fetched_at timestamp, url string, http_status int, html string")
    rate = Decimal("20000.500000")
    assert sorted(tuple(r) for r in batches.audit(records, commits, pages).collect()) == [
        ("r", 0, 3, 0, 1, 0, 1, 0, 0, 1, None, None),
        ("r", 1, 4, 1, 0, 0, 0, 1, 1, 1, rate, Decimal("50001.25")),
        ("r", 2, 0, 0, 0, 0, 0, 0, 0, 0, rate, Decimal("0.00"))]


def test_large_histories_are_dealt_out_to_more_training_tasks(spark, monkeypatch):
    class Fitted:
        def fit(self, rows):
            return rows.rdd.getNumPartitions()

    monkeypatch.setattr(model, "TASK_ROWS", 10)
    monkeypatch.setattr(model, "fraud_pipeline", Fitted)
    columns = {c: F.lit("1") for c in ("year", "month", "day", "time", "amount", "use_chip", "mcc", "merchant_state", "merchant_city", "errors")}
    rows = spark.range(200).withColumns(columns).withColumns({"is_fraud": F.lit("No")})
    assert model.train(model.labelled(rows.withColumn("year", F.lit("2024")))) == 20

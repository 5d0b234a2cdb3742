from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions.dates import calendar_date
from cardflow.functions.money import convert_exact, convert_float32, parse_amount, parse_amount_float32
from cardflow.operators import rules
from cardflow.schema import COLUMNS

RATE = Decimal("24500")

AMOUNTS = [
    ("$134.09", Decimal("134.09")), ("$1234.57", Decimal("1234.57")), ("5", Decimal("5.00")),
    ("$$5", Decimal("5.00")), ("$0.00", Decimal("0.00")), ("$-77.00", Decimal("-77.00")),
    ("$1,234.50", None), ("n/a", None), ("", None), (None, None), ("$0.004", Decimal("0.00")),
    ("NaN", None), (" $12.5 ", Decimal("12.50")), ("1e5", None), ("Infinity", None),
]


def test_parse_amount_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "amount string")
    got = [r[0] for r in df.select(parse_amount(F.col("amount"))).collect()]
    assert got == [want for _, want in AMOUNTS]


def test_exact_and_float32_conversion(spark):
    df = spark.createDataFrame([("$134.09",), ("$1234.57",), ("$9999.99",), ("$0.004",), ("NaN",)], "amount string")
    out = df.select(
        convert_exact(parse_amount(F.col("amount")), RATE).alias("exact"),
        convert_float32(parse_amount_float32(F.col("amount")), float(RATE)).alias("f32"),
    ).collect()
    assert [r.exact for r in out[:3]] == [Decimal("3285205.00"), Decimal("30246965.00"), Decimal("244999755.00")]
    assert [r.f32 for r in out[:3]] == [3285205.0, 30246964.0, 244999760.0]
    assert out[3].exact == Decimal("0.00") and abs(out[3].f32 - 98.00000762939453) < 1e-3
    assert out[4].exact is None and out[4].f32 != out[4].f32


@pytest.mark.parametrize("parts,expected", [
    (("2023", "12", "31"), "2023-12-31"), (("2024", "03", "01"), "2024-03-01"),
    (("2024", "2", "30"), None), (("2024", "13", "1"), None), (("", "1", "1"), None),
    ((" 2024 ", " 2", "29"), "2024-02-29"), (("2023", "2", "29"), None), (("x", "1", "1"), None),
    ((None, "1", "1"), None),
])
def test_calendar_date(spark, parts, expected):
    df = spark.createDataFrame([parts], "year string, month string, day string")
    got = df.select(calendar_date(F.col("year"), F.col("month"), F.col("day")).cast("string")).first()[0]
    assert got == expected


def _row(**changes):
    base = dict(zip(COLUMNS, ["7", "1", "2023", "12", "31", "23:59", "$134.09", "Swipe Transaction",
                              "1234567890123456789", "Dayton", "OH", "04501", "5411", "", "No"]))
    base.update(changes)
    return tuple(base[c] for c in COLUMNS)


STATUS_CASES = [
    ({}, "accepted"), ({"is_fraud": "Yes"}, "fraud"), ({"is_fraud": "no"}, "fraud"),
    ({"is_fraud": None}, "malformed"), ({"use_chip": "Online Transaction"}, "online"),
    ({"use_chip": ""}, "accepted"), ({"use_chip": None}, "malformed"), ({"errors": "Bad PIN"}, "error"),
    ({"errors": " "}, "error"), ({"errors": None}, "malformed"), ({"merchant_city": "O'Fallon"}, "accepted"),
    ({"merchant_city": None}, "accepted"), ({"month": "13"}, "accepted"), ({"amount": "$0.00"}, "non_positive"),
    ({"amount": "$-77.00"}, "non_positive"), ({"amount": "$1,234.50"}, "bad_amount"), ({"amount": "NaN"}, "bad_amount"),
    ({"is_fraud": "No "}, "fraud"),
]


def test_status_labels_and_clean_rows_agree(spark):
    rows = [_row(**c) for c, _ in STATUS_CASES] * 2  # identical rows stay separate
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in COLUMNS))
    labels = [r.status for r in rules.classify(df).collect()]
    assert labels == [s for _, s in STATUS_CASES] * 2
    clean = rules.clean_transactions(df, RATE).collect()
    assert len(clean) == 2 * sum(1 for _, s in STATUS_CASES if s == "accepted")
    assert {r.amount_vnd for r in clean} == {Decimal("3285205.00")}


def test_clean_transactions_is_one_stage_without_python(spark, data_root):
    from cardflow.plans.transactions import clean_transactions
    plan = clean_transactions(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan

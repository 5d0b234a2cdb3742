import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardflow.operators import activity
from cardflow.operators.batches import lost_batches, recovered
from cardflow.plans import store
from cardflow.schema import FIELD_NAMES


def test_refunds_against_a_plain_ledger(spark):
    draw = random.Random(8)
    rows = [(draw.choice("ab"), draw.choice(["1", None]), draw.choice(["m", None]), "2025", draw.choice(["1", "12"]), str(draw.randrange(1, 4)),
             f"{draw.randrange(3)}:00", Decimal(draw.randrange(-9, 9)) / 4) for _ in range(150)]
    columns = "user_id string, card string, merchant_name string, year string, month string, day string, time string, amount_usd decimal(12,2)"
    want = set()
    for row in rows:
        at = dt.datetime(2025, int(row[4]), int(row[5]), int(row[6][0]))
        so_far = [r[7].quantize(Decimal("0.01")) for r in rows if r[:3] == row[:3]
                  and dt.datetime(2025, int(r[4]), int(r[5]), int(r[6][0])) <= at]
        paid, back = sum(a for a in so_far if a > 0), -sum(a for a in so_far if a < 0)
        if row[7] < 0 and back > paid:
            want.add((*row[:3], at, paid, back))
    settled = spark.createDataFrame([(*r[:7], r[7].quantize(Decimal("0.01"))) for r in rows], columns)
    got = activity.refunds_above_purchases(settled).withColumn("at", F.date_format("at", "yyyy-MM-dd HH:mm")).collect()
    assert {tuple(r) for r in got} == {(*w[:3], w[3].strftime("%Y-%m-%d %H:%M"), *w[4:]) for w in want}
    assert len(got) == len(want) > 5


def test_batches_without_a_rate_get_the_next_one(spark):
    start = dt.datetime(2026, 3, 1)
    hour = [start + dt.timedelta(hours=h) for h in range(30)]
    # Hour 2 and the fetches of hours 5 and 6 gave no rate; batch 5 comes after the last good fetch.
    pages = spark.createDataFrame(
        [(i, at, "u", status, f"<span class='text-success'>{rate}</span>") for i, at, status, rate in [
            (1, hour[1], 200, "10"), (2, hour[2], 500, ""), (4, hour[4], 200, "n/a"), (6, hour[4], 200, "30"), (7, hour[6], 200, "40"),
            (8, hour[6], 200, "50"), (9, hour[9], 503, "")]],
        "fetch_id long, fetched_at timestamp, url string, http_status int, html string")
    ranges = spark.createDataFrame(
        [("r", b, 0, s, e, hour[t]) for b, s, e, t in [(0, 0, 2, 0), (1, 2, 4, 1), (2, 3, 6, 3), (3, 5, 8, 2), (4, 8, 9, 5), (5, 9, 11, 10)]],
        "run_id string, batch_id long, partition int, start_offset long, end_offset long, trigger_at timestamp")
    lost = lost_batches(ranges, pages)
    assert {r.batch_id: r.rate and int(r.rate) for r in lost.collect()} == {0: 10, 2: 30, 3: 30, 5: None}
    value = "{" + ", ".join(f"'{n}': '{v}'" for n, v in zip(FIELD_NAMES, ["1"] * 6 + ["$2.00", "Swipe", "m", "c", "s", "z", "1", "", "No"])) + "}"
    records = spark.range(12).select(F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(value).cast("binary").alias("value"))
    got = {r.offset: (r.batch_id, int(r.amount_vnd)) for r in recovered(records, ranges, lost).collect()}
    # Offset 3 was stored by batch 1; offset 5 was read by two lost batches.
    assert got == {0: (0, 20), 1: (0, 20), 4: (2, 60), 5: (2, 60), 6: (3, 60), 7: (3, 60)}


def test_recovering_again_adds_nothing(spark, data_root, tmp_path):
    first, second = (store.recover_lost_batches(spark, f"{data_root}/sf0.01", store=f"{tmp_path}/store") for _ in range(2))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    assert store.read_store_folder(spark, f"{tmp_path}/store").count() == first.count()


def test_running_sums_go_over_counted_minutes_not_the_transactions(spark, tmp_path):
    rows = [("1", "0", "m", "2024", "1", "2", "10:00", 5), ("1", "0", "m", "2024", "1", "2", "10:01", -7)]
    columns = "user_id string, card string, merchant_name string, year string, month string, day string, time string, amount_usd int"
    spark.createDataFrame(rows, columns).withColumn("amount_usd", F.col("amount_usd").cast("decimal(18,2)")).write.parquet(f"{tmp_path}/settled")
    found = activity.refunds_above_purchases(spark.read.parquet(f"{tmp_path}/settled"))
    assert [(int(r.paid_usd), int(r.refunded_usd)) for r in found.collect()] == [(5, 7)]
    assert found.inputFiles() and not any(str(tmp_path / "settled") in f for f in found.inputFiles())

import datetime as dt
import random

from pyspark.sql import functions as F

from cardflow.functions.messages import parse_messages
from cardflow.operators import activity, sketches
from cardflow.operators.batches import records_in_ranges
from cardflow.plans import streams
from cardflow.plans import store as store_jobs


def test_records_meet_every_range_that_holds_them(spark):
    rnd = random.Random(2)
    ranges = [(p, start, start + rnd.choice([0, 1, 3, 200]), b, "r", dt.datetime(2026, 3, 1))
              for b, (p, start) in enumerate((rnd.randrange(2), rnd.randrange(400)) for _ in range(60))]
    ranges += [(0, 5, 5, 98, "r", None), (0, 5, 9, 99, "r", None)]  # an empty range with the start of another
    records = [(p, o) for p in (0, 1) for o in range(650)]
    found = records_in_ranges(
        spark.createDataFrame(records, "partition int, offset long"),
        spark.createDataFrame(ranges, "partition int, start_offset long, end_offset long, batch_id long, run_id string, trigger_at timestamp"))
    expected = sorted((p, o, r[3]) for p, o in records for r in ranges if r[0] == p and r[1] <= o < r[2])
    assert sorted((r.partition, r.offset, r.batch_id) for r in found.collect()) == expected


def slow_sessions(rows):
    found, cards = [], {}
    for user, card, minute in rows:
        cards.setdefault((user, card), []).append(minute)
    for (user, card), minutes in cards.items():
        minutes.sort()
        start, n = minutes[0], 0
        for at, after in zip(minutes, [*minutes[1:], None]):
            n += 1
            if after is None or after - at > 30:
                found.append((user, card, start, at, n))
                start, n = after, 0
    return sorted(found, key=str)


def test_null_cards_have_sessions_and_alerts(spark):
    rnd = random.Random(1)
    rows = [("7", rnd.choice([None, "0", "1"]), rnd.randrange(0, 1400)) for _ in range(150)] + [(None, None, 3)] * 5
    day = [(u, c, "2026", "3", "2", f"{m // 60}:{m % 60:02d}", "accepted") for u, c, m in rows]
    txns = spark.createDataFrame(day, "user_id string, card string, year string, month string, day string, time string, status string")

    def minute(t):
        return t.hour * 60 + t.minute

    got = sorted(((r.user_id, r.card, minute(r.session_start), minute(r.session_end), r.txn_count)
                  for r in activity.sessions(txns).collect()), key=str)
    assert got == slow_sessions(rows)
    alerts = {(r.user_id, r.card, minute(r["at"]), r.txn_count) for r in activity.velocity_alerts(txns).collect()}
    counts = {(u, c, m): sum(1 for x in rows if x[:2] == (u, c) and m - 10 <= x[2] <= m) for u, c, m in rows}
    assert alerts == {(*k, n) for k, n in counts.items() if n >= 5}


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(4000).select((F.col("id") % 900).cast("string").alias("a"), F.lit(None).cast("string").alias("b"), F.lit("x").alias("status"))
    first, second = (sorted(r.a for r in sketches.stratified_sample(rows.repartition(n), "status", {}, 0.2, 3).collect()) for n in (1, 7))
    assert first == second and 700 < len(first) < 900


def test_resuming_with_nothing_unread_stores_nothing(spark, data_root, tmp_path):
    for name in ("txn_messages", "rate_pages"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    ends = spark.read.parquet(f"{tmp_path}/txn_messages.parquet").groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    now = F.lit(dt.datetime(2026, 3, 15))
    ends.select(F.lit("r").alias("run_id"), F.lit(0).cast("long").alias("batch_id"), "partition", F.lit(0).cast("long").alias("start_offset"),
                "end_offset", now.alias("trigger_at"), now.alias("committed_at")).write.parquet(f"{tmp_path}/offset_commits.parquet")
    assert streams.resume_stream_after_stop(spark, str(tmp_path)).count() == 0


def test_stored_batch_equals_its_replay(spark, data_root):
    tables = f"{data_root}/sf0.001"
    replayed = store_jobs.replay_committed_batches(spark, tables)
    first = replayed.agg(F.min("batch_id")).first()[0]
    batch = replayed.where(F.col("batch_id") == first).drop("batch_id", "partition", "offset")
    stored = store_jobs.append_store_batch(spark, tables)
    assert stored.count() == batch.count() > 0
    assert stored.exceptAll(batch).count() == 0

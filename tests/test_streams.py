"""Streaming jobs drained over a small topic table equal their batch forms."""

from pyspark.sql import functions as F

from cardflow.plans import streams
from cardflow.functions.messages import parse_messages
from cardflow.operators import model, reports, rules
from cardflow.schema import COLUMNS, TOPIC_SCHEMA
from cardflow.streaming import jobs
from tests.compare import rows_of


def test_counts_over_several_batches_rewrite_only_their_days(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{data_root}/sf0.001/txn_messages.parquet")
    for part, rows in enumerate((records.where("offset % 2 = 0"), records.where("offset % 2 = 1"), records.limit(1))):
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/topic")
        stream = jobs.status_counts(spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{tmp_path}/topic"))
        query = jobs.start_running_counts(stream, ["date", "status"], f"{tmp_path}/counts", f"{tmp_path}/checkpoint", trigger="available_now")
        query.awaitTermination()
        files = set(spark.read.parquet(f"{tmp_path}/counts").inputFiles())
        if part == 1:
            before = files
    assert 0 < len(files - before) < len(files)
    everything = spark.read.parquet(f"{tmp_path}/topic")
    batch = reports.status_counts_by_date(rules.classify(parse_messages(everything, [])))
    assert rows_of(spark.read.parquet(f"{tmp_path}/counts").select("date", "status", "txn_count")) == rows_of(
        batch.select("date", "status", "txn_count"))


def test_hourly_volume_keeps_every_record(spark, data_root):
    tables = f"{data_root}/sf0.001"
    volume = streams.stream_hourly_volume(spark, tables)
    assert volume.agg(F.sum("records")).first()[0] == spark.read.parquet(f"{tables}/txn_messages.parquet").count()
    assert volume.select("window_start").distinct().count() == volume.count()


def test_fraud_scores_miss_no_record_after_a_restart(spark, data_root, tmp_path):
    history = spark.read.parquet(f"{data_root}/sf0.001/card_txns.parquet")
    model.fraud_pipeline(max_iter=2, max_depth=3).fit(model.with_features(model.labelled(history))).write().save(f"{tmp_path}/model")
    records = spark.read.parquet(f"{data_root}/odd/txn_messages.parquet")
    for half in (0, 1):
        records.where(F.col("offset") % 2 == half).write.mode("append").parquet(f"{tmp_path}/topic")
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(f"{tmp_path}/topic")
        jobs.start_fraud_scores(stream, f"{tmp_path}/model", f"{tmp_path}/scores", f"{tmp_path}/checkpoint", "available_now").awaitTermination()
    scores = spark.read.parquet(f"{tmp_path}/scores")
    assert scores.count() == records.count()
    unread = parse_messages(records, ["partition", "offset"]).where(F.coalesce(*COLUMNS).isNull()).select("partition", "offset")
    assert rows_of(scores.where("score IS NULL").select("partition", "offset")) == rows_of(unread)
    assert scores.where("score < 0 OR score > 1").count() == 0

"""Streaming jobs run over the topic table until it is drained.

Each job reads ``txn_messages`` with Spark's file stream source (same columns
as the Kafka source), runs the streaming query with an available-now trigger
in a new folder under the shared work folder, and returns what it wrote.
In production the same ``start_*`` functions take the Kafka stream and a
processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators import model
from cardflow.operators.checkpoint import committed, resume_offsets, runs
from cardflow.plans.store import report_store
from cardflow.plans.transactions import REPORT_RATE, transactions
from cardflow.schema import COMMIT_SCHEMA, PROCESSED_COLUMNS, TOPIC_SCHEMA
from cardflow.sources.store import is_directory, path_exists
from cardflow.sources.tables import read_table, table_path
from cardflow.sources.workspace import new_work_dir, written
from cardflow.streaming import jobs

DRAIN = "available_now"


def topic_stream(spark: SparkSession, tables_dir: str, name: str = "txn_messages") -> DataFrame:
    """The topic table as a file stream: a folder of Parquet parts, or one
    Parquet file picked out of the tables folder by name."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_console_fixed_rate(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    """Show processed records of each micro-batch, priced at one fixed rate."""
    work = new_work_dir(spark, "console")
    _run(jobs.start_console(topic_stream(spark, tables_dir), rate, f"{work}/checkpoint",
                            trigger=DRAIN, also_to=f"{work}/shown"))
    return spark.read.parquet(f"{work}/shown").select(*PROCESSED_COLUMNS)


def _pages_loader(spark: SparkSession, tables_dir: str):
    return lambda: read_table(spark, tables_dir, "rate_pages")


def stream_store_batch_rates(spark: SparkSession, tables_dir: str, run_id: str = "stream",
                             on_missing_rate: str = "fail") -> DataFrame:
    """Store the topic in micro-batches, pricing each record with the rate in
    effect when it was sent, read fresh for every batch."""
    work = new_work_dir(spark, "store-stream")
    _run(jobs.start_store(topic_stream(spark, tables_dir), _pages_loader(spark, tables_dir),
                          f"{work}/store", f"{work}/checkpoint", run_id, trigger=DRAIN,
                          on_missing_rate=on_missing_rate))
    return jobs.read_ledger(spark, f"{work}/store", run_id)


def resume_run(spark: SparkSession, tables_dir: str, store: str, run_id: str | None = None,
               on_missing_rate: str = "fail") -> tuple[str, int]:
    """Restart a stopped run of the storing stream (the latest by default), so that ``store`` gains what it hasn't read.

    Where to go on follows from the run's checkpoint and from the batches that earlier restarts committed in
    ``store``. New batches are numbered after the last committed one: files in the store stay as they are, and
    only a batch that never got to its commit is written anew. Returns the run and its first new batch.
    """
    columns = [f.name for f in COMMIT_SCHEMA.fields]
    commits = runs(read_table(spark, tables_dir, "offset_commits").select(*columns), run_id)
    run_id = run_id or commits.agg(F.max("run_id")).first()[0] or "first"
    commits = written(commits.unionByName(jobs.read_commits(spark, store).where(F.col("run_id") == run_id)), "resume-commits")
    last = committed(commits).agg(F.max("batch_id")).first()[0]
    first_batch = 0 if last is None else last + 1

    offsets = resume_offsets(commits, read_table(spark, tables_dir, "txn_messages").select("partition", "offset"), run_id)
    starts = written(offsets.select(F.col("partition").alias("_p"), "resume_offset"), "resume-offsets")
    stream = topic_stream(spark, tables_dir)
    unread = stream.join(starts, (stream["partition"] == starts["_p"]) & (stream["offset"] >= starts["resume_offset"]))
    _run(jobs.start_store(unread.drop("_p", "resume_offset"), _pages_loader(spark, tables_dir), store,
                          f"{new_work_dir(spark, 'resume')}/checkpoint", run_id, trigger=DRAIN,
                          on_missing_rate=on_missing_rate, first_batch=first_batch))
    return run_id, first_batch


def resume_stream_after_stop(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                             on_missing_rate: str = "fail", store: str | None = None) -> DataFrame:
    """The rows that a restart of the storing stream adds to ``store`` (a new one by default)."""
    store = store or f"{new_work_dir(spark, 'resume')}/store"
    return jobs.read_ledger(spark, store, *resume_run(spark, tables_dir, store, run_id, on_missing_rate))


def nightly_report(spark: SparkSession, tables_dir: str, store: str, target: str, run_id: str | None = None,
                   on_missing_rate: str = "fail") -> DataFrame:
    """Bring ``store`` up to date from the topic, then report count and value by day, month and year of all its files.

    The report is published at ``target`` as a new version. A second run without new records leaves both as they are.
    """
    resume_run(spark, tables_dir, store, run_id, on_missing_rate)
    return report_store(spark, store, target)


def stream_fraud_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every topic record for fraud as it arrives, with a model trained on the labelled history.

    The model is saved and loaded again for scoring. How well it ranks the records that turn out to be labelled, as
    the area under the ROC curve, is written beside the scores.
    """
    work = new_work_dir(spark, "fraud-scores")
    # Frauds are few: shallow trees rank new records better than those that fit each known case.
    model.train(model.labelled(transactions(spark, tables_dir)), max_depth=2).write().save(f"{work}/model")
    _run(jobs.start_fraud_scores(topic_stream(spark, tables_dir), f"{work}/model", f"{work}/scores", f"{work}/checkpoint", trigger=DRAIN))
    schema = "partition int, offset long, score double, is_fraud string"
    scores = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{work}/scores")
    labelled = scores.where("is_fraud IN ('Yes', 'No') AND score IS NOT NULL").withColumn("label", (F.col("is_fraud") == "Yes").cast("double"))
    if labelled.select("label").distinct().count() == 2:
        found = spark.range(1).select(F.lit(model.area_under_roc(labelled)).alias("area_under_roc"))
        found.write.json(f"{work}/quality")
    return scores.drop("is_fraud")


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running counts per transaction date and status, updated each batch."""
    work = new_work_dir(spark, "status-stream")
    _run(jobs.start_running_counts(jobs.status_counts(topic_stream(spark, tables_dir)), ["date", "status"],
                                   f"{work}/result", f"{work}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{work}/result").select("date", "status", "txn_count")


def stream_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and accepted dollars per hour of send time; nothing dropped as late."""
    work = new_work_dir(spark, "hourly-stream")
    _run(jobs.start_running_counts(jobs.hourly_volume(topic_stream(spark, tables_dir)), ["window_start"],
                                   f"{work}/result", f"{work}/checkpoint", trigger=DRAIN))
    return spark.read.parquet(f"{work}/result").select("window_start", "records", "accepted", "accepted_usd")


def stream_watermarked_windows(spark: SparkSession, tables_dir: str, delay: str = "2 hours") -> DataFrame:
    """Hourly windows on transaction time, emitted once closed by the watermark."""
    work = new_work_dir(spark, "window-stream")
    _run(jobs.start_append(jobs.watermarked_windows(topic_stream(spark, tables_dir), delay),
                           f"{work}/result", f"{work}/checkpoint", trigger=DRAIN))
    if not path_exists(spark, f"{work}/result"):
        return jobs.watermarked_windows(read_table(spark, tables_dir, "txn_messages").limit(0), delay)
    schema = jobs.watermarked_windows(read_table(spark, tables_dir, "txn_messages"), delay).schema
    return spark.read.schema(schema).parquet(f"{work}/result")

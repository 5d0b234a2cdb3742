"""Jobs that write, publish and report on the processed store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import calendar_date
from cardflow.operators import batches, stats
from cardflow.operators import store as ops
from cardflow.plans.transactions import REPORT_RATE, clean_transactions
from cardflow.schema import PROCESSED_COLUMNS, PROCESSED_TEXT_COLUMNS, VND_TYPE
from cardflow.sources import store as sink
from cardflow.sources import storefiles, versions
from cardflow.sources.tables import read_table
from cardflow.sources.workspace import checkpoint_root, new_work_dir, written


def store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_lines").select("file_path", "line_no", "line")


def store_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.store_records(store_lines(spark, tables_dir))


def scan_processed_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records as text columns and the dong amount as a double."""
    return ops.typed_amount(store_records(spark, tables_dir))


def publish_snapshot(spark: SparkSession, records: DataFrame, target: str, partitions: int | None = None) -> bool:
    """Replace the snapshot at ``target`` with a compacted copy of ``records``.

    Writes nothing when there are no records. The new copy is written
    beside the target and swapped in only once complete. It has ``partitions``
    files, or as many as Spark's advisory partition size asks for.
    """
    if any(f"{target.rstrip('/')}/" in f"{file}/" for file in records.inputFiles()):
        raise ValueError(f"the snapshot would replace its own input at {target}")
    if records.isEmpty():
        return False
    data = records.select(*PROCESSED_COLUMNS)
    data = data.repartition(partitions) if partitions else data.hint("rebalance")
    sink.write_replacing(spark, lambda path: sink.write_store(data, path), target)
    return True


def publish_store_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the whole store as one compacted CSV copy and read it back."""
    target = target or f"{new_work_dir(spark, 'snapshot')}/processed"
    publish_snapshot(spark, store_records(spark, tables_dir), target)
    if not sink.path_exists(spark, target):
        return spark.createDataFrame([], sink.STORE_TEXT_SCHEMA).select(
            *[F.col(n).alias(c) for n, c in zip(sink.STORE_HEADER, PROCESSED_COLUMNS)]
        )
    return sink.read_store(spark, target)


def publish_snapshot_version(spark: SparkSession, records: DataFrame, target: str) -> int:
    """Publish a compacted copy of ``records`` as the next version at ``target``; earlier versions stay readable."""
    data = records.select(*PROCESSED_COLUMNS).hint("rebalance")
    return versions.publish(spark, lambda path: sink.write_store(data, path), target)


def changed_days(spark: SparkSession, target: str, old: int, new: int) -> DataFrame:
    """Days whose number of records differs between two published versions, with count and value in each.

    Records without a valid date are one day with null parts.
    """
    days = []
    for number, name in ((old, "old"), (new, "new")):
        records = ops.typed_amount(sink.read_store(spark, versions.version_path(target, number)))
        days.append(stats.with_period(records).select("year", "month", "day", F.lit(name).alias("version"), "amount_vnd"))
    both = days[0].unionByName(days[1]).groupBy("year", "month", "day").agg(*[
        measure for name in ("old", "new") for measure in (
            F.count_if(F.col("version") == name).alias(f"{name}_count"),
            F.coalesce(F.sum(F.when(F.col("version") == name, F.col("amount_vnd"))), F.lit(0.0)).alias(f"{name}_vnd"))])
    return both.where("old_count != new_count").select("year", "month", "day", "old_count", "new_count", "old_vnd", "new_vnd")


def snapshot_version_changes(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the store as it was before the storing stream, then as it is, and report the days that differ."""
    target = target or f"{new_work_dir(spark, 'snapshots')}/processed"
    records = store_records(spark, tables_dir)
    old = publish_snapshot_version(spark, records.where(F.col("file_path").contains("legacy")), target)
    return changed_days(spark, target, old, publish_snapshot_version(spark, records, target))


def read_store_folder(spark: SparkSession, store: str) -> DataFrame:
    """Every record in the store folder's files as text, and its amount as a double."""
    files = storefiles.read_list(spark, store, storefiles.update_list(spark, store))
    return ops.typed_amount(storefiles.read_files(spark, files)).select(*PROCESSED_COLUMNS)


def report_store(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Count and value by day, month and year of all files in the store folder, published at ``target``.

    The report has the number of the store's file list that it covers. Files that arrive while it runs wait for
    the next one, and without new files the published report is returned as it is.
    """
    number = storefiles.update_list(spark, store)
    if number not in versions.published(spark, target):
        records = ops.typed_amount(storefiles.read_files(spark, storefiles.read_list(spark, store, number)))
        versions.publish(spark, lambda path: stats.all_grain_stats(records).write.parquet(path), target, number)
    return spark.read.parquet(versions.version_path(target, number))


def merchant_months(spark: SparkSession, store: str, month: date) -> DataFrame:
    """What each merchant took in the month of ``month`` and in the month before, by the records' own dates.

    Only files that can hold one of the two months are opened.
    """
    start = month.replace(day=1)
    before = (start - timedelta(days=1)).replace(day=1)
    end = (start + timedelta(days=32)).replace(day=1)
    files = storefiles.read_list(spark, store, storefiles.update_list(spark, store))
    files = files.where((F.col("last_date") >= F.lit(before)) & (F.col("first_date") < F.lit(end)))
    day = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    records = ops.typed_amount(storefiles.read_files(spark, files)).select("merchant_name", "amount_vnd", day.alias("date"))
    now = F.col("date") >= F.lit(start)

    def total(when):
        return F.coalesce(F.sum(F.when(when, F.col("amount_vnd"))), F.lit(0.0))

    return records.where((F.col("date") >= F.lit(before)) & (F.col("date") < F.lit(end))).groupBy("merchant_name").agg(
        F.count_if(now).alias("txn_count"), total(now).alias("total_vnd"),
        F.count_if(~now).alias("prev_count"), total(~now).alias("prev_vnd"))


def refresh_stats(spark: SparkSession, records: DataFrame, target: str) -> DataFrame:
    """Recompute all-grain statistics from store records and replace ``target``."""
    result = stats.all_grain_stats(ops.typed_amount(records))
    sink.write_replacing(spark, lambda path: result.write.parquet(path), target)
    return spark.read.parquet(target)


def refresh_period_stats(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Day, month and year statistics of the stored records, saved as a whole."""
    target = target or f"{new_work_dir(spark, 'stats')}/period_stats"
    return refresh_stats(spark, store_records(spark, tables_dir), target)


def merge_daily_increment(spark: SparkSession, saved: str, increment: DataFrame) -> DataFrame:
    """Merge daily statistics of new store records into the saved table."""
    current = spark.read.parquet(saved)
    merged = stats.merge_stats(current, increment, ["year", "month", "day"])
    sink.write_replacing(spark, lambda path: merged.write.parquet(path), saved)
    return spark.read.parquet(saved)


def merge_daily_stats_increment(spark: SparkSession, tables_dir: str, saved: str | None = None) -> DataFrame:
    """Merge daily statistics of the batch folders into the table ``saved``,
    without recomputing what it holds. Without ``saved``, a new table is
    first filled from the base store files."""
    records = ops.typed_amount(store_records(spark, tables_dir))
    is_increment = F.col("file_path").contains("batch=")
    base = stats.period_stats(records.where(~is_increment), "day")
    increment = stats.period_stats(records.where(is_increment), "day")
    if saved is None:
        saved = f"{new_work_dir(spark, 'stats')}/daily_stats"
        base.write.parquet(saved)
    return merge_daily_increment(spark, saved, increment)


def store_duplicate_lines_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.duplicate_records(store_records(spark, tables_dir))


def by_folder(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` dealt out so that each folder is written by few tasks, a large one by several."""
    return rows.hint("rebalance", *columns)


def backfill_history_store(spark: SparkSession, tables_dir: str, rate=REPORT_RATE,
                           target: str | None = None) -> DataFrame:
    """Clean and price the history file and store it by year and month text.

    Partitions are overwritten dynamically: a rerun replaces exactly the
    year/month folders it writes. The partition columns are copies, so each
    file still holds all eight store columns.
    """
    target = target or f"{new_work_dir(spark, 'store')}/history"
    clean = clean_transactions(spark, tables_dir, rate)
    out = sink.to_store_columns(
        clean.withColumn("txn_year", F.col("year")).withColumn("txn_month", F.col("month")),
        extra=["txn_year", "txn_month"],
    )
    (by_folder(out, "txn_year", "txn_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(**sink.CSV_WRITE_OPTIONS).partitionBy("txn_year", "txn_month").csv(target))
    return read_back_processed(spark, target)


def read_back_processed(spark: SparkSession, path: str) -> DataFrame:
    df = sink.read_store(spark, path)
    return df.select(*PROCESSED_TEXT_COLUMNS, F.col("amount_vnd").cast(VND_TYPE).alias("amount_vnd"))


def write_batches(rows: DataFrame, store: str) -> None:
    """Write priced rows to ``store/run=<run_id>/batch=<batch_id>``, replacing
    exactly the batch folders present in ``rows`` (a replay leaves one copy)."""
    out = sink.to_store_columns(
        rows.withColumn("run", F.col("run_id")).withColumn("batch", F.col("batch_id")),
        extra=["run", "batch"],
    )
    (by_folder(out, "run", "batch").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .options(**sink.CSV_WRITE_OPTIONS).partitionBy("run", "batch").csv(store))


def replay_committed_batches(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                             store: str | None = None) -> DataFrame:
    """Rebuild and store the rows of every committed batch of a run (the latest
    run by default), priced with the rate fetched before each batch."""
    records = read_table(spark, tables_dir, "txn_messages")
    commits = read_table(spark, tables_dir, "offset_commits")
    pages = read_table(spark, tables_dir, "rate_pages")
    rows, skipped = batches.replay(records, commits, pages, run_id)
    checkpoint_root(spark)
    rows = rows.checkpoint()
    store = store or new_work_dir(spark, "store")
    write_batches(rows, store)
    skipped.write.mode("overwrite").parquet(f"{store}/_skipped_batches")
    return rows.select("batch_id", "partition", "offset", *PROCESSED_COLUMNS)


def recover_lost_batches(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                         store: str | None = None) -> DataFrame:
    """Store the batches of a run (the latest by default) that were committed without a rate, and return their rows.

    Each gets the first rate fetched after it, which is saved in ``store/_late_rates`` before it prices anything and
    stays in force in later runs. Batches that still have no rate are listed there without one.
    """
    store = store or f"{new_work_dir(spark, 'store')}/recovered"
    records, commits, pages = (read_table(spark, tables_dir, name) for name in ("txn_messages", "offset_commits", "rate_pages"))
    ranges = batches.committed_ranges(commits, run_id)
    saved = f"{store}/_late_rates"
    lost = batches.lost_batches(ranges, pages).select("run_id", "batch_id", "rate")
    if sink.path_exists(spark, saved):
        known = spark.read.schema(lost.schema).parquet(saved).where("rate IS NOT NULL")
        lost = known.unionByName(lost.join(known, ["run_id", "batch_id"], "left_anti"))
    sink.write_replacing(spark, lambda path: lost.write.parquet(path), saved)
    rows = written(batches.recovered(records, ranges, spark.read.schema(lost.schema).parquet(saved)), "recovered")
    write_batches(rows, store)
    return rows.select("batch_id", "partition", "offset", *PROCESSED_COLUMNS)


def append_store_batch(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                       batch_id: int | None = None, store: str | None = None) -> DataFrame:
    """Store one replayed batch twice and read it back: one copy remains.

    ``batch_id`` defaults to the run's first batch that stored rows.
    """
    records = read_table(spark, tables_dir, "txn_messages")
    commits = read_table(spark, tables_dir, "offset_commits")
    pages = read_table(spark, tables_dir, "rate_pages")
    rows, _ = batches.replay(records, commits, pages, run_id)
    if batch_id is None:
        one = rows.join(rows.agg(F.min("batch_id").alias("batch_id")), "batch_id")
    else:
        one = rows.where(F.col("batch_id") == batch_id)
    store = store or new_work_dir(spark, "store")
    # The batch is computed once; both writes and the read-back use that copy.
    checkpoint_root(spark)
    one = one.checkpoint()
    write_batches(one, store)
    write_batches(one, store)
    stored = spark.read.schema(sink.STORE_TEXT_SCHEMA).options(**sink.CSV_READ_OPTIONS).csv(store)
    if "batch" not in stored.columns:
        return spark.createDataFrame([], one.select(*PROCESSED_COLUMNS).schema)
    wanted = one.select(F.col("run_id").alias("_run"), F.col("batch_id").alias("_batch")).distinct()
    mine = stored.join(wanted, (F.col("run").cast("string") == F.col("_run")) & (F.col("batch") == F.col("_batch")))
    return mine.select(
        *[F.col(n).alias(c) for n, c in zip(sink.STORE_HEADER[:-1], PROCESSED_TEXT_COLUMNS)],
        F.col("Amount_VND").cast(VND_TYPE).alias("amount_vnd"),
    )

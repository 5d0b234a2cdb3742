"""Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame (the Kafka source, or
any source with the same columns), starts a query and returns it. Stateful
results are kept in folders under a shared path; every micro-batch writes
its own output folder with overwrite, so a batch replayed after a failure
leaves exactly one copy, and the checkpoint lets a restart resume where the
last committed batch ended.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardflow.functions import messages as msg
from cardflow.functions.dates import calendar_date, event_time
from cardflow.functions.money import convert_exact
from cardflow.operators import landing, model, rates, rules
from cardflow.schema import COLUMNS, COMMIT_SCHEMA, PROCESSED_COLUMNS, PROCESSED_TEXT_COLUMNS, STORE_SCHEMA
from cardflow.sources import store as sink
from cardflow.sources.csvfiles import file_lines
from cardflow.sources.workspace import written
from cardflow.streaming.transforms import kept_records, priced_at_send_time

STORE_TRIGGER = "6 seconds"
DAY = 24 * 3600 * 1_000_000
SAVED_RATES = "fetch_id long, fetched_at timestamp, rate decimal(18,6), until long"
LEDGER_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType(), True), T.StructField("offset", T.LongType(), True), *STORE_SCHEMA.fields])


def _trigger(writer, trigger):
    """``trigger`` is a processing-time interval such as '6 seconds',
    'available_now' to process what exists and stop, or None for the default."""
    if trigger is None:
        return writer
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def fixed_rate_transform(records: DataFrame, rate) -> DataFrame:
    """Parse, keep and price records at one rate: the processed records."""
    if rate is None:
        raise ValueError("a rate is required before the stream can start")
    kept = kept_records(records, keep=())
    return kept.select(
        *PROCESSED_TEXT_COLUMNS, convert_exact(F.col("amount_usd"), rate).alias("amount_vnd")
    )


def start_console(records: DataFrame, rate, checkpoint: str, trigger=None,
                  also_to: str | None = None) -> StreamingQuery:
    """Show each micro-batch of processed records on the console.

    The rate is fixed when the query starts. With ``also_to`` each batch is
    also written to its own folder there.
    """
    processed = fixed_rate_transform(records, rate)
    if also_to is None:
        writer = processed.writeStream.outputMode("append").format("console").option("checkpointLocation", checkpoint)
        return _trigger(writer, trigger).start()

    def show_and_keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{also_to}/batch={batch_id}")
        batch.sparkSession.read.schema(batch.schema).parquet(f"{also_to}/batch={batch_id}").show(truncate=False)

    writer = processed.writeStream.foreachBatch(show_and_keep).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def batch_rates(spark: SparkSession, pages: DataFrame, saved: str, first: int, last: int) -> DataFrame:
    """The rates for records sent from ``first`` to ``last`` (microseconds), written to ``saved`` before they price any.

    What an attempt at the same batch has saved there stays in force: pages that arrived since then
    count only for records sent later than those it knew, so a replay stores the same amounts.
    """
    at = F.unix_micros("fetched_at")
    known = spark.read.schema(SAVED_RATES).parquet(saved) if sink.path_exists(spark, saved) else None
    until = known.agg(F.max("until")).first()[0] if known else None
    if until is not None and until >= last:
        return known
    # The rate in force at first is nearly always a day old at most; older pages are read only if it isn't.
    for oldest in (first - DAY, None):
        fresh = pages.where(at <= last) if oldest is None else pages.where((at <= last) & (at >= oldest))
        fresh = rates.valid_rates(fresh).select("fetch_id", "fetched_at", "rate")
        if until is not None:
            fresh = known.select("fetch_id", "fetched_at", "rate").unionByName(fresh.where(at > until))
        in_force = fresh.where(at <= first).agg(F.max(at)).first()[0]
        if in_force is not None:
            fresh = fresh.where(at >= in_force)
            break
    fresh = fresh.withColumn("until", F.lit(last).cast("long"))
    sink.write_replacing(spark, lambda path: fresh.write.parquet(path), saved)
    return spark.read.schema(SAVED_RATES).parquet(saved)


def store_batch(spark: SparkSession, batch: DataFrame, batch_id: int, *, pages_loader,
                store: str, run_id: str, on_missing_rate: str = "fail") -> None:
    """Price one micro-batch with freshly read rates and write it once.

    Rows go to ``store/run=<run_id>/batch=<batch_id>`` (CSV with header), in place once they are complete;
    the rates used to ``store/_rates``, a ledger with partition and offset to ``store/_ledger``, and last the
    offset range read per partition to ``store/_commits``, which is where a restart goes on. Every write
    replaces the batch's own folder, so a replayed batch leaves one copy. A batch without records writes nothing.

    A batch whose kept records find no rate at all fails by default, which
    leaves it to be retried; ``on_missing_rate='skip'`` drops it instead.
    """
    if on_missing_rate not in ("fail", "skip"):
        raise ValueError("on_missing_rate must be 'fail' or 'skip'")
    own = f"run={run_id}/batch={batch_id}"
    trigger_at = F.lit(datetime.now(timezone.utc))
    batch = batch.persist()
    try:
        sent = F.unix_micros(F.col("timestamp").cast("timestamp"))
        first, last = batch.agg(F.min(sent), F.max(sent)).first()
        if last is None:
            return
        known = batch_rates(spark, pages_loader(), f"{store}/_rates/{own}", first, last)
        priced = priced_at_send_time(batch, known).persist()
        try:
            counts = priced.agg(
                F.count(F.lit(1)).alias("kept"), F.count("rate").alias("priced")
            ).first()
            if counts["kept"] > 0 and counts["priced"] == 0 and on_missing_rate == "fail":
                raise RuntimeError(f"no exchange rate available for batch {batch_id}")
            rows = priced.where(F.col("rate").isNotNull())
            if counts["priced"] > 0:
                sink.write_replacing(spark, lambda path: sink.write_store(rows.select(*PROCESSED_COLUMNS), path), f"{store}/{own}")
                rows.select("partition", "offset", *PROCESSED_COLUMNS).write.mode("overwrite").parquet(f"{store}/_ledger/{own}")
            ranges = batch.groupBy("partition").agg(
                F.min("offset").alias("start_offset"), (F.max("offset") + 1).alias("end_offset")
            ).select(
                F.lit(run_id).alias("run_id"), F.lit(batch_id).cast("bigint").alias("batch_id"),
                "partition", "start_offset", "end_offset", trigger_at.alias("trigger_at"),
                F.current_timestamp().alias("committed_at"),
            )
            # One file, which appears as a whole.
            sink.write_replacing(spark, lambda path: ranges.coalesce(1).write.parquet(path), f"{store}/_commits/{own}")
        finally:
            priced.unpersist()
    finally:
        batch.unpersist()


def start_store(records: DataFrame, pages_loader, store: str, checkpoint: str, run_id: str,
                trigger=STORE_TRIGGER, on_missing_rate: str = "fail", first_batch: int = 0) -> StreamingQuery:
    """Store the topic in micro-batches priced with a rate read per batch.

    ``pages_loader()`` returns the fetched rate pages as of now; it is
    called once per batch. A query with a new checkpoint numbers its batches
    from 0 again; ``first_batch`` is added, so that a run goes on where it stopped.
    """
    spark = records.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, batch, first_batch + batch_id, pages_loader=pages_loader, store=store,
                    run_id=run_id, on_missing_rate=on_missing_rate)

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def read_commits(spark: SparkSession, store: str) -> DataFrame:
    """The offset ranges that batches in ``store`` have committed, as in any run's checkpoint."""
    commits = f"{store}/_commits"
    if not sink.path_exists(spark, commits):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(commits)


def read_ledger(spark: SparkSession, store: str, run_id: str, first_batch: int = 0) -> DataFrame:
    """Rows that one run of the storing stream stored from its batch ``first_batch`` on, with partition and offset."""
    ledger = f"{store}/_ledger/run={run_id}"
    if not sink.path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    rows = spark.read.schema(T.StructType([*LEDGER_SCHEMA.fields, T.StructField("batch", T.LongType())])).parquet(ledger)
    return rows.where(F.col("batch") >= first_batch).select("partition", "offset", *PROCESSED_COLUMNS)


def _merge_rows(spark: SparkSession, updates: DataFrame, keys: list[str], target: str) -> None:
    """Replace the rows of ``target`` whose keys appear in ``updates``, rewriting only the days that these touch.

    An update holds a key's whole new value, so a batch that is merged twice leaves the same rows.
    """
    updates = written(updates.withColumn("of_day", _day_of(keys[0])), "updates")
    merged = updates
    if sink.path_exists(spark, target):
        current = spark.read.schema(updates.schema).parquet(target)
        touched = current.join(updates.select("of_day").distinct().alias("t"), current["of_day"].eqNullSafe(F.col("t.of_day")), "left_semi")
        kept = touched.join(updates.select(*keys).alias("u"), [touched[k].eqNullSafe(F.col(f"u.{k}")) for k in keys], "left_anti")
        merged = written(kept.unionByName(updates), "merged-days")
    merged.hint("rebalance", "of_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("of_day").parquet(target)


def _day_of(key: str):
    """The folder of a row: the UTC day of its first key, a date or the start of a window."""
    return F.coalesce(F.substring(F.col(key).cast("timestamp_ntz").cast("string"), 1, 10), F.lit("none"))


def start_running_counts(aggregated: DataFrame, keys: list[str], target: str, checkpoint: str,
                         trigger=None) -> StreamingQuery:
    """Run an aggregating stream in update mode, merging each batch's updated
    rows into the result table at ``target``. State lives in the checkpoint.

    The first key is a date or timestamp; the table has a folder for each of its days.
    """
    spark = aggregated.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_rows(spark, batch, keys, target)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def status_counts(records: DataFrame) -> DataFrame:
    """Running counts of records per transaction date and status."""
    parsed = rules.classify(msg.parse_messages(records, []))
    dated = parsed.withColumn("date", calendar_date(F.col("year"), F.col("month"), F.col("day")))
    return dated.groupBy("date", "status").agg(F.count(F.lit(1)).alias("txn_count"))


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, accepted records and accepted dollars per hour of send time."""
    parsed = rules.classify(msg.parse_messages(records, ["timestamp"]))
    accepted = F.col("status") == "accepted"
    return parsed.groupBy(F.window("timestamp", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.coalesce(F.sum(F.when(accepted, F.col("amount_usd"))), F.lit(0)).cast(T.DecimalType(22, 2)).alias("accepted_usd"),
    )


def watermarked_windows(records: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Hourly windows on the transaction's own time, closed once the watermark
    (latest transaction time seen minus ``delay``) passes their end; records
    arriving later for a closed window are dropped."""
    parsed = rules.classify(msg.parse_messages(records, []))
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    timed = parsed.withColumn("event_time", event_time(date, F.col("time")).cast(T.TimestampType())).where(
        F.col("event_time").isNotNull()
    )
    accepted = F.col("status") == "accepted"
    return (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(accepted, 1)).alias("accepted"),
            F.coalesce(F.sum(F.when(accepted, F.col("amount_usd"))), F.lit(0)).cast(T.DecimalType(22, 2)).alias("accepted_usd"),
        )
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                "records", "accepted", "accepted_usd")
    )


def start_append(df: DataFrame, target: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Append-mode output, one folder per micro-batch under ``target``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = df.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def start_fraud_scores(records: DataFrame, model_path: str, target: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Score topic records with the fraud model saved at ``model_path``, each micro-batch into ``target/batch=<id>``.

    A record whose payload can't be read has no score; missing or unknown fields don't keep one from being scored.
    """
    fitted = PipelineModel.load(model_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = msg.parse_messages(batch, ["partition", "offset"]).withColumn("date", calendar_date(F.col("year"), F.col("month"), F.col("day")))
        readable = F.coalesce(*COLUMNS).isNotNull()
        scored = model.score(fitted, parsed).select("partition", "offset", F.when(readable, F.col("score")).alias("score"), "is_fraud")
        scored.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    writer = records.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def landing_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files in ``folder`` as a stream of their lines. The file source's checkpoint
    remembers which files were processed, so each is read once, even across restarts."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return file_lines(reader.load(folder))


def start_landing(lines: DataFrame, file_name, target: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Parse each micro-batch of new landing files into transactions and
    write them to ``target/batch=<id>``. Large files are parsed by many tasks."""
    def process(batch: DataFrame, batch_id: int) -> None:
        # Records are put together in several passes over the lines; the files are opened only in the first.
        batch = batch.persist()
        try:
            records, _ = landing.file_transactions(batch)
            kept = records.where("kept").select(file_name.alias("file_name"), "line_no", *COLUMNS)
            kept.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()

"""Repairs of a store that the storing stream filled: rows that were lost, spoilt or priced wrongly.

The stream notes in the store's ledger which batch stored which record of the topic. A repair writes the batches
that hold such rows anew, with all their other rows as they were, and leaves the remaining files alone. Files come
first and the ledger last, so a repair that broke off is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import convert_exact
from cardflow.operators import rates, topic
from cardflow.plans.store import by_folder, write_batches
from cardflow.schema import PROCESSED_COLUMNS, PROCESSED_TEXT_COLUMNS
from cardflow.sources.store import path_exists, write_replacing, write_store
from cardflow.sources.tables import read_table
from cardflow.sources.workspace import written
from cardflow.streaming.jobs import LEDGER_SCHEMA
from cardflow.streaming.transforms import kept_records, priced_at_send_time

RECORD, BATCH = ["partition", "offset"], ["run", "batch"]
#: Rows that no batch has stored yet go to batches of their own, one for this many offsets of a partition.
OFFSETS_A_BATCH = 1_000_000


def read_whole_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Every stored record: partition, offset, the stored columns, and the run and batch that stored it."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in LEDGER_SCHEMA)}, run string, batch long"
    if not path_exists(spark, f"{store}/_ledger"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{store}/_ledger")


def replace_rows(spark: SparkSession, store: str, rows: DataFrame, outdated: DataFrame) -> None:
    """Take the ``outdated`` records (partition, offset) out of the store and put ``rows`` in.

    ``rows`` has partition, offset and the stored columns. A row goes to the batch that held its record before.
    """
    ledger, rows = read_whole_ledger(spark, store), rows.select(*RECORD, *PROCESSED_COLUMNS)
    gone = written(ledger.select(*RECORD, *BATCH).join(outdated.select(*RECORD).unionByName(rows.select(*RECORD)).distinct(), RECORD), "outdated")
    touched = gone.select(*BATCH).distinct()
    kept = ledger.join(touched, BATCH, "left_semi").join(gone, [*RECORD, *BATCH], "left_anti")
    own = {"run": F.concat(F.lit("repaired-"), F.col("partition").cast("string")),
           "batch": F.floor(F.col("offset") / OFFSETS_A_BATCH)}
    new = rows.join(gone, RECORD, "left").withColumns({c: F.coalesce(c, place) for c, place in own.items()})
    # A batch for repaired rows may hold others already.
    others = ledger.join(new.join(touched, BATCH, "left_anti").select(*BATCH).distinct(), BATCH, "left_semi")
    columns = [*RECORD, *PROCESSED_COLUMNS, *BATCH]
    whole = written(kept.select(columns).unionByName(others.select(columns)).unionByName(new.select(columns)), "repaired-batches")

    write_batches(whole.withColumnsRenamed({"run": "run_id", "batch": "batch_id"}), store)
    emptied = touched.join(whole.select(*BATCH).distinct(), BATCH, "left_anti").collect()  # batches of which no row is left
    for run, batch in emptied:
        write_replacing(spark, lambda path: write_store(whole.limit(0), path), f"{store}/run={run}/batch={batch}")
    (by_folder(whole, *BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*BATCH).parquet(f"{store}/_ledger"))
    for run, batch in emptied:
        write_replacing(spark, lambda path: whole.limit(0).drop(*BATCH).write.parquet(path), f"{store}/_ledger/run={run}/batch={batch}")


def rebuild_store_span(spark: SparkSession, tables_dir: str, store: str, starting=topic.EARLIEST, ending=topic.LATEST) -> DataFrame:
    """Store the topic's records between two bounds anew, in place of what the store holds of them; returns their rows.

    A bound is 'earliest', 'latest', a time, or one of these or an offset for each partition, as in reading a topic.
    Records are kept and priced as by the storing stream. Choose a span that the stream has read: what it
    reads later it stores itself.
    """
    records = read_table(spark, tables_dir, "txn_messages")
    ranges = written(topic.offsets_between(records, starting, ending), "span-offsets")
    known = rates.valid_rates(read_table(spark, tables_dir, "rate_pages"))
    priced = priced_at_send_time(topic.within_offsets(records, ranges), known).where(F.col("rate").isNotNull())
    rows = written(priced.select(*RECORD, *PROCESSED_COLUMNS), "rebuilt-rows")
    replace_rows(spark, store, rows, topic.within_offsets(read_whole_ledger(spark, store).select(*RECORD), ranges))
    return rows


def reprice_misread_rates(spark: SparkSession, tables_dir: str, store: str) -> DataFrame:
    """Correct the amounts in the store that were priced with a misread rate; returns every stored record's rates and amount.

    The fetches with such a rate are listed in ``store/_misread_rates``. A record for which no sound rate had been
    fetched yet stays without an amount. Only batches with a wrong amount are written.
    """
    pages = read_table(spark, tables_dir, "rate_pages")
    fetches = written(rates.valid_rates(pages).dropDuplicates(["fetch_id"]), "fetched-rates")
    known = written(rates.corrected_rates(fetches), "corrected-rates")
    misread = ~F.col("old_rate").eqNullSafe(F.col("rate"))
    write_replacing(spark, lambda path: known.where(misread).write.parquet(path), f"{store}/_misread_rates")

    ledger = read_whole_ledger(spark, store)
    kept = kept_records(read_table(spark, tables_dir, "txn_messages"))
    priced = rates.known_rate_asof(kept, "timestamp", known, payload=("old_rate", "rate")).join(ledger, RECORD, "left_semi")
    rows = written(priced.select(*RECORD, "old_rate", "rate", *PROCESSED_TEXT_COLUMNS,
                                 convert_exact(F.col("amount_usd"), F.col("rate")).alias("amount_vnd")), "repriced")
    stored = ledger.select(*RECORD, F.col("amount_vnd").alias("stored")).alias("l")
    wrong = rows.where(misread).alias("r").join(
        stored, [F.col(f"r.{c}") == F.col(f"l.{c}") for c in RECORD] + [~F.col("amount_vnd").eqNullSafe(F.col("stored"))], "left_semi")
    wrong = written(wrong.select(*RECORD, *PROCESSED_COLUMNS), "wrong-amounts")
    if not wrong.isEmpty():
        replace_rows(spark, store, wrong, wrong)
    return rows.select(*RECORD, "old_rate", "rate", "amount_vnd")

"""Jobs over landing CSV files kept as lines (``txn_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.messages import encode_value
from cardflow.functions.money import convert_exact
from cardflow.operators import landing as ops
from cardflow.operators import rules
from cardflow.operators.rates import rate_asof
from cardflow.plans.topic import file_row, send_once
from cardflow.schema import COLUMNS
from cardflow.sources.csvfiles import read_lines
from cardflow.sources.store import path_exists, write_replacing, write_store
from cardflow.sources.storefiles import exactly
from cardflow.sources.tables import read_table
from cardflow.sources.topic import Topic, write_topic
from cardflow.sources.workspace import broadcast_up_to, checkpoint_root, new_work_dir, written


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_lines").select("file_name", "line_no", "line")


def scan_landing_csv(spark: SparkSession, tables_dir: str, counts: Observation | None = None) -> DataFrame:
    """Well-formed landing records as the 15 text columns, bound by header name.

    Short, long and blank records are dropped. How many is counted on the way and can be read from
    ``counts`` after the first action on the result; ``validate_landing_files`` reports it per file.
    """
    return ops.good_transactions(landing_lines(spark, tables_dir), counts=counts or Observation("landing records"))


def load_transaction_files(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load one CSV file, or all below a folder, as a table of transactions.

    Large files are read by many tasks. Columns are bound by each file's header; empty fields are '', and blank,
    short and long records are dropped. The records are saved to ``target/records`` (a new folder by default), those
    dropped apart from the others with their file and line, and how many each file kept and lost to ``target/files``.
    """
    target = target or f"{new_work_dir(spark, 'loaded')}/history"
    records, headers = ops.file_transactions(read_lines(spark, path))
    records.write.partitionBy("kept").parquet(f"{target}/records")
    saved = spark.read.schema(records.schema).parquet(f"{target}/records")
    ops.count_kinds(headers.select("file_path"), headers, saved, "file_path").write.parquet(f"{target}/files")
    return saved.where("kept").select(*COLUMNS)


def store_landing_files(spark: SparkSession, arrivals: DataFrame, pages: DataFrame, store: str, topic: Topic) -> DataFrame:
    """Take landing files that ``store`` doesn't hold yet to the topic and, cleaned and priced, into the store.

    ``arrivals`` has the files' path, file_path and ``modified``, when each was complete (as ``storefiles.listing``
    gives them). A file is priced with the latest rate fetched by then; one without a rate waits for a later run.
    Returns the files that wait.

    All files of a run are one numbered batch, whose folder appears as a whole and is noted in ``store/_landed``
    last. A run that breaks off is repeated under the same number, without sending or storing anything twice.
    """
    schema = "file_path string, batch long"
    noted = f"{store}/_landed"
    landed = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(noted) if path_exists(spark, noted) else spark.createDataFrame([], schema)
    number = landed.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    # The files of a batch are fixed before anything is sent, also for a run that repeats it.
    chosen = f"{store}/_chosen/{number}"
    if not path_exists(spark, chosen):
        rated = written(rate_asof(arrivals.join(landed, "file_path", "left_anti"), "modified", pages).select("path", "file_path", "rate"), "arrivals")
        if rated.where("rate IS NOT NULL").isEmpty():
            return rated.select("file_path")
        write_replacing(spark, lambda path: rated.write.parquet(path), chosen)
    files = spark.read.schema("path string, file_path string, rate decimal(18,6)").parquet(chosen)
    ready = files.where("rate IS NOT NULL")
    paths = [exactly(r.path) for r in ready.select("path").collect()]
    records = written(ops.file_transactions(read_lines(spark, paths))[0].where("kept"), "landing-records")
    send_once(spark, records.select(file_row().alias("row"), encode_value().alias("value")), topic, f"{store}/_sent/{number}")
    rates = broadcast_up_to(ready.select("file_path", "rate"), ops.MOST_SENT_HEADERS)
    priced = rules.accepted(records).join(rates, "file_path").withColumn("amount_vnd", convert_exact(F.col("amount_usd"), F.col("rate")))
    write_replacing(spark, lambda path: write_store(priced, path), f"{store}/landing/batch={number}")
    done = ready.select("file_path", F.lit(number).cast("long").alias("batch"))
    write_replacing(spark, lambda path: done.coalesce(1).write.parquet(path), f"{noted}/{number}")
    return files.where("rate IS NULL").select("file_path")


def validate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: usable header and good, short, long and blank counts."""
    return ops.file_report(landing_lines(spark, tables_dir))


def ingest_landing_files(spark: SparkSession, tables_dir: str, topic: Topic | None = None,
                         report_path: str | None = None) -> DataFrame:
    """Publish each well-formed landing record as one keyless JSON message.

    The per-file report of dropped records is written to ``report_path``;
    messages go to ``topic`` (a new Parquet topic folder by default). Returns
    the published records with their file and first line number.
    """
    lines = landing_lines(spark, tables_dir)
    # Records are assembled once; the topic write and the result reuse them.
    checkpoint_root(spark)
    messages = ops.to_messages(ops.good_transactions(lines)).checkpoint()
    topic = topic or Topic("card-txn", path=new_work_dir(spark, "topic"))
    write_topic(messages.select("value"), topic)
    ops.file_report(lines).write.mode("overwrite").parquet(report_path or new_work_dir(spark, "landing-report"))
    return messages

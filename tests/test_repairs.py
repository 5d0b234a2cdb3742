import datetime as dt
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F
from cardflow.plans import repairs, store
from cardflow.schema import PROCESSED_COLUMNS
from cardflow.streaming import jobs
from tests.compare import rows_of

DAYS = [dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (1, 4, 6, 9, 20)]


@pytest.fixture
def filled(spark, data_root, tmp_path):
    """A store that the storing stream filled in four batches, each of a few days."""
    tables, folder = f"{data_root}/sf0.001", f"{tmp_path}/store"
    records, pages = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("txn_messages", "rate_pages"))
    for batch, (start, end) in enumerate(zip(DAYS, DAYS[1:])):
        part = records.where((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        jobs.store_batch(spark, part, batch, pages_loader=lambda: pages, store=folder, run_id="main")
    return tables, folder


def batch_files(folder, batch):
    return {p: p.read_bytes() for p in Path(folder, "run=main", f"batch={batch}").glob("*.csv")}


def test_lost_and_spoilt_rows_are_rebuilt(spark, filled):
    tables, folder = filled
    whole, ledger = (rows_of(df) for df in (store.read_store_folder(spark, folder), jobs.read_ledger(spark, folder, "main")))
    others = batch_files(folder, 0) | batch_files(folder, 3)
    for path in batch_files(folder, 1):
        path.unlink()
    for path, text in batch_files(folder, 2).items():
        Path(path.parent, f".{path.name}.crc").unlink(missing_ok=True)
        path.write_bytes(text.replace(b"1", b"2"))
    assert rows_of(store.read_store_folder(spark, folder)) != whole
    for _ in range(2):
        rows = repairs.rebuild_store_span(spark, tables, folder, DAYS[1], DAYS[3])
        assert rows.count() > 0
        assert rows_of(store.read_store_folder(spark, folder)) == whole
        assert rows_of(repairs.read_whole_ledger(spark, folder).drop("run", "batch")) == ledger
    assert batch_files(folder, 0) | batch_files(folder, 3) == others


def test_spans_that_meet_equal_one_span(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    two, one = f"{tmp_path}/two", f"{tmp_path}/one"
    parts = [repairs.rebuild_store_span(spark, tables, two, a, b) for a, b in ((DAYS[0], DAYS[2]), (DAYS[2], DAYS[3]))]
    both = repairs.rebuild_store_span(spark, tables, one, DAYS[0], DAYS[3])
    assert rows_of(parts[0].unionByName(parts[1])) == rows_of(both) != []
    assert rows_of(store.read_store_folder(spark, two)) == rows_of(store.read_store_folder(spark, one))


def test_records_that_no_longer_count_leave_the_store(spark, filled):
    tables, folder = filled
    before = repairs.read_whole_ledger(spark, folder)
    gone = before.where("batch = 1").select("partition", "offset")
    left = rows_of(before.where("batch != 1").select(*PROCESSED_COLUMNS[:-1]))
    repairs.replace_rows(spark, folder, before.limit(0), gone)
    assert rows_of(repairs.read_whole_ledger(spark, folder).select(*PROCESSED_COLUMNS[:-1])) == left
    assert store.read_store_folder(spark, folder).count() == len(left)

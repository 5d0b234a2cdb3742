import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardflow.plans import store, streams
from cardflow.schema import PROCESSED_COLUMNS
from cardflow.sources import storefiles, versions
from cardflow.sources.store import STORE_HEADER, write_store
from cardflow.streaming import jobs
from tests.compare import rows_of

# Made-up store files of earlier runs, with a repeated record, quoting and an impossible date.
OLD = [["1,2025,12,31,10:00,5,Reno,100.00", "1,2025,12,31,10:00,5,Reno,100.00", '2,2026,1,1,9:00,5,"Two\nlines ",3.5E2'],
       ["3,2024,2,30,9:00,6,,7", "3,2024,3,1,9:00,6,,x"]]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "store" / "legacy {a}").mkdir(parents=True)
    for i, records in enumerate(OLD):
        (tmp_path / "store" / "legacy {a}" / f"{i}.csv").write_text("\r\n".join([",".join(STORE_HEADER), *records, ""]))
    return str(tmp_path / "store")


def files_of(folder):
    return {p: p.read_bytes() for p in Path(folder).rglob("*") if p.is_file() and not p.relative_to(folder).parts[0].startswith("_")}


def test_restarts_add_what_is_unread_once(spark, data_root, folder):
    tables = f"{data_root}/sf0.001"
    before = files_of(folder)
    earlier = rows_of(store.read_store_folder(spark, folder))
    assert len(earlier) == 5
    added = streams.resume_stream_after_stop(spark, tables, store=folder)
    assert added.count() > 0
    after = files_of(folder)
    whole = rows_of(store.read_store_folder(spark, folder))
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in added.columns[2:-1]]
    assert whole == sorted(earlier + rows_of(added.select(*text, F.col("amount_vnd").cast("double"))))
    assert streams.resume_stream_after_stop(spark, tables, store=folder).count() == 0
    assert files_of(folder) == after
    assert {p: after[p] for p in before} == before


def test_batch_without_commit_is_stored_anew_at_its_first_rates(spark, data_root, tmp_path):
    records = spark.read.parquet(f"{data_root}/sf0.001/txn_messages.parquet")
    pages = spark.read.parquet(f"{data_root}/sf0.001/rate_pages.parquet").where("fetched_at < '2026-03-09'")
    # A page that arrives after the first attempt, with another rate for half of the time.
    late = pages.limit(1).select(F.lit(10**9).cast("long").alias("fetch_id"), F.lit(dt.datetime(2026, 3, 3)).alias("fetched_at"), "url",
                                 F.lit(200).alias("http_status"), F.lit("<span class='text-success'>1.00</span>").alias("html"))
    target = str(tmp_path / "store")

    def attempt(batch, known):
        jobs.store_batch(spark, batch, 3, pages_loader=lambda: known, store=target, run_id="r")
        return rows_of(jobs.read_ledger(spark, target, "r"))

    first = attempt(records.where("timestamp < '2026-03-08'"), pages)
    assert first and first == attempt(records.where("timestamp < '2026-03-08'"), pages.unionByName(late))
    # The restart reads more: records that the first attempt didn't have are priced with all pages.
    assert set(first) < set(attempt(records, pages.unionByName(late)))
    assert jobs.read_commits(spark, target).select("batch_id").distinct().count() == 1


def test_report_covers_one_state_of_the_store(spark, folder, tmp_path):
    first = store.report_store(spark, folder, f"{tmp_path}/report")
    assert {(r.grain, r.year, r.month, r.day): r.txn_count for r in first.where("grain = 'month'").collect()} == {
        ("month", None, None, None): 1, ("month", 2024, 3, None): 1, ("month", 2025, 12, None): 2, ("month", 2026, 1, None): 1}
    assert store.report_store(spark, folder, f"{tmp_path}/report").inputFiles() == first.inputFiles()
    Path(folder, "new.csv").write_text(",".join(STORE_HEADER) + "\n4,2026,1,2,9:00,5,Reno,1\n")
    second = store.report_store(spark, folder, f"{tmp_path}/report")
    assert second.where("grain = 'year'").agg(F.sum("txn_count")).first()[0] == 6
    assert first.where("grain = 'year'").agg(F.sum("txn_count")).first()[0] == 5


def test_month_report_opens_only_files_that_can_hold_the_months(spark, folder, monkeypatch):
    storefiles.update_list(spark, folder)
    opened = []
    read = storefiles.read_files
    monkeypatch.setattr(storefiles, "read_files", lambda s, files: opened.extend(r.path for r in files.collect()) or read(s, files))
    got = [tuple(r) for r in store.merchant_months(spark, folder, dt.date(2026, 1, 15)).collect()]
    assert got == [("5", 1, 350.0, 2, 200.0)]
    assert [Path(p).name for p in opened] == ["0.csv"]
    assert store.merchant_months(spark, folder, dt.date(2020, 1, 1)).count() == 0


def test_versions_appear_whole_and_stay(spark, tmp_path):
    target = f"{tmp_path}/table"

    def write(n):
        return lambda path: spark.range(n).write.parquet(path)

    def broken(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("stopped")

    assert [versions.publish(spark, write(1), target), versions.publish(spark, write(2), target)] == [1, 2]
    with pytest.raises(RuntimeError):
        versions.publish(spark, broken, target)
    assert versions.published(spark, target) == [1, 2]
    assert [spark.read.parquet(versions.version_path(target, n)).count() for n in (1, 2)] == [1, 2]
    with pytest.raises(Exception, match="exist"):
        versions.publish(spark, write(5), target, number=2)
    assert spark.read.parquet(versions.version_path(target, 2)).count() == 2


def test_changed_days(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    changes = store.snapshot_version_changes(spark, tables, f"{tmp_path}/s")
    added = store.store_records(spark, tables).where("NOT contains(file_path, 'legacy')").count()
    assert changes.agg(F.sum(F.col("new_count") - F.col("old_count"))).first()[0] == added > 0
    assert store.changed_days(spark, f"{tmp_path}/s", 2, 2).count() == 0


def test_line_breaks_survive_the_store(spark, tmp_path):
    cities = ["a\nb", "a\n\nb", "\n", "a\rb", ' "x", ']
    rows = spark.createDataFrame([(str(i), c) for i, c in enumerate(cities)], "card string, merchant_city string")
    filled = rows.select(*[F.col(c) if c in rows.columns else F.lit("1").alias(c) for c in PROCESSED_COLUMNS])
    write_store(filled, f"{tmp_path}/store/run=r/batch=0")
    back = store.read_store_folder(spark, f"{tmp_path}/store").orderBy("card")
    assert [r.merchant_city for r in back.collect()] == cities

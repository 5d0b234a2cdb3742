import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from cardflow.plans.landing import load_transaction_files
from cardflow.schema import COLUMNS, FIELD_NAMES
from cardflow.sources.csvfiles import csv_records, first_records, read_lines
from cardflow.sources.storefiles import listing
from cardflow.streaming import jobs


@pytest.fixture
def small_blocks(spark):
    """Files read in blocks of about 300 bytes, so that many start inside a quoted field."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def written_csv(rows, end):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


def test_one_file_loads_in_many_tasks_as_pythons_csv_reads_it(spark, tmp_path, small_blocks):
    # Made-up merchants whose names need every kind of quoting.
    draw = random.Random(4)
    cities = ["Dayton", 'say "hi"', "two\nlines", "a\n\n\"b\"\n" + "long " * 90 + "\nend", "", " Hà Nội ", "x,y", '"']
    (tmp_path / "in").mkdir()
    want = []
    for name, end, order in (("a.csv", "\n", FIELD_NAMES), ("b.csv", "\r\n", FIELD_NAMES[::-1])):
        rows = [order]
        for i in range(60):
            rows.append([draw.choice(cities) if f == "Merchant City" else f"{f}{i}" for f in order])
            if draw.random() < 0.1:
                rows.append(rows[-1][:-1])
        (tmp_path / "in" / name).write_bytes(written_csv(rows, end).encode())
        with open(tmp_path / "in" / name, newline="", encoding="utf-8") as file:
            want += [tuple(r[order.index(f)] for f in FIELD_NAMES) for r in list(csv.reader(file))[1:] if len(r) == 15]
    lines = read_lines(spark, f"{tmp_path}/in")
    assert lines.select("file_path", "block").distinct().count() > 20
    got = load_transaction_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == sorted(want)
    dropped = spark.read.parquet(f"{tmp_path}/out/records").where("NOT kept")
    assert dropped.count() == dropped.where("kind = 'short' AND line_no > 1").count() > 0


def test_records_know_their_first_line(spark, tmp_path, small_blocks):
    (tmp_path / "a.csv").write_text('h\n\n"' + "x\n" * 200 + '"\nlast\n"open\nto the end')
    got = [(r.line_no, r.text) for r in csv_records(read_lines(spark, f"{tmp_path}/a.csv")).orderBy("line_no").collect()]
    assert got == [(1, "h"), (2, ""), (3, '"' + "x\n" * 200 + '"'), (204, "last"), (205, '"open\nto the end')]


def test_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    assert load_transaction_files(spark, f"{tmp_path}/a.csv").count() == 0


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"in/{i}").mkdir(parents=True)
        (tmp_path / f"in/{i}/a.csv").write_text(f"{i}\n")
    context = spark.sparkContext
    for name, read in (("lines", read_lines), ("files", listing)):
        context.setJobGroup(f"listing-{name}", name)
        found = read(spark, f"{tmp_path}/in")
        jobs = [context.statusTracker().getJobInfo(j) for j in context.statusTracker().getJobIdsForGroup(f"listing-{name}")]
        context.setJobGroup("tests", "tests")
        tasks = [context.statusTracker().getStageInfo(s).numTasks for job in jobs for s in job.stageIds]
        assert tasks and max(tasks) <= 4 * context.defaultParallelism
        assert found.count() == 60


def test_only_files_with_records_over_several_lines_are_read_for_these(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h\n"two\nlines"\n')
    (tmp_path / "b.csv").write_text("h\none\n")
    records = csv_records(read_lines(spark, str(tmp_path)))
    assert sorted(r.text for r in records.collect()) == ['"two\nlines"', "h", "h", "one"]
    scans = records._jdf.queryExecution().optimizedPlan().toString()
    assert scans.count("a.csv") >= 1 and "b.csv" not in scans


def test_first_records_are_those_of_all_records(spark, tmp_path, small_blocks):
    for name, text in (("a", "h,i\r\n1,2\r\n"), ("b", '"two\n' + "x\n" * 200 + 'lines"\nlast\n'), ("c", ""), ("d", "\n\n"), ("e", '"open\nto the end')):
        (tmp_path / name).write_bytes(text.encode())
    lines = read_lines(spark, str(tmp_path))
    records = csv_records(lines)
    got = first_records(lines, records)
    assert got.columns == records.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, records.where("line_no = 1").collect()))
    assert got.count() == 4


def test_landing_stream_reads_each_line_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(3):
        rows = [FIELD_NAMES] + [[f"{f}{i}" if f != "Merchant City" else "two\nlines" for f in FIELD_NAMES]] * 5
        (tmp_path / f"in/{i}.csv").write_text(written_csv(rows, "\n"))
    stream = jobs.landing_file_stream(spark, f"{tmp_path}/in", max_files_per_trigger=2)
    query = jobs.start_landing(stream, F.col("file_path"), f"{tmp_path}/out", f"{tmp_path}/checkpoint", trigger="available_now")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 3 * 11
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3 * 5

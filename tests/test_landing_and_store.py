import csv
import io
import random

from pyspark.sql import Observation
from pyspark.sql import functions as F
from cardflow.plans.landing import load_transaction_files, scan_landing_csv, validate_landing_files
from cardflow.schema import FIELD_NAMES, PROCESSED_COLUMNS
from cardflow.sources import store as sink


def _file_lines(name, header, records, crlf):
    """Lines of a CSV file as Python's writer produces it, without line ends."""
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    w.writerow(header)
    for r in records:
        w.writerow(r) if r is not None else buf.write("\r\n" if crlf else "\n")
    text = buf.getvalue()
    return [(name, i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]


def test_store_write_then_read_round_trip(spark, tmp_path):
    # Made-up processed rows with text that needs quoting.
    rows = [
        ("1", "2023", "12", "31", "23:59", "-42", 'Salem, "East"', "3285205.00"),
        ("2", "2024", "2", "30", "00:01", "7", "two\nlines", "1.50"),
        ("3", "", "01", "1", "1:00", "8", "", "2.00"),
        ("3", "", "01", "1", "1:00", "8", "", "2.00"),
        ("4", "2024", "1", "1", "1:00", "9", " padded ", "3.00"),
    ]
    df = spark.createDataFrame(rows, ",".join(f"{c} string" for c in PROCESSED_COLUMNS))
    path = str(tmp_path / "store")
    sink.write_store(df.repartition(2), path)
    back = sink.read_store(spark, path).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_files_with_other_column_orders_load_alike(spark, tmp_path):
    row = {name: f"v{i}" for i, name in enumerate(FIELD_NAMES)} | {"Zip": "", "Merchant City": '"Salem, ""East"""'}
    (tmp_path / "in").mkdir()
    for name, order in (("a.csv", FIELD_NAMES), ("b.csv", FIELD_NAMES[::-1])):
        lines = [",".join(order), ",".join(row[f] for f in order), "short,row", "", ",".join([*row.values(), "extra"])]
        (tmp_path / "in" / name).write_text("\r\n".join(lines))
    folder = load_transaction_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert len(folder) == 2 and folder[0] == folder[1]
    assert folder[0].zip == "" and folder[0].merchant_city == 'Salem, "East"' and folder[0].user_id == "v0"
    assert load_transaction_files(spark, f"{tmp_path}/in/b.csv").collect() == folder[:1]
    assert {(r.good, r.short, r.long) for r in spark.read.parquet(f"{tmp_path}/out/files").collect()} == {(1, 1, 1)}


def test_scan_counts_what_it_drops(spark, data_root):
    tables, counts = f"{data_root}/sf0.001", Observation("counts")
    kept = scan_landing_csv(spark, tables, counts).count()
    report = validate_landing_files(spark, tables).agg(F.sum("good"), F.sum(F.col("short") + F.col("long") + F.col("blank"))).first()
    assert (counts.get["kept"], counts.get["dropped"]) == tuple(report) and kept == report[0]
    assert report[1] > 0

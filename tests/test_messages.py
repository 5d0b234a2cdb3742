from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions import messages as msg
from cardflow.schema import COLUMNS


def _schema():
    return ",".join(f"{c} string" for c in COLUMNS)


def test_encode_then_parse_returns_the_row(spark):
    # Made-up rows with awkward text: quotes, commas, line breaks, Unicode, nulls.
    rows = [
        ("7", "1", "2023", "12", "31", "23:59", "$1.00", "Chip Transaction", "-42", 'Salem, "East"\nline',
         "OH", "04501", "5411", "", "No"),
        ("8", None, "", "1", "1", "00:00", "", "", "1", "Hà Nội", "", "", "5411", "Bad PIN,Bad CVV", "Yes"),
        ("9", "0", "2024", "2", "30", "1:05", "$$5", "Swipe Transaction", "1", "O'Fallon", "CA", "00001",
         "5812", " ", "no"),
    ]
    df = spark.createDataFrame(rows, _schema())
    encoded = msg.encode_messages(df)
    back = msg.parse_messages(encoded).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def _records(spark, values):
    data = [(0, i, None if v is None else v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(data, "partition int, offset bigint, value binary")


def test_decode_keeps_text_and_replaces_bad_bytes(spark):
    records = _records(spark, [" a ", "", None, b"A\xffB"])
    got = [r[0] for r in records.orderBy("offset").select(msg.decode_value(F.col("value"))).collect()]
    assert got == [" a ", "", None, "A�B"]
    assert records.select(msg.decode_value(F.col("value"))).schema[0].dataType == T.StringType()

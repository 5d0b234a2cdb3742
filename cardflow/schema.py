"""Record layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 fields of an exported transaction record, as named in the CSV header
# and in topic messages, in file order.
FIELD_NAMES = [
    "User", "Card", "Year", "Month", "Day", "Time", "Amount", "Use Chip",
    "Merchant Name", "Merchant City", "Merchant State", "Zip", "MCC",
    "Errors?", "Is Fraud?",
]

# Column names used inside the library, in the same order.
COLUMNS = [
    "user_id", "card", "year", "month", "day", "time", "amount", "use_chip",
    "merchant_name", "merchant_city", "merchant_state", "zip", "mcc",
    "errors", "is_fraud",
]

FIELD_TO_COLUMN = dict(zip(FIELD_NAMES, COLUMNS))
COLUMN_TO_FIELD = dict(zip(COLUMNS, FIELD_NAMES))

# Header of a processed-store CSV file, and our names for its columns.
STORE_HEADER = [
    "Card", "Year", "Month", "Day", "Time", "Merchant Name", "Merchant City",
    "Amount_VND",
]
PROCESSED_TEXT_COLUMNS = [
    "card", "year", "month", "day", "time", "merchant_name", "merchant_city",
]
PROCESSED_COLUMNS = PROCESSED_TEXT_COLUMNS + ["amount_vnd"]

# Money types: dollars with cents, a quoted rate, and dong with two places.
USD_TYPE = T.DecimalType(12, 2)
RATE_TYPE = T.DecimalType(18, 6)
VND_TYPE = T.DecimalType(24, 2)

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in COLUMNS]
)

# What a topic payload decodes to: the original field names, all text.
MESSAGE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in FIELD_NAMES]
)

# Columns of a record read from a Kafka topic (and of a topic kept in files).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Store layout written by the storing jobs: seven text fields and the amount.
STORE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in PROCESSED_TEXT_COLUMNS]
    + [T.StructField("amount_vnd", VND_TYPE, True)]
)

# The storing stream's checkpoint: what each attempt at a batch read per partition.
COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("start_offset", T.LongType(), True),
    T.StructField("end_offset", T.LongType(), True),
    T.StructField("trigger_at", T.TimestampType(), True),
    T.StructField("committed_at", T.TimestampType(), True),
])

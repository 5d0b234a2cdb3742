"""Topic message payloads: encoding rows, decoding bytes, parsing text.

A payload holds one transaction as an object keyed by the original field
names. Older producers printed a Python dict (single quotes, with double
quotes around a value holding an apostrophe); ours write JSON. Spark's JSON
reader accepts both, so one ``from_json`` call reads either form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import COLUMNS, FIELD_NAMES, MESSAGE_SCHEMA

CORRUPT = "_unreadable"

_PARSE_SCHEMA = T.StructType(
    list(MESSAGE_SCHEMA.fields) + [T.StructField(CORRUPT, T.StringType(), True)]
)
_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
}


def encode_value(columns: list[str] | None = None) -> Column:
    """One JSON object per row with the original field names, nulls kept.

    Null columns are written as JSON null so that parsing the value back
    gives the row exactly.
    """
    columns = columns or COLUMNS
    fields = [F.col(c).alias(n) for c, n in zip(columns, FIELD_NAMES)]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(df: DataFrame) -> DataFrame:
    """Rows with the 15 transaction columns to keyless topic records."""
    return df.select(
        F.lit(None).cast(T.BinaryType()).alias("key"),
        encode_value().cast(T.BinaryType()).alias("value"),
    )


def decode_value(value: Column) -> Column:
    """UTF-8 bytes to text; invalid sequences become U+FFFD, nothing is trimmed."""
    return F.make_valid_utf8(value.cast(T.StringType()))


def parse_payload(text: Column) -> Column:
    """Payload text to a struct of the 15 fields plus the unreadable text.

    Null, empty or unreadable text (junk, a bare None, an escape JSON does not
    know) gives null fields. Keys match in exact case; extra keys are ignored;
    a number is read as its text.
    """
    return F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)


def parsed_once(value: Column) -> Column:
    """The parsed payload of raw bytes as column ``_p``.

    It comes out of a generator: Spark copies a plain expression into every
    filter and column that uses it, and would parse each record many times.
    """
    return F.inline(F.array(F.struct(parse_payload(decode_value(value)).alias("_p"))))


def payload_columns(parsed: Column) -> list[Column]:
    """The 15 transaction columns of a parsed payload, null when unreadable."""
    readable = parsed.isNotNull() & parsed.getField(CORRUPT).isNull()
    return [
        F.when(readable, parsed.getField(n)).alias(c)
        for n, c in zip(FIELD_NAMES, COLUMNS)
    ]


def parse_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records to the 15 transaction columns, one row per record.

    ``keep`` names record columns to carry along (for example partition and
    offset). Filters on the fields do not run the parser again.
    """
    keep = keep or []
    parsed = records.select(*keep, parsed_once(F.col("value")))
    return parsed.select(*keep, *payload_columns(F.col("_p")))

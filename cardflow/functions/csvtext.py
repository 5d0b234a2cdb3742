"""CSV text handling on the JVM side: splitting a record into fields.

Records follow common CSV quoting: comma separator, fields optionally in
double quotes, a doubled quote for a quote inside a quoted field, and line
breaks allowed inside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its leading comma: a quoted field (doubled quotes inside)
# or a run of non-comma characters. Possessive quantifiers keep long fields
# from deep regex backtracking.
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(record: Column) -> Column:
    """The record's fields as an array of strings, quotes removed.

    An empty record has one empty field, as in any CSV reader.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD), 1)
    # Most records have no quotes, and splitting these at commas is many times faster.
    return F.when(record.contains('"'), F.transform(raw, unquote)).otherwise(F.split(record, ","))


def strip_cr(text: Column) -> Column:
    """Drop one carriage return ending the text (CRLF line endings)."""
    return F.when(text.contains("\r"), F.regexp_replace(text, r"\r$", "")).otherwise(text)

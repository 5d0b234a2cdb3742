"""Calendar dates and event times built from a transaction's text parts.

Transactions carry their local date as three unvalidated strings and the time
as 'HH:MM'. Parts are read as integers (padding and leading zeros allowed);
an impossible date such as month 13 or 30 February gives null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TEXT = r"^\s*[0-9]+\s*$"
# 'H:MM' or 'HH:MM' with hour 0-23 and minute 0-59.
TIME_TEXT = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])$"


def int_part(text: Column) -> Column:
    """Text of digits, optionally padded, as an int; anything else null."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(T.IntegerType()))


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """A valid Gregorian date from text parts, else null."""
    y, m, d = int_part(year), int_part(month), int_part(day)
    valid = (
        y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    )
    ts = F.try_make_timestamp_ntz(
        y, m, d, F.lit(0), F.lit(0), F.lit(0).cast(T.DecimalType(16, 6))
    )
    return F.when(valid, ts.cast(T.DateType()))


def with_calendar_date(df, name: str = "date"):
    """Add the transaction's calendar date as ``name``."""
    return df.withColumn(name, calendar_date(F.col("year"), F.col("month"), F.col("day")))


def minutes_of_day(time: Column) -> Column:
    """Minutes since midnight for 'H:MM' or 'HH:MM', else null."""
    hour = F.regexp_extract(time, TIME_TEXT, 1)
    minute = F.regexp_extract(time, TIME_TEXT, 2)
    return F.when(
        time.rlike(TIME_TEXT),
        hour.cast(T.IntegerType()) * 60 + minute.cast(T.IntegerType()),
    )


def event_time(date: Column, time: Column) -> Column:
    """The date plus the 'HH:MM' time as a timestamp without time zone."""
    minutes = minutes_of_day(time)
    return F.when(
        date.isNotNull() & minutes.isNotNull(),
        F.timestamp_add("MINUTE", minutes, date.cast(T.TimestampNTZType())),
    )


def utc_hour(time: Column) -> Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(time.cast("timestamp")) / hour) * hour)


def utc_date(time: Column) -> Column:
    """A timestamp's date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time.cast("timestamp")) / F.lit(86_400_000_000)).cast("int"))

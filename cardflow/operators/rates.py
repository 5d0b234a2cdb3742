"""Exchange-rate operators: rates per fetch, monitoring, outages, pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.dates import utc_date, utc_hour
from cardflow.functions.money import convert_exact
from cardflow.functions.rates import page_rate
from cardflow.operators.asof import asof_join, time_position

# Latest key a left row can hold: a record at time t sees every fetch at t.
_MAX_ID = 2**63 - 1


def extract_rates(pages: DataFrame) -> DataFrame:
    """One row per fetch: fetch_id, fetched_at and the rate (null if unreadable)."""
    return pages.select(
        "fetch_id", "fetched_at", page_rate(F.col("http_status"), F.col("html")).alias("rate")
    )


def fetch_rates(pages: DataFrame) -> DataFrame:
    """Rates of distinct fetches (a fetch logged twice counts once)."""
    return pages.select(
        "fetch_id", "fetched_at", "http_status",
        page_rate(F.col("http_status"), F.col("html")).alias("rate"),
    ).dropDuplicates(["fetch_id", "fetched_at", "http_status", "rate"])


def valid_rates(pages: DataFrame) -> DataFrame:
    return extract_rates(pages).where(F.col("rate").isNotNull())


def hourly_summary(pages: DataFrame) -> DataFrame:
    rates = fetch_rates(pages).withColumn("hour", utc_hour(F.col("fetched_at")))
    valid = F.col("rate").isNotNull()
    return rates.groupBy("hour").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count("rate").alias("valid"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.max_by(F.col("rate"), F.when(valid, F.struct("fetched_at", "fetch_id"))).alias("last_rate"),
    )


def fetch_status_counts(pages: DataFrame) -> DataFrame:
    rates = fetch_rates(pages)
    return rates.groupBy(
        utc_date(F.col("fetched_at")).alias("date"), "http_status",
        F.col("rate").isNotNull().alias("has_rate"),
    ).agg(F.count(F.lit(1)).alias("fetches"))


def rate_asof(left: DataFrame, time_col: str, pages: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each left row with ``fetch_id`` and ``rate`` of the latest valid fetch
    at or before ``time_col`` (ties to the larger fetch id), null if none."""
    return known_rate_asof(left, time_col, valid_rates(pages), bucket_seconds)


def known_rate_asof(left: DataFrame, time_col: str, rates: DataFrame, bucket_seconds: int = 3600,
                    payload: tuple[str, ...] = ("fetch_id", "rate")) -> DataFrame:
    """:func:`rate_asof` with rates already read from their pages (fetch_id, fetched_at, rate); adds ``payload``."""
    return asof_join(
        left, rates,
        left_key=F.struct(F.col(time_col).alias("t"), F.lit(_MAX_ID).alias("i")),
        left_pos=time_position(F.col(time_col)),
        right_key=F.struct(F.col("fetched_at").alias("t"), F.col("fetch_id").alias("i")),
        right_pos=time_position(F.col("fetched_at")),
        payload=list(payload),
        bucket_width=bucket_seconds * 1_000_000,
    )


def corrected_rates(rates: DataFrame, times_off: int = 10) -> DataFrame:
    """(fetch_id, fetched_at, old_rate, rate) of fetches with a rate: ``rate`` is what should have been used.

    ``rates`` has (fetch_id, fetched_at, rate), one row a fetch. A rate more than ``times_off`` times below or above
    the median was misread, as when a dot marks the thousands; the last sound one fetched before takes its place,
    null if there is none.
    """
    median = rates.agg(F.median("rate").cast("decimal(26,7)")).first()[0]
    middle = F.lit(median).cast("decimal(26,7)")
    misread = (F.col("rate") * times_off < middle) | (F.col("rate") > middle * times_off)
    sound = rates.where(~misread)
    wrong = rates.where(misread).select(
        F.col("fetch_id").alias("wrong_id"), F.col("fetched_at").alias("wrong_at"), F.col("rate").alias("old_rate"))
    fixed = known_rate_asof(wrong, "wrong_at", sound).select(
        F.col("wrong_id").alias("fetch_id"), F.col("wrong_at").alias("fetched_at"), "old_rate", "rate")
    return sound.select("fetch_id", "fetched_at", F.col("rate").alias("old_rate"), "rate").unionByName(fixed)


def outages(pages: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Maximal runs of consecutive fetches without a valid rate.

    A failed fetch belongs to the outage that began after the last valid
    fetch before it, so outages are found by an as-of join of failed fetches
    against valid ones and a group-by on that valid fetch; no global sort of
    the fetch log is needed.
    """
    fetches = fetch_rates(pages)
    failed = fetches.where(F.col("rate").isNull()).select("fetch_id", "fetched_at", "http_status")
    valid = fetches.where(F.col("rate").isNotNull()).select(
        F.col("fetch_id").alias("_vid"), F.col("fetched_at").alias("_vat")
    )
    keyed = asof_join(
        failed, valid,
        left_key=F.struct(F.col("fetched_at").alias("t"), F.col("fetch_id").alias("i")),
        left_pos=time_position(F.col("fetched_at")),
        right_key=F.struct(F.col("_vat").alias("t"), F.col("_vid").alias("i")),
        right_pos=time_position(F.col("_vat")),
        payload=["_vid", "_vat"],
        bucket_width=bucket_seconds * 1_000_000,
    )
    return keyed.groupBy("_vat", "_vid").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count(F.lit(1)).alias("failed"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("http_failures"),
    ).drop("_vat", "_vid")


def price_with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("amount_vnd", convert_exact(F.col("amount_usd"), F.col("rate")))


def usd_total(col: str = "amount_usd"):
    return F.sum(col).cast(T.DecimalType(22, 2))

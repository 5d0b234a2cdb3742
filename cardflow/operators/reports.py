"""Reports over classified transactions: statuses, error reasons, labels,
merchants, cities and merchant categories."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.dates import calendar_date


def status_counts_by_date(classified: DataFrame) -> DataFrame:
    """Rows per calendar date and status; the invalid-date group is null."""
    dated = classified.withColumn(
        "date", calendar_date(F.col("year"), F.col("month"), F.col("day"))
    )
    return dated.groupBy("date", "status").agg(F.count(F.lit(1)).alias("txn_count"))


def error_reason_counts(df: DataFrame) -> DataFrame:
    """Failed rows per error reason, combined reasons split at commas.

    A row counts once per distinct reason it holds.
    """
    failed = df.where(F.col("errors").isNotNull() & (F.col("errors") != ""))
    parts = F.array_distinct(
        F.filter(F.transform(F.split(F.col("errors"), ","), lambda p: F.trim(p)), lambda p: p != "")
    )
    exploded = failed.select(
        F.explode(parts).alias("reason"), (F.col("is_fraud") == "Yes").alias("_fraud")
    )
    return exploded.groupBy("reason").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(F.col("_fraud"), 1)).alias("fraud_count"),
    )


def label_value_report(df: DataFrame, fields=("is_fraud", "use_chip", "errors")) -> DataFrame:
    """Every distinct raw value of the label fields with its row count."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return (
        df.select(F.inline(pairs))
        .groupBy("field", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def top_by_group(df: DataFrame, group: list[str], item: str, n: int) -> DataFrame:
    """Items ranked by exact dong value within each group, ties by item; top n.

    The window sorts one group's distinct items (already aggregated), never
    its raw rows.
    """
    per_item = df.groupBy(*group, item).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount_vnd").alias("_total")
    )
    w = Window.partitionBy(*group).orderBy(F.col("_total").desc(), F.col(item).asc())
    ranked = per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        *group,
        F.col("rank").cast(T.IntegerType()).alias("rank"),
        item,
        "txn_count",
        F.col("_total").cast(T.DoubleType()).alias("total_vnd"),
    )


def city_key_text(city: str | None) -> str | None:
    """Trimmed, NFC-normalised, lower-cased city name; empty gives None."""
    if city is None:
        return None
    key = unicodedata.normalize("NFC", city.strip()).lower()
    return key or None


@F.pandas_udf(T.StringType())
def city_key(cities: pd.Series) -> pd.Series:
    return cities.map(city_key_text, na_action="ignore")


def city_value_stats(clean: DataFrame) -> DataFrame:
    """Count and value per merchant city, matched regardless of case and padding.

    Rows are first aggregated per raw city text (map-side partial aggregates,
    no Python), so the normalising function runs once per distinct spelling,
    then spellings are merged per city key.
    """
    per_spelling = clean.groupBy("merchant_city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_vnd").alias("v")
    )
    keyed = per_spelling.withColumn("city", city_key(F.col("merchant_city")))
    return keyed.groupBy("city").agg(
        F.sum("n").alias("txn_count"), F.sum("v").cast(T.DoubleType()).alias("total_vnd")
    )


def category_fraud_rates(classified: DataFrame) -> DataFrame:
    """Fraud share and fraudulent dollar value per merchant category code."""
    labelled = classified.where(F.col("is_fraud").isin("Yes", "No"))
    fraud = F.col("is_fraud") == "Yes"
    agg = labelled.groupBy("mcc").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count(F.when(fraud, 1)).alias("fraud_count"),
        F.sum(F.when(fraud, F.col("amount_usd"))).alias("_fraud_usd"),
    )
    return agg.select(
        "mcc",
        "txn_count",
        "fraud_count",
        (F.col("fraud_count") / F.col("txn_count")).cast(T.DoubleType()).alias("fraud_rate"),
        F.coalesce(F.col("_fraud_usd"), F.lit(0)).cast(T.DecimalType(22, 2)).alias("fraud_usd"),
    )

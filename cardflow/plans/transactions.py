"""Jobs over the transaction history table ``card_txns``.

Every job reads the table from ``tables_dir`` and returns a DataFrame; none
collects rows to the driver. Jobs that price transactions take ``rate``; the
default is the reporting rate the monthly report is published at.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.dates import calendar_date
from cardflow.functions.money import convert_exact as exact_vnd
from cardflow.functions.money import convert_float32 as float32_vnd
from cardflow.functions.money import parse_amount as parse_usd
from cardflow.functions.money import parse_amount_float32
from cardflow.operators import reports, rules, stats
from cardflow.schema import COLUMNS
from cardflow.sources.tables import read_table

# Dong per dollar used by the published reports.
REPORT_RATE = Decimal("24512.37")


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "card_txns").select(*COLUMNS)


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's amount text and its exact dollar value (null if unreadable)."""
    df = transactions(spark, tables_dir)
    return df.select("amount", parse_usd(F.col("amount")).alias("amount_usd"))


def convert_exact(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    """Readable amounts converted to dong with exact decimal arithmetic."""
    parsed = parse_amount(spark, tables_dir).where(F.col("amount_usd").isNotNull())
    return parsed.withColumn("amount_vnd", exact_vnd(F.col("amount_usd"), rate))


def convert_float32(spark: SparkSession, tables_dir: str, rate=float(REPORT_RATE)) -> DataFrame:
    """Amounts converted with 32-bit float arithmetic, to compare with old stores."""
    df = transactions(spark, tables_dir).select(
        "amount", parse_amount_float32(F.col("amount")).alias("amount_f")
    )
    return df.where(F.col("amount_f").isNotNull()).withColumn(
        "amount_vnd", float32_vnd(F.col("amount_f"), rate)
    )


def transaction_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's date parts and their calendar date (null when impossible)."""
    df = transactions(spark, tables_dir)
    return df.select(
        "year", "month", "day",
        calendar_date(F.col("year"), F.col("month"), F.col("day")).alias("date"),
    )


def exclude_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.exclude_fraud(transactions(spark, tables_dir))


def exclude_online(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.exclude_online(transactions(spark, tables_dir))


def exclude_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.exclude_errors(transactions(spark, tables_dir))


def positive_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.positive_amounts(transactions(spark, tables_dir))


def project_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.project_processed(transactions(spark, tables_dir))


def classify_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction with its parsed amount and the first rule it fails."""
    return rules.classify(transactions(spark, tables_dir))


def clean_transactions(spark: SparkSession, tables_dir: str, rate=REPORT_RATE,
                       precision: str = "exact") -> DataFrame:
    """Accepted transactions as processed records priced in dong."""
    return rules.clean_transactions(transactions(spark, tables_dir), rate, precision)


def daily_stats(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    return stats.period_stats(clean_transactions(spark, tables_dir, rate), "day")


def monthly_stats(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    """Count and dong value of accepted transactions per calendar month."""
    return stats.period_stats(clean_transactions(spark, tables_dir, rate), "month")


def yearly_stats(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    return stats.period_stats(clean_transactions(spark, tables_dir, rate), "year")


def period_stats_all_grains(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    """Day, month and year statistics in one result, labelled by grain."""
    return stats.all_grain_stats(clean_transactions(spark, tables_dir, rate))


def status_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_counts_by_date(classify_transactions(spark, tables_dir))


def error_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.error_reason_counts(transactions(spark, tables_dir))


def label_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.label_value_report(transactions(spark, tables_dir))


def priced_accepted(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    """Accepted rows with all columns, ``amount_usd`` and ``amount_vnd``."""
    kept = rules.accepted(transactions(spark, tables_dir))
    return kept.withColumn("amount_vnd", exact_vnd(F.col("amount_usd"), rate))


def card_monthly_spend(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    """Dong spend and count per user, card and calendar month."""
    dated = stats.with_period(priced_accepted(spark, tables_dir, rate))
    return dated.groupBy("user_id", "card", "year", "month").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount_vnd").cast(T.DoubleType()).alias("total_vnd"),
    )


def top_merchants_monthly(spark: SparkSession, tables_dir: str, rate=REPORT_RATE,
                          n: int = 10) -> DataFrame:
    """The ten merchants with the most dong value in each calendar month."""
    dated = stats.with_period(clean_transactions(spark, tables_dir, rate)).where(
        F.col("year").isNotNull()
    )
    return reports.top_by_group(dated, ["year", "month"], "merchant_name", n)


def city_value_stats(spark: SparkSession, tables_dir: str, rate=REPORT_RATE) -> DataFrame:
    return reports.city_value_stats(clean_transactions(spark, tables_dir, rate))


def category_fraud_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_fraud_rates(classify_transactions(spark, tables_dir))

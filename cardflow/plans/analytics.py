"""Analytics over the transaction history: sketches, samples, per-card
activity, fraud rings, a fraud model, outliers and a volume forecast."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.dates import calendar_date
from cardflow.functions.money import parse_amount
from cardflow.operators import activity, graph, model, rules, sketches, stats
from cardflow.operators.stats import with_period
from cardflow.plans.transactions import REPORT_RATE, priced_accepted, transactions
from cardflow.schema import COLUMNS
from cardflow.sources.tables import read_table
from cardflow.sources.workspace import new_work_dir


def accepted_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = rules.accepted(transactions(spark, tables_dir))
    return kept.withColumn("date", calendar_date(F.col("year"), F.col("month"), F.col("day"))).where(
        F.col("date").isNotNull()
    )


def approx_distinct_cards_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cards (user and card) used per day."""
    df = accepted_dated(spark, tables_dir)
    out = sketches.approx_distinct(df, ["date"], sketches.composite_key("user_id", "card"))
    return out.select("date", F.col("distinct_count").cast(T.LongType()).alias("distinct_cards"))


def approx_amount_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of accepted dollar amounts per month."""
    df = accepted_dated(spark, tables_dir).withColumn("year", F.year("date")).withColumn("month", F.month("date"))
    return sketches.approx_quantiles(df, ["year", "month"], "amount_usd", [0.5, 0.95], ["p50_usd", "p95_usd"])


def heavy_merchants_approx(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Merchants taking at least ``share`` of accepted transactions."""
    return sketches.heavy_hitters(rules.accepted(transactions(spark, tables_dir)), "merchant_name", share)


DEFAULT_SAMPLE_FRACTIONS = {"accepted": 0.01, "fraud": 1.0}


def stratified_status_sample(spark: SparkSession, tables_dir: str, seed: int = 42,
                             fractions: dict | None = None, default_fraction: float = 0.1) -> DataFrame:
    """A reproducible review sample: 1% of accepted, all fraud, 10% of the rest."""
    classified = rules.classify(transactions(spark, tables_dir)).select(*COLUMNS, "status")
    return sketches.stratified_sample(classified, "status", fractions or DEFAULT_SAMPLE_FRACTIONS,
                                      default_fraction, seed)


def refunds_above_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards that were refunded more at a merchant than they had paid there, a sign of refund fraud."""
    amount = parse_amount(F.col("amount"))
    settled = transactions(spark, tables_dir).where(F.col("errors") == "").withColumn("amount_usd", amount)
    return activity.refunds_above_purchases(settled.where(F.col("amount_usd").isNotNull()))


def card_velocity_alerts(spark: SparkSession, tables_dir: str, span_minutes: int = 10,
                         threshold: int = 5) -> DataFrame:
    """Cards with at least five accepted transactions within ten minutes."""
    return activity.velocity_alerts(rules.accepted(transactions(spark, tables_dir)), span_minutes, threshold)


def watched_card_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watched cards with at least five accepted transactions within ten minutes."""
    return activity.velocity_alerts(rules.accepted(read_table(spark, tables_dir, "watched_txns")))


def cards_used_in_two_states(spark: SparkSession, tables_dir: str, span_minutes: int = 60) -> DataFrame:
    """Cards used in person in two states within an hour, as cloned cards are."""
    return activity.used_in_two_states(rules.accepted(transactions(spark, tables_dir)), span_minutes)


def common_purchase_points(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Merchants where cards were used in the month before their first fraud."""
    return activity.common_purchase_points(rules.classify(transactions(spark, tables_dir)), days)


def card_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each card's activity split into sessions at pauses over 30 minutes."""
    return activity.sessions(rules.classify(transactions(spark, tables_dir)), gap_minutes)


def fraud_merchant_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards and merchants linked by fraudulent transactions, as clusters."""
    df = transactions(spark, tables_dir).where(
        (F.col("is_fraud") == "Yes") & F.col("user_id").isNotNull() & F.col("card").isNotNull()
        & F.col("merchant_name").isNotNull()
    )
    edges = df.select(
        F.concat(F.lit("c:"), F.col("user_id"), F.lit("/"), F.col("card")).alias("src"),
        F.concat(F.lit("m:"), F.col("merchant_name")).alias("dst"),
    ).distinct()
    return graph.with_component_size(graph.connected_components(edges))


def fraud_risk_model(spark: SparkSession, tables_dir: str, split_date: str = "2024-01-01",
                     model_path: str | None = None) -> DataFrame:
    """Train on labelled rows dated before ``split_date``, score the rest.

    The fitted pipeline and the area under the ROC curve on the scored rows
    are saved under ``model_path``.
    """
    rows = model.labelled(transactions(spark, tables_dir))
    train_rows = rows.where(F.col("date") < F.lit(split_date).cast("date"))
    score_rows = rows.where(F.col("date") >= F.lit(split_date).cast("date"))
    fitted = model.train(train_rows)
    scored = model.score(fitted, score_rows).select(*COLUMNS, "label", "score")
    path = model_path or new_work_dir(spark, "fraud-model")
    fitted.write().overwrite().save(f"{path}/pipeline")
    auc = model.area_under_roc(scored)
    spark.createDataFrame([(json.dumps({"area_under_roc": auc}),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{path}/metrics")
    return scored.select(*COLUMNS, "score")


def user_amount_outliers(spark: SparkSession, tables_dir: str, sigmas: float = 4.0,
                         min_rows: int = 20) -> DataFrame:
    """Accepted transactions more than four standard deviations above the
    user's mean amount, for users with at least 20 accepted transactions."""
    kept = rules.accepted(transactions(spark, tables_dir))
    per_user = kept.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.col("amount_usd").cast(T.DoubleType())).alias("_mean"),
        F.stddev_pop(F.col("amount_usd").cast(T.DoubleType())).alias("_sd"),
    ).where(F.col("_n") >= min_rows)
    joined = kept.join(per_user, "user_id")
    amount = F.col("amount_usd").cast(T.DoubleType())
    flagged = joined.where((F.col("_sd") > 0) & (amount > F.col("_mean") + F.lit(sigmas) * F.col("_sd")))
    return flagged.select(
        "user_id", "card", "year", "month", "day", "time", "amount_usd",
        ((amount - F.col("_mean")) / F.col("_sd")).alias("z"),
    )


def daily_volume_forecast(spark: SparkSession, tables_dir: str, rate=REPORT_RATE,
                          weeks: int = 8, horizon_days: int = 7) -> DataFrame:
    """Next week's daily accepted count and dong value: for each of the
    ``horizon_days`` days after the last day with data, the mean of the same
    weekday over the last ``weeks`` weeks (days without transactions count
    as zero)."""
    daily = stats.period_stats(priced_accepted(spark, tables_dir, rate), "day").where(F.col("year").isNotNull())
    daily = daily.select(F.make_date("year", "month", "day").alias("date"), "txn_count", "total_vnd")
    last = daily.agg(F.max("date").alias("last_date")).withColumn("_k", F.lit(1))
    history = last.select(
        "_k", "last_date",
        F.explode(F.sequence(F.date_sub("last_date", weeks * 7 - 1), F.col("last_date"))).alias("date"),
    )
    filled = history.join(daily, "date", "left").fillna({"txn_count": 0, "total_vnd": 0.0})
    by_weekday = filled.groupBy(F.dayofweek("date").alias("_dow")).agg(
        F.avg("txn_count").alias("forecast_txn_count"), F.avg("total_vnd").alias("forecast_total_vnd")
    )
    future = last.select(F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days))).alias("date"))
    out = future.withColumn("_dow", F.dayofweek("date")).join(by_weekday, "_dow", "left")
    return out.select(
        "date",
        F.coalesce("forecast_txn_count", F.lit(0.0)).alias("forecast_txn_count"),
        F.coalesce("forecast_total_vnd", F.lit(0.0)).alias("forecast_total_vnd"),
    )

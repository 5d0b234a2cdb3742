"""Cleaning rules for transactions.

A transaction is kept when it is labelled exactly 'No' for fraud, was not an
online transaction, completed without an error and has a positive amount.
Comparisons are exact: case-sensitive and untrimmed, and a null field fails
every rule. Each rule is a separate DataFrame transform, and
:func:`classify` labels every row with the first rule it fails instead of
dropping it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.money import convert_exact, convert_float32, parse_amount, parse_amount_float32
from cardflow.schema import PROCESSED_TEXT_COLUMNS

NOT_FRAUD = "No"
ONLINE = "Online Transaction"

# Status labels, in the order the rules are checked.
STATUSES = ["malformed", "fraud", "online", "error", "bad_amount", "non_positive", "accepted"]


def is_not_fraud(is_fraud: Column | None = None) -> Column:
    return (F.col("is_fraud") if is_fraud is None else is_fraud) == NOT_FRAUD


def is_in_person(use_chip: Column | None = None) -> Column:
    return (F.col("use_chip") if use_chip is None else use_chip) != ONLINE


def is_without_error(errors: Column | None = None) -> Column:
    return (F.col("errors") if errors is None else errors) == ""


def exclude_fraud(df: DataFrame) -> DataFrame:
    """Keep rows labelled exactly 'No'; 'no', 'No ' and null are dropped."""
    return df.where(is_not_fraud())


def exclude_online(df: DataFrame) -> DataFrame:
    """Drop online transactions; any other non-null chip value passes."""
    return df.where(is_in_person())


def exclude_errors(df: DataFrame) -> DataFrame:
    """Keep rows whose error field is exactly empty."""
    return df.where(is_without_error())


def with_amount_usd(df: DataFrame) -> DataFrame:
    return df.withColumn("amount_usd", parse_amount(F.col("amount")))


def positive_amounts(df: DataFrame) -> DataFrame:
    """Keep rows whose amount parses to more than zero, adding ``amount_usd``."""
    return with_amount_usd(df).where(F.col("amount_usd") > 0)


def project_processed(df: DataFrame) -> DataFrame:
    """The seven text columns of a stored record, in store order."""
    return df.select(*PROCESSED_TEXT_COLUMNS)


def status(amount_usd: Column | None = None) -> Column:
    """The first rule a row fails, or 'accepted'."""
    amount_usd = F.col("amount_usd") if amount_usd is None else amount_usd
    return (
        F.when(
            F.col("is_fraud").isNull() | F.col("use_chip").isNull() | F.col("errors").isNull(),
            "malformed",
        )
        .when(~is_not_fraud(), "fraud")
        .when(~is_in_person(), "online")
        .when(~is_without_error(), "error")
        .when(amount_usd.isNull(), "bad_amount")
        .when(amount_usd <= 0, "non_positive")
        .otherwise("accepted")
    )


def classify(df: DataFrame) -> DataFrame:
    """Every row with ``amount_usd`` and ``status``; nothing is dropped."""
    return with_amount_usd(df).withColumn("status", status())


def accepted(df: DataFrame) -> DataFrame:
    """Rows that pass every rule, with ``amount_usd``.

    The rules run as plain predicates, so Catalyst pushes them into the
    scan and keeps the chain in one code-generated stage.
    """
    return positive_amounts(exclude_errors(exclude_online(exclude_fraud(df))))


def clean_transactions(df: DataFrame, rate, precision: str = "exact") -> DataFrame:
    """Keep accepted transactions and price them in dong: the processed record.

    ``precision='exact'`` gives DECIMAL(24,2) rounded half-up;
    ``precision='float32'`` reproduces the float arithmetic of stored
    history (a float amount, so sub-cent and NaN amounts behave as there).
    """
    if precision == "exact":
        kept = accepted(df)
        return kept.select(
            *PROCESSED_TEXT_COLUMNS,
            convert_exact(F.col("amount_usd"), rate).alias("amount_vnd"),
        )
    if precision == "float32":
        amount_f = parse_amount_float32(F.col("amount"))
        kept = exclude_errors(exclude_online(exclude_fraud(df))).withColumn("amount_f", amount_f)
        kept = kept.where(F.col("amount_f").isNotNull() & (F.col("amount_f") > 0))
        return kept.select(
            *PROCESSED_TEXT_COLUMNS,
            convert_float32(F.col("amount_f"), rate).alias("amount_vnd"),
        )
    raise ValueError(f"precision must be 'exact' or 'float32', not {precision!r}")



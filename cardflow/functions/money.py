"""Dollar amount parsing and dollar-to-dong conversion.

Two arithmetic modes exist. ``exact`` (the default) reads the amount as a
decimal rounded half-up to cents and multiplies decimals, rounding the product
half-up to two places. ``float32`` reproduces values stored by older jobs that
read the amount as a 32-bit float, multiplied by a double rate and rounded the
product back to a 32-bit float.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import RATE_TYPE, USD_TYPE, VND_TYPE

# A plain decimal number: optional sign, digits with an optional fraction.
# Commas, exponents, letters and the words NaN or Infinity are not amounts.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def strip_dollar(amount: Column) -> Column:
    """Remove every '$' from the amount text."""
    return F.replace(amount, F.lit("$"), F.lit(""))


def parse_amount(amount: Column) -> Column:
    """Dollar text to DECIMAL(12,2), rounded half-up; anything unreadable is null.

    '$134.09' -> 134.09, '$$5' -> 5.00, '$-77.00' -> -77.00, '$0.004' -> 0.00,
    '$1,234.50', 'n/a', 'NaN', '' and null -> null.
    """
    text = strip_dollar(amount)
    return F.when(
        text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(USD_TYPE)
    )


def parse_amount_float32(amount: Column) -> Column:
    """Dollar text to a 32-bit float, as older jobs read it.

    Unlike :func:`parse_amount` this keeps 'NaN', 'Infinity' and sub-cent
    values such as '0.004'.
    """
    return strip_dollar(amount).try_cast(T.FloatType())


def rate_literal(rate) -> Column:
    """A rate given as a number or text, as DECIMAL(18,6)."""
    if isinstance(rate, Column):
        return rate.cast(RATE_TYPE)
    return F.lit(Decimal(str(rate))).cast(RATE_TYPE)


def convert_exact(amount_usd: Column, rate) -> Column:
    """Dollars times rate, exact, rounded half-up to DECIMAL(24,2)."""
    return (amount_usd.cast(USD_TYPE) * rate_literal(rate)).cast(VND_TYPE)


def convert_float32(amount_f: Column, rate) -> Column:
    """The double product of a float amount and a double rate, as a float."""
    rate_col = rate.cast(T.DoubleType()) if isinstance(rate, Column) else F.lit(float(rate))
    return (amount_f.cast(T.DoubleType()) * rate_col).cast(T.FloatType())

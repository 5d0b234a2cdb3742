"""Small helpers for expressions and joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def same_text(a: str, b: str) -> Column:
    """Whether the rows aliased ``a`` and ``b`` have one ``doc_id`` (or none) and one ``code``, the hash of their text."""
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.code") == F.col(f"{b}.code"))


def sent_if_small(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, which are written, marked to go to every executor in a join if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.count() <= most else rows

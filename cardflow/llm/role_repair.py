"""Repair of conversations whose turns are blank, repeated, cut off or spoken by the wrong role.

A sound conversation is empty, or has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. The cheapest edits that get there are found
by dynamic programming over four states: nothing yet, after the system turn, after a user
turn, after an assistant turn.

Turns that have the same role and fault are alike to it, so each run of them is one symbol
with a length. The costs of one symbol form a 4 x 4 min-plus matrix; its binary powers are
kept and carry the costs across a run of any length in a few steps. The edits are then
unrolled from the front, where ties go to the alphabetically first edit.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANKS = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 1, 2, 5, 5
NEVER = 1 << 60

# The state that a role leads to from each state, if it may follow there.
AFTER = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
# The role that is missing in each state.
WANTED = "uuau"
ENDS = (0, 2 * INSERT_COST, INSERT_COST, 0)

# What a row is to the repair: its role's initial (``-`` for any other), in upper case if the text is
# cut off (``_`` for any other); ``x`` if it has to go.
GONE = "x"

EDITS = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("turns", T.ArrayType(T.StructType([T.StructField("row", T.IntegerType()), T.StructField("role", T.StringType())])))])


def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """The edits of one row in a state: (edit, cost, next state)."""
    found = [(DELETE, DELETE_COST, state)]
    if symbol != GONE:
        extra = TRUNCATED_COST if symbol in "SUA_" else 0
        kept = AFTER.get(symbol.lower(), (None,) * 4)[state]
        if kept is not None:
            found.append((KEEP, KEEP_COST + extra, kept))
        found.append((REROLE, REROLE_COST + extra, AFTER[WANTED[state]][state]))
    return found


def _through(matrix: tuple, costs: tuple) -> tuple:
    return tuple(min(m + c for m, c in zip(row, costs)) for row in matrix)


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple:
    """The cheapest way from each state to each other through 2**k rows of one symbol."""
    if k:
        half = _power(symbol, k - 1)
        columns = [_through(half, column) for column in zip(*half)]
        return tuple(zip(*columns))
    rows = []
    for start in range(4):
        costs, state, paid = [NEVER] * 4, start, 0
        for _ in range(4):  # insertions before the row; a fourth would only repeat a state
            for _, cost, after in _choices(symbol, state):
                costs[after] = min(costs[after], paid + cost)
            state, paid = AFTER[WANTED[state]][state], paid + INSERT_COST
        rows.append(tuple(costs))
    return tuple(rows)


def _before(symbol: str, length: int, costs: tuple) -> tuple:
    """The cost from each state before a run to the end, given that after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            costs = _through(_power(symbol, k), costs)
    return costs


def cheapest_edits(symbols: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """The cost, the edits' initials, and the turns that remain: (row, new role), without row if inserted."""
    runs = [(symbol, len(list(rows))) for symbol, rows in groupby(symbols)]
    after = [ENDS]
    for symbol, length in reversed(runs):
        after.append(_before(symbol, length, after[-1]))
    cost = after.pop()[0]

    audit, turns, state, row = [], [], 0, 0

    def insert() -> None:
        nonlocal state
        role = WANTED[state]
        audit.append(INSERT)
        turns.append((None, role))
        state = AFTER[role][state]

    for symbol, length in runs:
        left = [after.pop()]  # the costs after each row of this run, the last row's first
        for _ in range(length):
            left.append(_through(_power(symbol, 0), left[-1]))
        now = left.pop()
        while left:
            following = left.pop()
            while True:
                edits = [(edit, to) for edit, paid, to in _choices(symbol, state) if paid + following[to] == now[state]]
                if INSERT_COST + now[AFTER[WANTED[state]][state]] == now[state]:
                    edits.append((INSERT, None))
                edit, to = min(edits, key=lambda e: e[0])
                if edit != INSERT:
                    break
                insert()
            if edit != DELETE:
                turns.append((row, WANTED[state] if edit == REROLE else None))
            audit.append(edit)
            state, now, row = to, following, row + 1
    while ENDS[state]:
        insert()
    return cost, "".join(audit), turns


@F.pandas_udf(EDITS)
def _edits(symbols: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([
        (cost, audit, [{"row": row, "role": role} for row, role in turns])
        for cost, audit, turns in map(cheapest_edits, symbols)], columns=["cost", "audit", "turns"])


def faults(role: Column, text: Column, repeated: Column) -> Column:
    """The first fault of a turn, or null: 'blank', 'duplicate' of an earlier turn, or 'truncated' before its end mark."""
    said = F.rtrim(text, F.lit(BLANKS))
    return (F.when(said == "", "blank").when(repeated, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation in ``turns`` (conv_id, turn, role, text): its faults and the cheapest repair.

    Columns: conv_id; ``gaps``, the turn numbers missing between the first and the last; ``blank``, ``duplicate``
    and ``truncated`` turns, each counted under its first fault; ``illegal``, neighbours whose roles may not
    follow each other; ``cost``; ``audit``, the initials of the edits (keep, rerole, delete, insert) in order;
    ``repaired``, the turns that result.

    Turns go by ``turn``, nulls first, then by role and text. A null role or text counts as one space: a role
    without a place in a conversation, a blank text. Equal rows are duplicates of the first. Texts stay in Spark;
    Python sees one character for each turn.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    # One shuffle, by conversation, serves both the search for repeated turns and the grouping.
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy("turn")
    rows = rows.withColumn("fault", faults(F.col("role"), F.col("text"), F.row_number().over(same) > 1))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), GONE)
              .when(F.col("fault") == "truncated", F.translate(initial, "sua-", "SUA_")).otherwise(initial))
    order = [F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text"]

    def count(fault: str) -> Column:
        return F.count(F.when(F.col("fault") == fault, 1)).alias(fault)

    whole = rows.withColumn("initial", initial).withColumn("symbol", symbol).groupBy("conv_id").agg(
        *map(count, ("blank", "duplicate", "truncated")), F.max("turn").alias("last"), F.min("turn").alias("first"),
        F.array_sort(F.collect_list(F.struct(*order, "fault", "initial", "symbol"))).alias("rows"))
    whole = whole.withColumn("edits", _edits(F.array_join("rows.symbol", "")))
    size = F.size("rows")
    pairs = F.zip_with(F.slice("rows.initial", 1, size - 1), F.slice("rows.initial", 2, size), lambda a, b: F.concat(a, b))
    numbers = F.size(F.array_distinct(F.array_compact("rows.turn")))

    def result(turn: Column) -> Column:
        old = F.get("rows", turn["row"])
        role = F.when(turn["role"] == "u", "user").when(turn["role"] == "a", "assistant").otherwise(old["role"])
        return F.struct(role.alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return whole.select(
        "conv_id", F.coalesce(F.col("last") - F.col("first") + 1 - numbers, F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        "edits.cost", "edits.audit", F.transform("edits.turns", result).alias("repaired"))

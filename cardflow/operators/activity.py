"""Per-card activity over time: velocity alerts and sessions.

One user can make a large share of all transactions, so nothing here groups
or sorts a card's raw rows. Rows are first counted per (card, minute); a
card has at most one such row per minute of the calendar, whatever its
volume. Velocity windows are found by a self-join on 10-minute buckets, and
sessions by one window over a card's minute rows. A null card is a card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.dates import calendar_date, event_time
from cardflow.operators.scan import running_aggregates
from cardflow.sources.workspace import written

CARD = ["user_id", "card"]


def with_event_minute(df: DataFrame) -> DataFrame:
    """Rows with a valid date and time, with ``minute`` since the epoch."""
    date = calendar_date(F.col("year"), F.col("month"), F.col("day"))
    t = event_time(date, F.col("time"))
    return df.withColumn("_t", t).where(F.col("_t").isNotNull()).withColumn(
        "minute", F.floor(F.unix_micros(F.col("_t").cast(T.TimestampType())) / F.lit(60_000_000)).cast("long")
    ).drop("_t")


def minute_to_ts(col):
    return F.timestamp_micros(col * F.lit(60_000_000)).cast(T.TimestampType())


def trailing(events: DataFrame, span_minutes: int) -> DataFrame:
    """For every (card, minute) of ``events``, the events of that card in [minute - span, minute].

    Events keep their columns, but ``minute`` is that of the window's end.
    """
    bucket = F.floor(F.col("minute") / span_minutes)
    ends = events.select(*CARD, "minute").distinct().withColumn("bucket", bucket).alias("w")
    # What a window may need comes from its own bucket or the one before.
    near = events.withColumn("bucket", F.explode(F.array(bucket, bucket + 1))).alias("e")
    within = (F.col("w.bucket") == F.col("e.bucket")) & F.col("e.minute").between(
        F.col("w.minute") - span_minutes, F.col("w.minute"))
    for c in CARD:
        within = within & F.col(f"w.{c}").eqNullSafe(F.col(f"e.{c}"))
    payload = [F.col(f"e.{c}") for c in events.columns if c not in (*CARD, "minute")]
    return ends.join(near, within).select(*[F.col(f"w.{c}") for c in (*CARD, "minute")], *payload)


def velocity_alerts(accepted: DataFrame, span_minutes: int = 10, threshold: int = 5) -> DataFrame:
    """(card, t) where the card has at least ``threshold`` accepted rows in
    [t - span, t], counting identical rows each."""
    per_minute = with_event_minute(accepted).groupBy(*CARD, "minute").agg(F.count(F.lit(1)).alias("n"))
    counted = trailing(per_minute, span_minutes).groupBy(*CARD, "minute").agg(F.sum("n").alias("txn_count"))
    return counted.where(F.col("txn_count") >= threshold).select(
        *CARD, minute_to_ts(F.col("minute")).alias("at"), "txn_count"
    )


def used_in_two_states(accepted: DataFrame, span_minutes: int = 60) -> DataFrame:
    """(card, t) where the card was used in at least two states in [t - span, t], and which."""
    used = with_event_minute(accepted.where(F.col("merchant_state") != "")).select(
        *CARD, "minute", "merchant_state").distinct()
    seen = trailing(used, span_minutes).groupBy(*CARD, "minute").agg(
        F.array_sort(F.collect_set("merchant_state")).alias("states"))
    return seen.where(F.size("states") >= 2).select(
        *CARD, minute_to_ts(F.col("minute")).alias("at"), F.size("states").cast("long").alias("state_count"),
        F.array_join("states", ",").alias("states"))


def refunds_above_purchases(settled: DataFrame) -> DataFrame:
    """(card, merchant, t) where a card got a refund at t and has by then been refunded more there than it paid.

    ``settled`` are transactions without errors, with ``amount_usd``. Running sums go over one row per minute.
    """
    spent = F.greatest("amount_usd", F.lit(0))
    per_minute = with_event_minute(settled).groupBy(*CARD, "merchant_name", "minute").agg(
        F.sum(spent).alias("spent"), F.sum(spent - F.col("amount_usd")).alias("returned"))
    # The running sums go over these rows twice; dates and amounts are read only once.
    totals = running_aggregates(written(per_minute, "card-minutes"), [*CARD, "merchant_name"], "minute",
                                {"spent": "paid_usd", "returned": "refunded_usd"})
    return totals.where((F.col("returned") > 0) & (F.col("refunded_usd") > F.col("paid_usd"))).select(
        *CARD, "merchant_name", minute_to_ts(F.col("minute")).alias("at"),
        *[F.col(c).cast("decimal(22,2)").alias(c) for c in ("paid_usd", "refunded_usd")])


def common_purchase_points(classified: DataFrame, days: int = 30) -> DataFrame:
    """Merchants where cards were used within ``days`` days before the day of their first fraud.

    ``cards`` counts all cards with an accepted transaction there. A null merchant is one merchant.
    """
    dated = classified.withColumn("date", calendar_date(F.col("year"), F.col("month"), F.col("day"))).where(
        F.col("date").isNotNull())
    fraud = dated.where(F.col("is_fraud") == "Yes").groupBy(*CARD).agg(F.min("date").alias("first_fraud")).alias("f")
    visits = dated.where(F.col("status") == "accepted").select(*CARD, "merchant_name", "date").distinct().alias("v")
    same_card = F.col("v.user_id").eqNullSafe(F.col("f.user_id")) & F.col("v.card").eqNullSafe(F.col("f.card"))
    before = F.date_diff(F.col("first_fraud"), F.col("date"))
    cards = visits.join(fraud, same_card, "left").groupBy("v.user_id", "v.card", "merchant_name").agg(
        F.max(F.coalesce(before.between(1, days), F.lit(False)).cast("int")).alias("exposed"))
    return cards.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("cards"), F.sum("exposed").alias("exposed_cards")
    ).where("exposed_cards > 0").withColumn("exposed_share", F.col("exposed_cards") / F.col("cards"))


def sessions(classified: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """A card's rows split into sessions wherever activity pauses for more
    than ``gap_minutes``."""
    per_minute = with_event_minute(classified).groupBy(*CARD, "minute").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == "accepted", 1)).alias("a")
    )
    in_order = Window.partitionBy(*CARD).orderBy("minute")
    pause = F.col("minute") - F.lag("minute").over(in_order)
    starts = per_minute.withColumn("_start", F.when(pause <= gap_minutes, 0).otherwise(1))
    numbered = starts.withColumn("_session", F.sum("_start").over(in_order))
    return numbered.groupBy(*CARD, "_session").agg(
        minute_to_ts(F.min("minute")).alias("session_start"),
        minute_to_ts(F.max("minute")).alias("session_end"),
        F.sum("n").alias("txn_count"),
        F.sum("a").alias("accepted_count"),
    ).drop("_session")

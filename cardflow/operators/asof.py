"""As-of join: attach to each left row the latest right row at or before it.

Spark has no native as-of join. This one is an equi-join on time buckets, so that
no step sorts or groups all rows in one task and the left side is read once:

1. Each right row is valid from its own key to the next right row's key. Within a
   bucket of time that is a window over the bucket's rows; the last row of a bucket is
   followed by the first of the next bucket that has any, found on a table with one row
   per bucket.
2. The right row is repeated for every bucket in which it is still valid. These are as
   many rows as the right side has, and one for each bucket of its time span.
3. A left row looks up the one interval that holds it in its own bucket. Left rows later
   than all buckets take the last right row.

Keys are Spark structs compared field by field, so ties on time can be
broken by a second field (for example the larger fetch id wins).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_position(ts: Column) -> Column:
    """Microseconds since the epoch, the position used to bucket timestamps."""
    return F.unix_micros(ts.cast("timestamp"))


def asof_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: Column,
    right_key: Column,
    left_pos: Column,
    right_pos: Column,
    payload: list[str],
    bucket_width: int,
) -> DataFrame:
    """Left rows with ``payload`` columns of the latest right row whose key is
    at or before the left key (null when none).

    ``left_key`` and ``right_key`` must be comparable (same struct shape);
    ``left_pos``/``right_pos`` are numbers, monotone in the keys, that are
    cut into buckets of ``bucket_width``. Every left row is returned once.
    """
    r = right.select(
        right_key.alias("_rk"), F.floor(right_pos / F.lit(bucket_width)).alias("_b"),
        F.struct(*payload).alias("_hit")).dropDuplicates(["_rk"])
    later = Window.orderBy("_b")
    buckets = r.groupBy("_b").agg(F.min("_rk").alias("_first")).select(
        "_b", F.lead("_first").over(later).alias("_next_first"), F.lead("_b").over(later).alias("_next_b"))
    following = F.lead("_rk").over(Window.partitionBy("_b").orderBy("_rk"))
    valid = r.withColumn("_next", following).join(buckets, "_b").select(
        "_b", "_rk", "_hit", F.coalesce("_next", "_next_first").alias("_next"),
        F.when(F.col("_next").isNotNull(), F.col("_b")).otherwise(F.col("_next_b")).alias("_until"))
    intervals = valid.withColumn("_in", F.explode(F.sequence("_b", F.coalesce("_until", "_b"))))
    last = valid.where(F.col("_next").isNull()).select(
        F.lit(1).alias("_one"), F.col("_b").alias("_last_b"), F.col("_hit").alias("_last_hit"))

    l = left.withColumns({"_lk": left_key, "_lb": F.floor(left_pos / F.lit(bucket_width)), "_l1": F.lit(1)})
    held = (F.col("_lb") == F.col("_in")) & (F.col("_rk") <= F.col("_lk")) & (F.col("_next").isNull() | (F.col("_lk") < F.col("_next")))
    found = l.join(intervals.drop("_b", "_until"), held, "left").join(  # the last right row is one row
        F.broadcast(last), (F.col("_l1") == F.col("_one")) & (F.col("_lb") > F.col("_last_b")), "left")
    chosen = F.coalesce("_hit", "_last_hit")
    return found.select(*[l[c] for c in left.columns], *[chosen.getField(c).alias(c) for c in payload])

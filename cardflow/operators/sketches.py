"""Approximate aggregates that merge across tasks: distinct counts,
quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.schema import USD_TYPE

# Separator that cannot occur in the text parts of a composite key.
KEY_SEPARATOR = "\u0000"


def composite_key(*cols: str) -> Column:
    return F.concat_ws(KEY_SEPARATOR, *[F.coalesce(F.col(c), F.lit("")) for c in cols])


def approx_distinct(df: DataFrame, group: list[str], key: Column, lg_k: int = 12) -> DataFrame:
    """Approximate distinct keys per group with an HLL sketch.

    Each task builds a small sketch per group; sketches are merged after the
    shuffle, so no group's raw keys are gathered. With ``lg_k=12`` counts
    under a few hundred are exact and larger ones within about 2%.
    """
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("distinct_count")
    )


def approx_quantiles(df: DataFrame, group: list[str], value: str, probs: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each is a value of the group whose
    rank is within ``1/accuracy`` of the exact rank (Greenwald-Khanna)."""
    q = F.percentile_approx(F.col(value), probs, accuracy)
    out = df.groupBy(*group).agg(q.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].cast(USD_TYPE).alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their counts.

    One scan: per-task partial counts are merged per item by the hash
    aggregate, so counts are exact; the total comes from the aggregated
    table (one row per item) and joins back as a single row.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count").alias("_total")).withColumn("_k", F.lit(1))
    keyed = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return keyed.where(F.col("est_count") >= F.col("_total") * F.lit(share)).select(item, "est_count")


def stratified_sample(df: DataFrame, stratum: str, fractions: dict[str, float], default: float,
                      seed: int) -> DataFrame:
    """Each row kept independently with its stratum's fraction (Bernoulli).

    The draw is a hash of the row, the seed and the row's number among
    identical ones, so the same rows and seed give the same sample however
    the files are split.
    """
    fraction = F.lit(default).cast(T.DoubleType())
    for k, v in fractions.items():
        fraction = F.when(F.col(stratum) == k, F.lit(float(v))).otherwise(fraction)
    drawn = df.withColumn("_row", F.xxhash64(F.lit(seed), *[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in df.columns]))
    alike = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    draw = F.pmod(F.xxhash64("_row", alike), F.lit(1 << 30)) / F.lit(1 << 30)
    return drawn.withColumn("_draw", draw).where(F.col("_draw") < fraction).drop("_row", "_draw")

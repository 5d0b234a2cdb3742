"""Micro-batches of the storing stream rebuilt from its checkpoint.

The checkpoint records, per batch and partition, the offset range each
attempt read. Committed ranges say exactly which records each batch stored,
and the rate fetched before each batch's trigger says how it priced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import messages as msg
from cardflow.functions.money import convert_exact
from cardflow.operators import rules
from cardflow.operators.asof import asof_join
from cardflow.operators.checkpoint import committed, runs
from cardflow.operators.rates import extract_rates, known_rate_asof, rate_asof
from cardflow.schema import PROCESSED_TEXT_COLUMNS

#: Ranges are cut into about this many blocks each.
BLOCKS = 4


def committed_ranges(commits: DataFrame, run_id: str | None = None) -> DataFrame:
    """(run_id, batch_id, partition, start_offset, end_offset, trigger_at) of
    committed attempts; a replayed batch's failed attempt is ignored."""
    return committed(runs(commits, run_id)).select(
        "run_id", "batch_id", "partition", "start_offset", "end_offset", "trigger_at"
    ).dropDuplicates(["run_id", "batch_id", "partition", "start_offset", "end_offset"])


def records_in_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records tagged with every batch whose range holds their offset.

    Ranges are cut into blocks of offsets, so a record only meets the ranges of
    its own block. Blocks are sized by the usual length of a range: their number
    grows with the ranges, not with the records in them. An empty range holds no
    record; a record in two ranges appears once for each.
    """
    filled = ranges.where(F.col("end_offset") > F.col("start_offset"))
    usual = filled.agg(F.percentile_approx(F.col("end_offset") - F.col("start_offset"), 0.5)).first()[0] or 1
    size = max(usual // BLOCKS, 1)
    last = F.floor((F.col("end_offset") - 1) / size)
    blocks = filled.select(
        F.col("partition").alias("_partition"), "start_offset", "end_offset", "batch_id", "run_id", "trigger_at",
        F.explode(F.sequence(F.floor(F.col("start_offset") / size), last)).alias("_block"),
    )
    held = (
        (F.col("partition") == F.col("_partition")) & (F.floor(F.col("offset") / size) == F.col("_block"))
        & (F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset"))
    )
    return records.join(blocks, held).drop("_partition", "_block", "start_offset")


def batch_rates(ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """Per batch: its trigger time and the latest valid rate fetched by then."""
    batches = ranges.groupBy("run_id", "batch_id").agg(F.min("trigger_at").alias("trigger_at"))
    return rate_asof(batches, "trigger_at", pages)


def replay(records: DataFrame, commits: DataFrame, pages: DataFrame,
           run_id: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(priced rows of committed batches, batches skipped for lack of a rate).

    Rows carry run_id, batch_id, partition, offset and the processed columns.
    """
    ranges = committed_ranges(commits, run_id)
    rates = batch_rates(ranges, pages).select("run_id", "batch_id", "rate")
    tagged = records_in_ranges(records.select("partition", "offset", "value"), ranges)
    parsed = msg.parse_messages(tagged, ["run_id", "batch_id", "partition", "offset"])
    kept = rules.accepted(parsed).join(rates, ["run_id", "batch_id"], "left")
    priced = kept.where(F.col("rate").isNotNull()).select(
        "run_id", "batch_id", "partition", "offset", *PROCESSED_TEXT_COLUMNS,
        convert_exact(F.col("amount_usd"), F.col("rate")).alias("amount_vnd"),
    )
    skipped = rates.where(F.col("rate").isNull()).select("run_id", "batch_id")
    return priced, skipped


def audit(records: DataFrame, commits: DataFrame, pages: DataFrame) -> DataFrame:
    """What became of the records of every committed batch: their number by status, and the value stored.

    A batch is priced with the latest valid rate fetched by its last committed trigger; without one its
    value is null. A batch that read nothing has a row of zeros.
    """
    batch = ["run_id", "batch_id"]
    done = committed(commits)
    rates = rate_asof(done.groupBy(*batch).agg(F.max("trigger_at").alias("trigger_at")), "trigger_at", pages).select(
        *batch, F.col("rate").cast("decimal(18,6)").alias("rate"))
    place = [*batch, "topic", "partition", "offset"]
    tagged = records_in_ranges(records.select("topic", "partition", "offset", "value"), done)
    # A record that two ranges of one batch hold was still read once.
    judged = rules.classify(msg.parse_messages(tagged, place)).select(*place, "status", "amount_usd").dropDuplicates(place)
    vnd = F.when(F.col("status") == "accepted", convert_exact(F.col("amount_usd"), F.col("rate")))
    counts = judged.join(rates, batch).groupBy(*batch).agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col("status") == s).alias(s) for s in rules.STATUSES],
        F.sum(vnd).alias("total_vnd"))
    zero = F.lit(0).cast("long")
    total = F.when(F.col("rate").isNotNull(), F.coalesce("total_vnd", zero.cast("decimal(34,2)"))).cast("decimal(34,2)")
    return rates.join(counts, batch, "left").select(
        *batch, *[F.coalesce(c, zero).alias(c) for c in ("records", *rules.STATUSES)], "rate", total.alias("total_vnd"))


def lost_batches(ranges: DataFrame, pages: DataFrame) -> DataFrame:
    """Committed batches that stored nothing, as the last fetch by their trigger gave no rate.

    ``rate`` is that of the first fetch after the trigger that gave one, null if there is none yet.
    """
    batches = ranges.groupBy("run_id", "batch_id").agg(F.max("trigger_at").alias("trigger_at"))
    fetches = extract_rates(pages)
    last = known_rate_asof(batches, "trigger_at", fetches)
    lost = last.where(F.col("rate").isNull()).select("run_id", "batch_id", "trigger_at")
    # Backwards in time, the first fetch after the trigger is the last one before it.
    at, fetched = F.unix_micros("trigger_at"), F.unix_micros("fetched_at")
    return asof_join(
        lost, fetches.where(F.col("rate").isNotNull()),
        left_key=F.struct((-at - 1).alias("t"), F.lit(2**63 - 1).alias("i")), left_pos=-at - 1,
        right_key=F.struct((-fetched).alias("t"), (-F.col("fetch_id")).alias("i")), right_pos=-fetched,
        payload=["rate"], bucket_width=3_600_000_000)


def recovered(records: DataFrame, ranges: DataFrame, lost: DataFrame) -> DataFrame:
    """Accepted records that only ``lost`` batches read, priced with the batches' ``rate``; those without one wait.

    A record that several of them read comes with the first.
    """
    batch = ["run_id", "batch_id"]
    priced = lost.where(F.col("rate").isNotNull()).select(*batch, "rate")
    read = records_in_ranges(records.select("partition", "offset", "value"), ranges.join(priced.select(*batch), batch, "left_semi"))
    stored = records_in_ranges(read.select("partition", "offset"), ranges.join(lost.select(*batch), batch, "left_anti"))
    read = read.join(stored.select("partition", "offset"), ["partition", "offset"], "left_anti")
    first = read.groupBy("partition", "offset").agg(F.min_by(F.struct(*batch, "value"), "batch_id").alias("first"))
    parsed = msg.parse_messages(first.select("partition", "offset", "first.*"), [*batch, "partition", "offset"])
    return rules.accepted(parsed).join(priced, batch).select(
        *batch, "partition", "offset", *PROCESSED_TEXT_COLUMNS, convert_exact(F.col("amount_usd"), F.col("rate")).alias("amount_vnd"))

"""Per-batch transforms shared by the streaming jobs and their batch replays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import messages as msg
from cardflow.functions.money import convert_exact
from cardflow.operators import rates, rules
from cardflow.schema import PROCESSED_TEXT_COLUMNS


def kept_records(records: DataFrame, keep=("partition", "offset", "timestamp")) -> DataFrame:
    """Topic records that pass every cleaning rule, with ``amount_usd``."""
    return rules.accepted(msg.parse_messages(records, list(keep)))


def priced_at_send_time(records: DataFrame, known_rates: DataFrame) -> DataFrame:
    """Kept records priced with the latest rate fetched by their send time.

    ``known_rates`` has fetch_id, fetched_at and rate. Records with no earlier
    rate keep a null rate and amount.
    """
    priced = rates.known_rate_asof(kept_records(records), "timestamp", known_rates)
    return priced.select(
        "partition", "offset", "timestamp", "fetch_id", "rate", *PROCESSED_TEXT_COLUMNS,
        convert_exact(F.col("amount_usd"), F.col("rate")).alias("amount_vnd"),
    )

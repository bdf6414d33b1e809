"""Aggregations of stage rows.

All measures are plain sums (or counts), so Spark aggregates them partially on
the map side before the shuffle: a hot key (one campaign, or the group of
events with a NULL auction id) collapses to one row per map task and never
lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.config import Experiment
from adfunnel.functions.columns import capped_micros, label_of_hour, squared_capped_units
from adfunnel.schemas import DIMS, MEASURE_TYPES

STAGE_KEYS = ["dt"] + DIMS
AUCTION_KEYS = ["dt", "auction_id"] + DIMS
D7_MEASURES = ["target_events_d7", "customer_revenue_micros_d7", "target_events_first_d7"]


def with_hour_labels(df: DataFrame) -> DataFrame:
    """Format a numeric ``impression_at`` (hour number) as its label."""
    if df.schema["impression_at"].dataType.simpleString() == "string":
        return df
    return df.withColumn("impression_at", label_of_hour("impression_at"))


def sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """SUM of each measure per key; NULLs are skipped, NULL only if all are NULL,
    NULL keys group together."""
    return df.groupBy(*keys).agg(
        *[F.sum(m).cast(MEASURE_TYPES.get(m, "double")).alias(m) for m in measures]
    )


def estimated_bids(bid_rows: DataFrame) -> DataFrame:
    """Horvitz-Thompson estimate of unsampled bids: sum of 1 / sample_rate."""
    return sum_by(bid_rows, STAGE_KEYS, ["bids"])


def delivery_totals(impression_rows: DataFrame) -> DataFrame:
    return impression_rows.groupBy(*STAGE_KEYS).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum("spend_micros").alias("spend_micros"),
        F.sum("revenue_micros").alias("revenue_micros"),
    )


def expected_conversions(impression_rows: DataFrame) -> DataFrame:
    return sum_by(impression_rows, STAGE_KEYS, ["expected_val"])


def net_revenue_totals(impression_rows: DataFrame) -> DataFrame:
    return sum_by(impression_rows, STAGE_KEYS, ["aovx_nr_micros"])


def install_counts(install_rows: DataFrame) -> DataFrame:
    return install_rows.groupBy(*STAGE_KEYS).agg(F.count(F.lit(1)).alias("installs"))


def per_auction_outcomes(event_measure_rows: DataFrame) -> DataFrame:
    """Seven-day measures per arrival hour, auction and dimensions: the grain
    at which revenue is capped. NULL auction ids with equal keys share a row."""
    return sum_by(event_measure_rows, AUCTION_KEYS, D7_MEASURES)


def capped_auction_rows(per_auction: DataFrame, exp: Experiment, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-auction rows with the capped revenue and its square (currency units)."""
    r = F.col("customer_revenue_micros_d7")
    return per_auction.select(
        *keep, *STAGE_KEYS, *D7_MEASURES,
        capped_micros(r, exp.revenue_cap_micros).alias("capped_customer_revenue_micros_d7"),
        squared_capped_units(r, exp.revenue_cap_micros).alias("squared_capped_customer_revenue_d7"),
    )


def capped_auction_revenue(per_auction: DataFrame, exp: Experiment) -> DataFrame:
    return sum_by(capped_auction_rows(per_auction, exp), STAGE_KEYS,
                  ["capped_customer_revenue_micros_d7", "squared_capped_customer_revenue_d7"])


def downfunnel_totals(per_auction: DataFrame, exp: Experiment) -> DataFrame:
    return sum_by(capped_auction_rows(per_auction, exp), STAGE_KEYS,
                  D7_MEASURES + ["capped_customer_revenue_micros_d7",
                                 "squared_capped_customer_revenue_d7"])

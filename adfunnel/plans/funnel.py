"""The hourly experiment funnel.

Plan: the four logs are read for the requested arrival hours, each expanded
into one row per experiment assignment and classified into the 18 reporting
dimensions. Bids, impressions and installs keep row-level measures; in-app
events are first summed per auction and hour (the grain of the revenue cap),
then capped. All four are stacked and summed **once** per arrival hour and
dimension set -- Spark does the map-side partial sum for every stage in the
same stage, so the plan has one shuffle for the funnel plus one for the
per-auction sums. Names are looked up after aggregation, when the table is
small, by broadcasting the dimension tables behind a size check.

Every grouping includes the arrival hour ``dt``, so a run over many hours
equals the union of hour-by-hour runs.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.functions.columns import capped_micros, squared_capped_units
from adfunnel.operators import aggregates as agg
from adfunnel.operators import stages
from adfunnel.operators.joins import Lookup, lookup_all
from adfunnel.schemas import DIMS, FACT_COLUMNS, LOG_ID_COLUMNS, MEASURE_TYPES, MEASURES
from adfunnel.sources.fact_store import by_partition
from adfunnel.sources.tables import read_log, read_table


def funnel_stage_rows(logs: dict[str, DataFrame], exp: Experiment, label_numbers: bool = False) -> DataFrame:
    """Rows of all four stages with the 12 measures each (zeros where a stage
    does not own a measure), ready to be summed per ``dt`` and ``DIMS``.
    ``impression_at`` is the hour number here; labels are formatted after
    aggregation. With ``label_numbers`` so are those of ``stages.fixed_labels``."""
    bids = stages.bid_rows(logs["bid_log"], exp, hour_numbers=True)
    imps = stages.impression_rows(logs["impression_log"], exp, hour_numbers=True)
    insts = stages.install_rows(logs["install_log"], exp, hour_numbers=True)
    measured = stages.event_measures(stages.resolved_events(logs["app_event_log"], exp, hour_numbers=True), exp)
    if label_numbers:
        bids, imps, insts, measured = (stages.number_labels(df, exp) for df in (bids, imps, insts, measured))
    events = agg.capped_auction_rows(agg.per_auction_outcomes(measured), exp)

    def shape(df: DataFrame, owned: list[str]) -> DataFrame:
        return df.select("dt", *DIMS, *stages.zero_measures({m: df[m] for m in owned}))

    parts = [
        shape(bids, ["bids"]),
        shape(imps, ["impressions", "spend_micros", "revenue_micros", "expected_val",
                     "aovx_nr_micros"]),
        shape(insts, ["installs"]),
        shape(events, ["target_events_d7", "customer_revenue_micros_d7", "target_events_first_d7",
                       "capped_customer_revenue_micros_d7", "squared_capped_customer_revenue_d7"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# What can be summed row by row; the capped measures follow from sums per auction.
ADDITIVE = [m for m in MEASURES if "capped" not in m]


def measured_rows(logs: dict[str, DataFrame], exp: Experiment) -> DataFrame:
    """One row for each log row and experiment assignment: ``dt``, ``auction_id``
    (of in-app events only), the dimensions and ``ADDITIVE`` measures. Nothing is
    aggregated, so the logs may be streams."""
    parts = [
        stages.bid_rows(logs["bid_log"], exp, hour_numbers=True),
        stages.impression_rows(logs["impression_log"], exp, hour_numbers=True),
        stages.install_rows(logs["install_log"], exp, hour_numbers=True),
        stages.event_measures(stages.resolved_events(logs["app_event_log"], exp, hour_numbers=True), exp),
    ]
    return reduce(DataFrame.unionByName, [
        df.select("dt", (F.col("auction_id") if "auction_id" in df.columns else F.lit(None).cast("string")).alias("auction_id"),
                  *DIMS, *[(F.col(m) if m in df.columns else F.lit(0)).cast(MEASURE_TYPES[m]).alias(m) for m in ADDITIVE])
        for df in parts])


def partial_sums(rows: DataFrame) -> DataFrame:
    """``measured_rows``, or partial sums of them, summed per hour, auction and
    dimensions: sums of parts of the logs can be added in any order."""
    return agg.sum_by(rows, agg.AUCTION_KEYS, ADDITIVE)


def hourly_funnel_from_sums(sums: DataFrame, advertisers: DataFrame, apps: DataFrame, campaigns: DataFrame,
                            exp: Experiment = DEFAULT_EXPERIMENT, to_store: bool = False) -> DataFrame:
    """The hourly fact from partial sums of all its rows; ``to_store`` as in
    ``hourly_funnel_from_logs``.

    Only revenue is capped by auction, and sums without revenue change no
    auction's total. They are most of the rows, and skip the sum by auction."""
    sums = stages.number_labels(sums, exp)
    revenue = F.col("customer_revenue_micros_d7")
    with_revenue = partial_sums(sums.where((revenue != 0) | revenue.isNull()))
    auctions = with_revenue.unionByName(sums.where(revenue == 0)).select(
        *agg.STAGE_KEYS, *ADDITIVE,
        capped_micros(revenue, exp.revenue_cap_micros).alias("capped_customer_revenue_micros_d7"),
        squared_capped_units(revenue, exp.revenue_cap_micros).alias("squared_capped_customer_revenue_d7"))
    summed = agg.sum_by(auctions, agg.STAGE_KEYS, MEASURES)
    if to_store:
        summed = by_partition(summed)
    labelled = agg.with_hour_labels(stages.restore_labels(summed, exp))
    return add_names(labelled, advertisers, apps, campaigns).select(*FACT_COLUMNS)


def add_names(df: DataFrame, advertisers: DataFrame, apps: DataFrame,
              campaigns: DataFrame) -> DataFrame:
    """Advertiser, app and campaign names (and the CRM campaign id) by exact id.

    Names are grouping keys of the fact, so a dimension id listed twice with
    the same name doubles that row's measures, and with two names gives two
    rows -- as if the logs had been joined before aggregating."""
    return lookup_all(df, [
        Lookup(advertisers, "customer_id", "id", {"company": "customer_name"}),
        Lookup(apps, "dest_app_id", "id", {"display_name": "dest_app_name"}),
        Lookup(campaigns, "campaign_id", "id",
               {"display_name": "campaign_name", "salesforce_campaign_id": "salesforce_campaign_id"}),
    ], weighted=[m for m in MEASURES if m in df.columns])


def hourly_funnel_from_logs(logs: dict[str, DataFrame], advertisers: DataFrame, apps: DataFrame,
                            campaigns: DataFrame, exp: Experiment = DEFAULT_EXPERIMENT,
                            to_store: bool = False) -> DataFrame:
    """The hourly fact (35 columns) from already-read logs and dimensions.

    ``to_store`` brings the rows of each arrival hour together for a write. This
    is done before names and labels are added, which are most of a row's bytes."""
    summed = agg.sum_by(funnel_stage_rows(logs, exp, label_numbers=to_store), agg.STAGE_KEYS, MEASURES)
    if to_store:
        summed = stages.restore_labels(by_partition(summed), exp)
    return add_names(agg.with_hour_labels(summed), advertisers, apps, campaigns).select(*FACT_COLUMNS)


LOG_NAMES = ("bid_log", "impression_log", "install_log", "app_event_log")


def read_logs(spark: SparkSession, tables_dir: str, start: str | None = None,
              end: str | None = None, hours: list[str] | None = None) -> dict[str, DataFrame]:
    return {name: read_log(spark, tables_dir, name, start, end, hours) for name in LOG_NAMES}


def hourly_funnel(spark: SparkSession, tables_dir: str, start: str | None = None,
                  end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT,
                  hours: list[str] | None = None, to_store: bool = False) -> DataFrame:
    """Hourly funnel for arrival hours ``[start, end)`` (all when open)."""
    logs = read_logs(spark, tables_dir, start, end, hours)
    return hourly_funnel_from_logs(
        logs,
        read_table(spark, tables_dir, "advertisers"),
        read_table(spark, tables_dir, "apps"),
        read_table(spark, tables_dir, "campaigns"),
        exp,
        to_store,
    )


def earliest_delivery(log: DataFrame, id_column: str) -> DataFrame:
    """Each id once: the row of its smallest arrival hour. Rows that agree on
    id and arrival hour are copies, so any one of them stands for all."""
    first = Window.partitionBy(id_column).orderBy("dt")
    return log.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def hourly_funnel_deduplicated(spark: SparkSession, tables_dir: str,
                               exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Hourly funnel over all hours after removing redelivered log rows: each
    bid, impression, install and event counts once, and an assignment listed
    twice in a request counts once."""
    once = replace(exp, count_repeated_assignments=False)
    logs = {name: earliest_delivery(df, LOG_ID_COLUMNS[name])
            for name, df in read_logs(spark, tables_dir).items()}
    return hourly_funnel_from_logs(
        logs,
        read_table(spark, tables_dir, "advertisers"),
        read_table(spark, tables_dir, "apps"),
        read_table(spark, tables_dir, "campaigns"),
        once,
    )

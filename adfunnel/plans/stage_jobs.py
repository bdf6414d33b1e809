"""Single-stage jobs: each funnel stage on its own, per arrival hour and
dimension set. They are the building blocks of the hourly funnel and are
useful alone to inspect one stage of one hour range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.operators import aggregates as agg
from adfunnel.operators import stages
from adfunnel.schemas import DIMS
from adfunnel.sources.tables import read_log


def _log(spark, tables_dir, name, start, end):
    return read_log(spark, tables_dir, name, start, end)


def estimated_bids(spark: SparkSession, tables_dir: str, start: str | None = None,
                   end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Unsampled bid estimate (sum of 1/sample_rate) per hour and dimension set."""
    rows = stages.bid_rows(_log(spark, tables_dir, "bid_log", start, end), exp, hour_numbers=True)
    return agg.with_hour_labels(agg.estimated_bids(rows))


def delivery_totals(spark: SparkSession, tables_dir: str, start: str | None = None,
                    end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Impressions, spend and revenue per hour and dimension set."""
    rows = stages.impression_rows(_log(spark, tables_dir, "impression_log", start, end), exp,
                                  hour_numbers=True)
    return agg.with_hour_labels(agg.delivery_totals(rows))


def expected_conversions(spark: SparkSession, tables_dir: str, start: str | None = None,
                         end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sum of predicted install likelihood per hour and dimension set."""
    rows = stages.impression_rows(_log(spark, tables_dir, "impression_log", start, end), exp,
                                  hour_numbers=True)
    return agg.with_hour_labels(agg.expected_conversions(rows))


def net_revenue_totals(spark: SparkSession, tables_dir: str, start: str | None = None,
                       end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sum of per-impression net revenue after publisher payout."""
    rows = stages.impression_rows(_log(spark, tables_dir, "impression_log", start, end), exp,
                                  hour_numbers=True)
    return agg.with_hour_labels(agg.net_revenue_totals(rows))


def install_counts(spark: SparkSession, tables_dir: str, start: str | None = None,
                   end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Credited installs per hour and dimension set."""
    rows = stages.install_rows(_log(spark, tables_dir, "install_log", start, end), exp,
                               hour_numbers=True)
    return agg.with_hour_labels(agg.install_counts(rows))


def resolve_event_paths(spark: SparkSession, tables_dir: str, start: str | None = None,
                        end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Credited events with attribution paths resolved, one row per assignment."""
    ev = _log(spark, tables_dir, "app_event_log", start, end)
    return stages.resolved_events(ev, exp).select(*stages.RESOLVE_EVENT_PATHS_COLUMNS)


def per_auction_outcomes(spark: SparkSession, tables_dir: str, start: str | None = None,
                         end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Seven-day measures per hour, auction and dimension set."""
    return agg.with_hour_labels(_per_auction_numbered(spark, tables_dir, start, end, exp))


def _per_auction_numbered(spark, tables_dir, start, end, exp):
    ev = _log(spark, tables_dir, "app_event_log", start, end)
    return agg.per_auction_outcomes(stages.event_measures(
        stages.resolved_events(ev, exp, hour_numbers=True), exp))


def _downfunnel(spark, tables_dir, start, end, exp, measures):
    pa = _per_auction_numbered(spark, tables_dir, start, end, exp)
    return agg.with_hour_labels(agg.sum_by(agg.capped_auction_rows(pa, exp), agg.STAGE_KEYS, measures))


def target_events_d7(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _downfunnel(spark, tables_dir, start, end, exp, ["target_events_d7"])


def first_target_events_d7(spark: SparkSession, tables_dir: str, start: str | None = None,
                           end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _downfunnel(spark, tables_dir, start, end, exp, ["target_events_first_d7"])


def windowed_revenue_d7(spark: SparkSession, tables_dir: str, start: str | None = None,
                        end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _downfunnel(spark, tables_dir, start, end, exp, ["customer_revenue_micros_d7"])


def capped_auction_revenue(spark: SparkSession, tables_dir: str, start: str | None = None,
                           end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _downfunnel(spark, tables_dir, start, end, exp,
                       ["capped_customer_revenue_micros_d7", "squared_capped_customer_revenue_d7"])


def downfunnel_totals(spark: SparkSession, tables_dir: str, start: str | None = None,
                      end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _downfunnel(spark, tables_dir, start, end, exp,
                       agg.D7_MEASURES + ["capped_customer_revenue_micros_d7",
                                          "squared_capped_customer_revenue_d7"])


def conformed_impressions(spark: SparkSession, tables_dir: str, start: str | None = None,
                          end: str | None = None, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each impression projected onto the 18 dimensions, once per assignment."""
    rows = stages.impression_rows(_log(spark, tables_dir, "impression_log", start, end), exp,
                                  keep=("impression_id",))
    return rows.select("impression_id", "dt", *DIMS)


def experiment_assignment_rows(spark: SparkSession, tables_dir: str, start: str | None = None,
                               end: str | None = None,
                               exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Sampled bids expanded to one row per assignment to the experiment."""
    bids = _log(spark, tables_dir, "bid_log", start, end)
    x = stages.explode_experiment(bids, F.col(stages.ASSIGNMENTS), exp)
    grp = F.col("_assignment").getField("group")
    return x.select("bid_id", "dt", grp.getField("id").alias("ab_test_group_id"),
                    grp.getField("name").alias("ab_test_group_name"))

"""Served auctions with what followed from them, and metrics measured on them.

The hourly fact sums over groups; here every auction is one row. An auction is
the unit that the experiment assigns to an arm, so it is also the unit by which a
ratio such as margin gets a valid standard error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.functions.columns import hour_label, in_window, net_revenue
from adfunnel.operators.stages import ASSIGNMENTS, credited
from adfunnel.plans.analysis import normal_two_sided_p
from adfunnel.plans.funnel import earliest_delivery
from adfunnel.schemas import EVENT_PATHS, LOG_ID_COLUMNS
from adfunnel.sources.fact_store import new_run_dir
from adfunnel.sources.tables import read_log

OUTCOMES = ["installs", "target_events_d7", "customer_revenue_micros_d7"]


def _served(impressions: DataFrame, exp: Experiment) -> DataFrame:
    """(auction_id, served): each impression, to be ordered by time and id."""
    mine = F.filter("bid__" + ASSIGNMENTS, lambda a: a["id"] == exp.test_id)
    net = net_revenue("bid__bid_request__exchange", "bid__bid_request__impressions", "spend_micros",
                      "mediation_price_micros", exp.house_exchange)
    return impressions.select(F.col("bid__auction_id").alias("auction_id"), F.struct(
        "at", "impression_id", hour_label("at").alias("impression_at"),
        F.try_element_at(mine, F.lit(1))["group"]["id"].alias("ab_test_group_id"),
        F.col("bid__campaign_id").alias("campaign_id"), "spend_micros", net.alias("aovx_nr_micros")).alias("served"))


def _outcomes(events: DataFrame, exp: Experiment) -> DataFrame:
    """Credited events in their window, by the first attribution path that names an
    auction, a time and a target."""
    auction, at, target = (F.coalesce(*[F.col(path + f) for path in EVENT_PATHS])
                           for f in ("auction_id", "at", "bid__campaign_target_event_id"))
    hit = F.coalesce(F.col("custom_event_id") == target, F.lit(False))
    return credited(events).where(in_window(F.col("at"), at, exp.window_ms)).select(
        auction.alias("auction_id"), hit.cast("long").alias("target_events_d7"),
        F.col("customer_revenue_micros").alias("customer_revenue_micros_d7"))


def auction_journeys_from(logs: dict[str, DataFrame], exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """One row per served auction: when and to which arm and campaign, spend, net
    revenue, and installs, target events and revenue within seven days.

    Repeated deliveries count once. If several impressions share an auction, the
    earliest one describes it. Conversions of auctions that were not served are
    left out. All three logs meet in one grouping, after which an auction is a row."""
    once = {name: earliest_delivery(log, LOG_ID_COLUMNS[name]) for name, log in logs.items()}
    installs = credited(once["install_log"]).select(F.col("impression__auction_id").alias("auction_id"),
                                                    F.lit(1).cast("long").alias("installs"))
    parts = [_served(once["impression_log"], exp), installs, _outcomes(once["app_event_log"], exp)]
    # Events without an auction are many and lead nowhere.
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("auction_id IS NOT NULL")
    return rows.groupBy("auction_id").agg(
        F.min("served").alias("served"), *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in OUTCOMES]
    ).where("served IS NOT NULL").select(
        "auction_id", *[f"served.{c}" for c in ("impression_at", "ab_test_group_id", "campaign_id", "spend_micros", "aovx_nr_micros")],
        *OUTCOMES)


def auction_journeys(spark: SparkSession, tables_dir: str, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Every served auction with its installs and in-app events."""
    return auction_journeys_from({name: read_log(spark, tables_dir, name)
                                  for name in ("impression_log", "install_log", "app_event_log")}, exp)


def _metrics(exp: Experiment) -> dict[str, tuple[Column, Column]]:
    """Each metric as a ratio of two amounts of an auction."""
    spend, net, installs, targets, revenue = (
        F.coalesce(c, F.lit(0)).cast("double") for c in ("spend_micros", "aovx_nr_micros", *OUTCOMES))
    capped, one = F.least(revenue, F.lit(float(exp.revenue_cap_micros))), F.lit(1.0)
    return {
        "net_revenue_per_impression": (net, one), "spend_per_impression": (spend, one), "install_rate": (installs, one),
        "target_rate": (targets, one), "capped_revenue_per_impression": (capped, one), "margin": (net, spend),
        "cost_per_install": (spend, installs), "roas_d7": (capped, spend),
    }


def scorecard_from(journeys: DataFrame, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """One row per metric: its value in both arms, their difference, relative lift,
    standard error, z and p-value. ``journeys`` is read twice.

    A metric is a ratio of sums over auctions. Its variance follows from how far
    each auction is from the ratio (the delta method)."""
    arms = {"control": exp.control_id, "experiment": exp.treatment_id}
    units = journeys.where(F.col("ab_test_group_id").isin(*arms.values()) & (F.col("impression_at") >= exp.launch_hour))
    metrics = _metrics(exp)

    def per_arm(of) -> dict[tuple[str, str], float | None]:
        """``of`` summed over the auctions of each arm, for each metric: one row of numbers."""
        row = units.agg(*[F.sum(F.when(F.col("ab_test_group_id") == group, of(name, arm))).alias(f"{name}:{arm}")
                          for name in metrics for arm, group in arms.items()]).first()
        return {(name, arm): row[f"{name}:{arm}"] for name in metrics for arm in arms}

    above, below = per_arm(lambda name, arm: metrics[name][0]), per_arm(lambda name, arm: metrics[name][1])
    ratio = {key: above[key] / below[key] if below[key] else None for key in above}
    spread = per_arm(lambda name, arm: (metrics[name][0] - F.lit(ratio[name, arm]).cast("double") * metrics[name][1]) ** 2)
    rows = [(name, *(ratio[name, arm] for arm in arms),
             *(spread[name, arm] / below[name, arm] ** 2 if ratio[name, arm] is not None else None for arm in arms))
            for name in metrics]
    values = journeys.sparkSession.createDataFrame(
        rows, "metric string, control double, experiment double, v_control double, v_experiment double")
    diff, error = F.col("experiment") - F.col("control"), F.sqrt(F.col("v_control") + F.col("v_experiment"))
    z = F.try_divide(diff, error)
    return values.select("metric", "control", "experiment", diff.alias("diff"),
                         F.try_divide(diff, F.col("control")).alias("relative_lift"), error.alias("std_error"),
                         z.alias("z"), normal_two_sided_p(z).alias("p_value"))


def experiment_scorecard(spark: SparkSession, tables_dir: str, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """The headline metrics of the experiment with their significance."""
    path = new_run_dir(spark, "journeys")
    auction_journeys(spark, tables_dir, exp).write.parquet(path)
    return scorecard_from(spark.read.parquet(path), exp)

"""Experiment readouts and breakdowns built on the hourly fact, the daily
report and the per-auction outcomes.

Breakdowns are grouped sums. Statistics (lift, z, chi-square) are computed on
those sums, which are a handful of rows per arm or day; only their tail
probabilities use a small vectorised pandas function, since Spark has no
built-in normal distribution. Top-k per arm is done in two exact rounds
(within hash buckets, then among bucket winners) so no task ever holds all
campaigns of an arm.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.config import DEFAULT_EXPERIMENT, MICROS_PER_UNIT, Experiment
from adfunnel.functions.columns import cap_value, capped_micros, day_of_label, hour_label, safe_ratio, sum_or_zero
from adfunnel.operators import aggregates as agg
from adfunnel.operators import stages
from adfunnel.operators.joins import lookup
from adfunnel.plans.funnel import hourly_funnel
from adfunnel.plans.report import daily_report, launched_fact
from adfunnel.sources.fact_store import work_dir
from adfunnel.sources.tables import read_log, read_table


@F.pandas_udf(T.DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function, NULL in NULL out."""
    return x.map(lambda v: math.erfc(v) if pd.notna(v) else None).astype("float64")


def normal_two_sided_p(z: Column) -> Column:
    """2 * (1 - Phi(|z|))."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


def chi2_1dof_upper_tail(x: Column) -> Column:
    return erfc(F.sqrt(x / F.lit(2.0)))


def _launched(spark: SparkSession, tables_dir: str, exp: Experiment) -> DataFrame:
    return launched_fact(hourly_funnel(spark, tables_dir, exp=exp), exp)


def _sums(cols: list[str], kinds: dict[str, str] | None = None) -> list[Column]:
    kinds = kinds or {}
    out = []
    for c in cols:
        t = kinds.get(c, "long")
        zero = F.lit(0.0) if t == "double" else F.lit(0)
        out.append(F.coalesce(F.sum(c), zero).cast(t).alias(c))
    return out


# ---------------------------------------------------------------------------
# Per-arm readout and tests


READOUT_SUMS = ["bids", "impressions", "spend_micros", "aovx_nr_micros", "installs",
                "target_events_d7", "capped_customer_revenue_micros_d7",
                "squared_capped_customer_revenue_d7"]
DOUBLE_SUMS = {"bids": "double", "aovx_nr_micros": "double",
               "squared_capped_customer_revenue_d7": "double"}


def readout_sums() -> list[Column]:
    """The sums that ``readout_stats`` needs; 0 where there is nothing."""
    return _sums(READOUT_SUMS, DOUBLE_SUMS)


def readout_stats(df: DataFrame) -> DataFrame:
    """Adds per-impression revenue, its variance and standard error, and rates."""
    n = F.col("impressions").cast("double")
    x = F.col("capped_customer_revenue_micros_d7") / F.lit(float(MICROS_PER_UNIT))
    q = F.col("squared_capped_customer_revenue_d7")
    ok = n > 0
    rpi = F.when(ok, x / n)
    var = F.when(ok, q / n - (x / n) * (x / n))
    return df.select(
        "*",
        rpi.alias("revenue_per_impression"),
        var.alias("revenue_variance"),
        F.when(ok, F.sqrt(var / n)).alias("std_error"),
        F.when(ok, F.col("installs") / n).alias("install_rate"),
        F.when(ok, F.col("target_events_d7") / n).alias("target_rate"),
    )


def arm_readout_from(launched: DataFrame) -> DataFrame:
    sums = launched.groupBy("ab_test_group_id").agg(*readout_sums())
    return readout_stats(sums)


def arm_readout(spark: SparkSession, tables_dir: str,
                exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per-arm volume, spend, conversions and capped revenue per impression
    with its variance and standard error, from the launch on."""
    return arm_readout_from(_launched(spark, tables_dir, exp))


def arm_readout_by_day(spark: SparkSession, tables_dir: str,
                       exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """The per-arm readout for each impression day separately (rows with an
    impression hour, from the launch on). Summing over all view-through and
    dimension values first means spend and conversions meet in one row
    before any ratio is taken."""
    f = _launched(spark, tables_dir, exp).where(F.col("impression_at").isNotNull())
    sums = f.groupBy("ab_test_group_id", day_of_label("impression_at").alias("impression_day")) \
        .agg(*readout_sums())
    return readout_stats(sums)


def _pair(readout: DataFrame, exp: Experiment, keys: list[str]) -> DataFrame:
    """Treatment and control readout columns side by side (one row per key)."""
    cols = ["revenue_per_impression", "std_error", "install_rate", "impressions"]
    t, c = F.lit(exp.treatment_id), F.lit(exp.control_id)
    aggs = []
    for name in cols:
        aggs.append(F.max(F.when(F.col("ab_test_group_id") == t, F.col(name))).alias("t_" + name))
        aggs.append(F.max(F.when(F.col("ab_test_group_id") == c, F.col(name))).alias("c_" + name))
    g = readout.where(F.col("ab_test_group_id").isin(exp.treatment_id, exp.control_id))
    return g.groupBy(*keys).agg(*aggs) if keys else g.agg(*aggs)


def lift_columns(paired: DataFrame) -> DataFrame:
    ok = (F.coalesce(F.col("t_impressions"), F.lit(0)) > 0) & \
         (F.coalesce(F.col("c_impressions"), F.lit(0)) > 0)
    diff = F.col("t_revenue_per_impression") - F.col("c_revenue_per_impression")
    se = F.sqrt(F.col("t_std_error") ** 2 + F.col("c_std_error") ** 2)
    z = F.when(se != 0, diff / se)
    return paired.select(
        "*",
        F.when(ok, diff).alias("diff"),
        F.when(ok & (F.col("c_revenue_per_impression") != 0),
               diff / F.col("c_revenue_per_impression")).alias("relative_lift"),
        F.when(ok, se).alias("std_error"),
        F.when(ok, z).alias("z"),
        F.when(ok, normal_two_sided_p(z)).alias("p_value"),
        F.when(ok, F.col("t_install_rate") - F.col("c_install_rate")).alias("install_rate_diff"),
    )


def arm_lift_test(spark: SparkSession, tables_dir: str,
                  exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Lift of capped revenue per impression, treatment vs control, with a
    two-sided z test."""
    readout = arm_readout(spark, tables_dir, exp)
    return lift_columns(_pair(readout, exp, [])).select(
        "diff", "relative_lift", "std_error", "z", "p_value", "install_rate_diff")


def sequential_lift_monitor(spark: SparkSession, tables_dir: str,
                            exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """The lift test on data up to and including each impression day.

    Per-day sums are pivoted to one row per day with treatment and control
    columns, then accumulated over days; the table has one row per calendar
    day, so the running sum is small whatever the traffic.
    """
    f = _launched(spark, tables_dir, exp).where(F.col("impression_at").isNotNull())
    cols = ["impressions", "installs", "target_events_d7", "capped_customer_revenue_micros_d7",
            "squared_capped_customer_revenue_d7"]
    aggs = []
    for arm, arm_id in (("t", exp.treatment_id), ("c", exp.control_id)):
        for c in cols:
            aggs.append(F.coalesce(F.sum(F.when(F.col("ab_test_group_id") == F.lit(arm_id), F.col(c))),
                                   F.lit(0)).cast("double").alias(f"{arm}_{c}"))
    daily = f.groupBy(day_of_label("impression_at").alias("impression_day")).agg(*aggs)
    upto = Window.orderBy("impression_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select("impression_day", *[F.sum(c).over(upto).alias(c) for c in daily.columns[1:]])
    arms = []
    for arm in ("t", "c"):
        one = cum.select("impression_day", *[F.col(f"{arm}_{c}").alias(c) for c in cols])
        st = readout_stats(one)
        arms.append(st.select("impression_day", *[F.col(c).alias(f"{arm}_{c}") for c in
                                                  ["revenue_per_impression", "std_error",
                                                   "install_rate", "impressions"]]))
    paired = arms[0].join(arms[1], "impression_day")
    return lift_columns(paired).select("impression_day", "diff", "std_error", "z", "p_value")


def sample_ratio_mismatch(spark: SparkSession, tables_dir: str, control_share: float = 0.5,
                          exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Chi-square test of each stage's control/treatment volume against the
    planned split."""
    f = _launched(spark, tables_dir, exp)
    measures = ["bids", "impressions", "installs"]
    aggs = []
    for m in measures:
        for arm, arm_id in (("c", exp.control_id), ("t", exp.treatment_id)):
            aggs.append(F.coalesce(F.sum(F.when(F.col("ab_test_group_id") == F.lit(arm_id), F.col(m))),
                                   F.lit(0)).cast("double").alias(f"{arm}_{m}"))
    totals = f.agg(*aggs)
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"c_{m}").alias("control"),
                 F.col(f"t_{m}").alias("treatment")) for m in measures])).alias("s")).select("s.*")
    n = F.col("control") + F.col("treatment")
    s = F.lit(control_share)
    chi = ((F.col("control") - s * n) ** 2 / (s * n)
           + (F.col("treatment") - (1 - s) * n) ** 2 / ((1 - s) * n))
    chi = F.when(n > 0, chi)
    return rows.select("measure", "control", "treatment", chi.alias("chi_square"),
                       chi2_1dof_upper_tail(chi).alias("p_value"))


# ---------------------------------------------------------------------------
# Breakdowns of the launched fact


def _breakdown(spark: SparkSession, tables_dir: str, exp: Experiment, keys: list[str],
               measures: list[str], kinds: dict[str, str] | None = None) -> DataFrame:
    return _launched(spark, tables_dir, exp).groupBy(*keys).agg(*_sums(measures, kinds))


def exchange_margin(spark: SparkSession, tables_dir: str,
                    exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    out = _breakdown(spark, tables_dir, exp, ["exchange", "ab_test_group_id"],
                     ["impressions", "spend_micros", "aovx_nr_micros"], DOUBLE_SUMS)
    return out.withColumn("margin", safe_ratio("aovx_nr_micros", "spend_micros"))


def country_group_performance(spark: SparkSession, tables_dir: str,
                              exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    out = _breakdown(spark, tables_dir, exp, ["country_grouped", "ab_test_group_id"],
                     ["impressions", "spend_micros", "installs", "target_events_d7",
                      "capped_customer_revenue_micros_d7"])
    return out.withColumn("capped_roas", safe_ratio("capped_customer_revenue_micros_d7", "spend_micros"))


def cost_per_install_by_arm(spark: SparkSession, tables_dir: str,
                            exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    out = _breakdown(spark, tables_dir, exp, ["ab_test_group_id", "platform"],
                     ["spend_micros", "installs", "target_events_d7"])
    return out.select("*", safe_ratio("spend_micros", "installs").alias("cpi_micros"),
                      safe_ratio("spend_micros", "target_events_d7").alias("cost_per_target_micros"))


def roas_d7_by_arm(spark: SparkSession, tables_dir: str,
                   exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    f = _launched(spark, tables_dir, exp).where(F.col("impression_at").isNotNull())
    out = f.groupBy("ab_test_group_id", day_of_label("impression_at").alias("impression_day")).agg(
        *_sums(["spend_micros", "customer_revenue_micros_d7", "capped_customer_revenue_micros_d7"]))
    return out.select("*", safe_ratio("customer_revenue_micros_d7", "spend_micros").alias("roas_d7"),
                      safe_ratio("capped_customer_revenue_micros_d7", "spend_micros")
                      .alias("capped_roas_d7"))


def viewthrough_split(spark: SparkSession, tables_dir: str,
                      exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    f = _launched(spark, tables_dir, exp)
    f = f.where(F.col("is_viewthrough").isNull() | (F.col("is_viewthrough") != F.lit("N/A")))
    out = f.groupBy("ab_test_group_id", "is_viewthrough").agg(*_sums(["installs", "target_events_d7"]))
    total = F.sum("installs").over(Window.partitionBy("ab_test_group_id"))
    return out.withColumn("install_share", safe_ratio(F.col("installs"), total))


def exploratory_traffic_share(spark: SparkSession, tables_dir: str,
                              exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    out = _breakdown(spark, tables_dir, exp, ["ab_test_group_id", "is_exploratory"],
                     ["impressions", "spend_micros"])
    total = F.sum("spend_micros").over(Window.partitionBy("ab_test_group_id"))
    return out.withColumn("spend_share", safe_ratio(F.col("spend_micros"), total))


def likelihood_calibration(spark: SparkSession, tables_dir: str,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    out = _breakdown(spark, tables_dir, exp, ["ab_test_group_id", "model_type"],
                     ["expected_val", "installs"], {"expected_val": "double"})
    return out.withColumn("calibration", safe_ratio("installs", "expected_val"))


def bid_win_rate(spark: SparkSession, tables_dir: str,
                 exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Impressions per estimated bid, per arrival hour and arm."""
    f = hourly_funnel(spark, tables_dir, exp=exp)
    out = f.groupBy("dt", "ab_test_group_id").agg(*_sums(["bids", "impressions"], DOUBLE_SUMS))
    return out.withColumn("win_rate", safe_ratio("impressions", "bids"))


def top_campaigns_by_net_revenue(spark: SparkSession, tables_dir: str, k: int = 10,
                                 buckets: int = 256,
                                 exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """The k campaigns with the highest net revenue in each arm."""
    f = _launched(spark, tables_dir, exp).where(F.col("campaign_id").isNotNull())
    per = f.groupBy("ab_test_group_id", "campaign_id").agg(
        F.sum("aovx_nr_micros").alias("aovx_nr_micros"), F.sum("spend_micros").alias("spend_micros")) \
        .where(F.col("aovx_nr_micros").isNotNull())
    order = [F.col("aovx_nr_micros").desc(), F.col("campaign_id").asc()]
    bucket = F.pmod(F.xxhash64("campaign_id"), F.lit(buckets))
    local = per.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("ab_test_group_id", "_b").orderBy(*order))) \
        .where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("ab_test_group_id").orderBy(*order))).where(F.col("rank") <= k)
    named = lookup(ranked, read_table(spark, tables_dir, "campaigns"), "campaign_id", "id",
                   {"display_name": "campaign_name"})
    return named.select("ab_test_group_id", F.col("rank").cast("int").alias("rank"), "campaign_id",
                        "campaign_name", "aovx_nr_micros", "spend_micros")


# ---------------------------------------------------------------------------
# From the daily report


def _report_breakdown(spark, tables_dir, exp, key):
    r = daily_report(spark, tables_dir, exp)
    out = r.groupBy("ab_test_group_id", key).agg(*_sums(
        ["impressions", "spend_micros", "installs", "target_events_d7",
         "capped_customer_revenue_micros_d7"]))
    return out.withColumn("capped_roas", safe_ratio("capped_customer_revenue_micros_d7", "spend_micros"))


def optimization_state_breakdown(spark: SparkSession, tables_dir: str,
                                 exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _report_breakdown(spark, tables_dir, exp, "current_optimization_state")


def scale_zone_breakdown(spark: SparkSession, tables_dir: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return _report_breakdown(spark, tables_dir, exp, "scale_zone")


def arm_daily_cumulative(spark: SparkSession, tables_dir: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per arm and impression day: the day's totals and running totals."""
    r = daily_report(spark, tables_dir, exp)
    day = r.groupBy("ab_test_group_id", F.col("impression_at").alias("impression_day")).agg(
        *_sums(["impressions", "spend_micros", "installs", "capped_customer_revenue_micros_d7"]))
    w = Window.partitionBy("ab_test_group_id").orderBy("impression_day") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = {"impressions": "impressions", "spend_micros": "spend_micros", "installs": "installs",
             "capped_customer_revenue_micros_d7": "capped_revenue_micros"}
    return day.select(
        "ab_test_group_id", "impression_day",
        *[F.col(src).alias("day_" + dst) for src, dst in names.items()],
        *[F.sum(src).over(w).cast("long").alias("cum_" + dst) for src, dst in names.items()])


def cohort_arrival_matrix(spark: SparkSession, tables_dir: str,
                          exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """How each impression day's installs and conversions arrive over days."""
    r = daily_report(spark, tables_dir, exp)
    cell = r.groupBy("ab_test_group_id", F.col("impression_at").alias("impression_day"),
                     F.col("dt").alias("arrival_day")).agg(
        *_sums(["installs", "target_events_d7", "customer_revenue_micros_d7"]))
    cohort = Window.partitionBy("ab_test_group_id", "impression_day")
    upto = cohort.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cell.select(
        "ab_test_group_id", "impression_day", "arrival_day",
        F.datediff("arrival_day", "impression_day").cast("long").alias("days_late"),
        "installs", "target_events_d7", "customer_revenue_micros_d7",
        safe_ratio(F.sum("installs").over(upto), F.sum("installs").over(cohort))
        .alias("installs_cum_share"))


# ---------------------------------------------------------------------------
# From the logs directly


def hourly_spend_pacing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's spend as a share of the campaign's UTC-day spend."""
    imp = read_log(spark, tables_dir, "impression_log")
    hourly = imp.groupBy(F.col("bid__campaign_id").alias("campaign_id"), hour_label("at").alias("hour")) \
        .agg(sum_or_zero("spend_micros").cast("long").alias("spend_micros"))
    day = Window.partitionBy("campaign_id", F.substring("hour", 1, 10))
    upto = day.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = safe_ratio(F.col("spend_micros"), F.sum("spend_micros").over(day))
    cum = safe_ratio(F.sum("spend_micros").over(upto), F.sum("spend_micros").over(day))
    return hourly.select("campaign_id", "hour", "spend_micros", share.alias("day_share"),
                         cum.alias("cum_day_share"))


def estimated_bids_variance(spark: SparkSession, tables_dir: str,
                            exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Bid estimate per hour and arm with its sampling variance."""
    bids = read_log(spark, tables_dir, "bid_log").where(F.col("sample_rate").isNotNull())
    rows = stages.explode_experiment(bids, F.col(stages.ASSIGNMENTS), exp)
    p = F.col("sample_rate")
    out = rows.groupBy("dt", F.col("_assignment.group.id").alias("ab_test_group_id")).agg(
        F.sum(F.lit(1.0) / p).alias("bids"), F.sum((F.lit(1.0) - p) / (p * p)).alias("bids_variance"))
    return out.withColumn("bids_std_error", F.sqrt("bids_variance"))


def install_impression_linkage(spark: SparkSession, tables_dir: str,
                               exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Share of credited installs whose auction is among served impressions."""
    inst = stages.credited(read_log(spark, tables_dir, "install_log"))
    first = F.try_element_at(stages.experiment_assignments(
        F.col("impression__bid__" + stages.ASSIGNMENTS), exp), F.lit(1))
    inst = inst.select("install_id", "impression__auction_id",
                       first.getField("group").getField("id").alias("ab_test_group_id")) \
        .dropDuplicates(["install_id"])
    # Only auctions that some install names are looked up among impressions:
    # a semi join keeps the impression side to those auctions before the
    # (small) distinct, instead of de-duplicating every served auction.
    wanted = inst.select(F.col("impression__auction_id").alias("_aid"))
    served = read_log(spark, tables_dir, "impression_log").select(F.col("bid__auction_id").alias("_aid")) \
        .join(wanted, "_aid", "left_semi").distinct().withColumn("_linked", F.lit(True))
    j = inst.join(served, inst["impression__auction_id"] == served["_aid"], "left")
    out = j.groupBy("ab_test_group_id").agg(
        F.count(F.lit(1)).alias("installs"), F.count_if(F.col("_linked").isNotNull()).alias("linked"))
    return out.withColumn("link_rate", safe_ratio("linked", "installs"))


def distinct_auctions_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01,
                             exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Approximate distinct auctions per arm and impression day (HyperLogLog++)."""
    imp = read_log(spark, tables_dir, "impression_log")
    rows = stages.explode_experiment(imp, F.col("bid__" + stages.ASSIGNMENTS), exp)
    day = F.to_date(F.substring(hour_label("at"), 1, 10))
    return rows.groupBy(F.col("_assignment.group.id").alias("ab_test_group_id"),
                        day.alias("impression_day")) \
        .agg(F.approx_count_distinct("bid__auction_id", rsd).alias("auctions"))


# ---------------------------------------------------------------------------
# Per-auction revenue distribution


def _auction_values(spark: SparkSession, tables_dir: str, exp: Experiment) -> DataFrame:
    ev = read_log(spark, tables_dir, "app_event_log")
    pa = agg.per_auction_outcomes(stages.event_measures(stages.resolved_events(ev, exp), exp))
    return pa.select("ab_test_group_id", F.col("customer_revenue_micros_d7").alias("v"))


def revenue_cap_impact(spark: SparkSession, tables_dir: str,
                       exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Revenue removed by the per-auction cap and auction-hours it touches."""
    v = F.col("v")
    capped = cap_value(v, exp.revenue_cap_micros)
    out = _auction_values(spark, tables_dir, exp).groupBy("ab_test_group_id").agg(
        F.count(F.lit(1)).alias("auction_rows"),
        F.count_if(v > F.lit(exp.revenue_cap_micros)).alias("over_cap"),
        F.count_if(v.isNull()).alias("null_revenue"),
        sum_or_zero(v).cast("long").alias("revenue_micros"),
        sum_or_zero(capped).cast("long").alias("capped_micros"))
    return out.withColumn("removed_micros", F.col("revenue_micros") - F.col("capped_micros"))


QUANTILES = [0.5, 0.9, 0.99]


def auction_revenue_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000,
                              exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Approximate quantiles of seven-day revenue per auction-hour, per arm."""
    vals = _auction_values(spark, tables_dir, exp).where(F.col("v").isNotNull())
    out = vals.groupBy("ab_test_group_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", QUANTILES, accuracy).alias("_qs"))
    return out.select("ab_test_group_id", F.posexplode("_qs").alias("_i", "value"), "n") \
        .select("ab_test_group_id",
                F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("_i") + 1).alias("q"),
                "n", F.col("value").cast("long").alias("value"))


def revenue_cap_at_percentile(spark: SparkSession, tables_dir: str, q: float = 0.99,
                              accuracy: int = 100_000,
                              exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Capped revenue per arm with the cap at a revenue percentile of
    auction-hours (over all arms) instead of a fixed amount."""
    vals = _auction_values(spark, tables_dir, exp).where(F.col("v").isNotNull())
    # One number: the cap. It is fetched once and used as a literal.
    cap = vals.agg(F.percentile_approx("v", q, accuracy)).first()[0]
    v = F.col("v")
    if cap is None:
        return vals.groupBy("ab_test_group_id").agg(
            F.lit(None).cast("long").alias("cap_micros"), F.lit(None).cast("long").alias("capped_micros"),
            F.lit(0).cast("long").alias("over_cap"))
    return vals.groupBy("ab_test_group_id").agg(
        F.lit(int(cap)).cast("long").alias("cap_micros"),
        F.sum(cap_value(v, int(cap))).cast("long").alias("capped_micros"),
        F.count_if(v > F.lit(int(cap))).alias("over_cap"))


# Cumulative Poisson(1) probabilities P(X <= k) for k = 0..9, used to draw
# bootstrap weights by inverting the distribution function.
POISSON1_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                0.9963401531726563, 0.9994058151824183, 0.9999167588507099, 0.9999897508033559,
                0.9999988747974362, 0.9999998885745217]


def poisson1_weight(u: Column) -> Column:
    w = F.lit(len(POISSON1_CDF))
    for k in reversed(range(len(POISSON1_CDF))):
        w = F.when(u < F.lit(POISSON1_CDF[k]), F.lit(k)).otherwise(w)
    return w


def bootstrap_arm_interval(spark: SparkSession, tables_dir: str, replicates: int = 200,
                           level: float = 0.95, seed: int = 7,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Poisson-bootstrap interval for the difference (treatment - control) in
    capped seven-day revenue per served auction.

    Units are the auctions served in each arm (from the impression log);
    each carries its capped revenue (0 without conversions). Each replicate
    re-weights every unit with an independent Poisson(1) weight derived from
    a hash of (auction, replicate, seed), so replicates are reproducible and
    computed in one distributed pass: weighted sums per arm and replicate are
    combined map-side, and only arms x replicates rows are shuffled.
    """
    imp = read_log(spark, tables_dir, "impression_log")
    served = stages.explode_experiment(imp, F.col("bid__" + stages.ASSIGNMENTS), exp) \
        .select(F.col("_assignment.group.id").alias("arm"), F.col("bid__auction_id").alias("auction_id")) \
        .where(F.col("arm").isin(exp.treatment_id, exp.control_id)).distinct()
    ev = read_log(spark, tables_dir, "app_event_log")
    pa = agg.per_auction_outcomes(stages.event_measures(stages.resolved_events(ev, exp), exp))
    revenue = pa.groupBy(F.col("ab_test_group_id").alias("arm"), "auction_id").agg(
        F.sum(capped_micros("customer_revenue_micros_d7", exp.revenue_cap_micros)).alias("rev"))
    units = served.join(revenue, ["arm", "auction_id"], "left") \
        .select("arm", "auction_id", (F.coalesce(F.col("rev"), F.lit(0)) / F.lit(1e6)).alias("x"))
    # Replicate 0 has weight 1 everywhere: the point estimate.
    reps = F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("b")
    u = (F.pmod(F.xxhash64("auction_id", "b", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    w = F.when(F.col("b") == 0, F.lit(1)).otherwise(poisson1_weight(u))
    weighted = units.select("arm", "auction_id", "x", reps).select("arm", "b", "x", w.alias("w"))
    per_rep = weighted.groupBy("arm", "b").agg(F.sum(F.col("w") * F.col("x")).alias("sx"),
                                               F.sum("w").alias("sw"))
    mean = F.when(F.col("sw") > 0, F.col("sx") / F.col("sw"))
    is_t, is_c = F.col("arm") == exp.treatment_id, F.col("arm") == exp.control_id
    diffs = per_rep.groupBy("b").agg(
        (F.max(F.when(is_t, mean)) - F.max(F.when(is_c, mean))).alias("d"),
        F.max(F.when(is_t, F.col("sw"))).cast("long").alias("t_n"),
        F.max(F.when(is_c, F.col("sw"))).cast("long").alias("c_n"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    boot = F.col("b") > 0
    return diffs.agg(
        F.max(F.when(~boot, F.col("d"))).alias("diff"),
        F.percentile(F.when(boot, F.col("d")), lo).alias("ci_low"),
        F.percentile(F.when(boot, F.col("d")), hi).alias("ci_high"),
        F.count(F.when(boot, F.col("d"))).alias("replicates"),
        F.max(F.when(~boot, F.col("c_n"))).alias("control_auctions"),
        F.max(F.when(~boot, F.col("t_n"))).alias("treatment_auctions"),
    )


def likelihood_recalibration(spark: SparkSession, tables_dir: str, max_iter: int = 200,
                             exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Logistic recalibration of the predicted install likelihood.

    One example per impression (its earliest arrival) with likelihood p in
    (0, 1); the label says whether a credited install names its auction. The
    model is s = sigmoid(a + b * logit(p)), fitted by maximum likelihood with
    Spark ML (no regularisation), and compared with p itself by log loss.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from adfunnel.plans.funnel import earliest_delivery

    imp = earliest_delivery(read_log(spark, tables_dir, "impression_log"), "impression_id")
    p = F.col("bid__price_data__conversion_likelihood")
    ex = imp.where((p > 0) & (p < 1)).select("bid__auction_id", p.alias("p"))
    installed = stages.credited(read_log(spark, tables_dir, "install_log")) \
        .select(F.col("impression__auction_id").alias("_aid")).distinct() \
        .withColumn("_hit", F.lit(1.0))
    ex = ex.join(installed, ex["bid__auction_id"] == installed["_aid"], "left") \
        .select("p", F.coalesce(F.col("_hit"), F.lit(0.0)).alias("y"),
                F.log(F.col("p") / (F.lit(1.0) - F.col("p"))).alias("x"))
    work_dir(spark)
    ex = ex.checkpoint(eager=True)
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(ex)
    model = LogisticRegression(featuresCol="features", labelCol="y", regParam=0.0,
                               standardization=False, maxIter=max_iter, tol=1e-12).fit(data)
    a, b = float(model.intercept), float(model.coefficients[0])

    def loss(s: Column) -> Column:
        return -(F.col("y") * F.log(s) + (F.lit(1.0) - F.col("y")) * F.log(F.lit(1.0) - s))

    fitted = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(a) + F.lit(b) * F.col("x"))))
    return ex.agg(
        F.lit(a).alias("a"), F.lit(b).alias("b"), F.count(F.lit(1)).alias("n"),
        F.sum("y").cast("long").alias("positives"),
        F.avg(loss(F.col("p"))).alias("log_loss_before"),
        F.avg(loss(fitted)).alias("log_loss_after"))

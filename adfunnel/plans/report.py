"""The daily experiment report and its snapshot joins.

The report reads the hourly fact from the launch on, attaches the campaign's
state for the same arrival hour and the CRM scale zone for the same day, and
sums hours into days on both clocks (impression day and arrival day).

Plan: the snapshot side is joined first -- hourly campaign state, the
campaign's CRM id, and the day's CRM campaign and opportunity -- into one
campaign-hour state table whose size depends on the number of campaigns and
hours, not on traffic. The fact then needs a single shuffle join against it
(keys include the hour, so one large campaign spreads over many tasks, and
adaptive execution splits what is still skewed). Snapshot tables are not
broadcast blindly: they grow with the number of campaigns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.functions.columns import day_of_label, sum_or_zero
from adfunnel.schemas import DIMS, MEASURE_TYPES, MEASURES, REPORT_COLUMNS, REPORT_KEYS
from adfunnel.sources.tables import read_table


def fact_since_launch(fact: DataFrame, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Fact rows whose arrival hour and impression hour are both at or after
    the launch (text comparison, so bid rows with no impression hour drop)."""
    launch = F.lit(exp.launch_hour)
    return fact.where((F.col("dt") >= launch) & (F.col("impression_at") >= launch))


def launched_fact(fact: DataFrame, exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Fact rows from the launch on, keeping bid rows (NULL impression hour)."""
    launch = F.lit(exp.launch_hour)
    return fact.where((F.col("dt") >= launch)
                      & (F.col("impression_at").isNull() | (F.col("impression_at") >= launch)))


def campaign_state(snapshots: DataFrame, exp: Experiment) -> DataFrame:
    """Hourly campaign snapshots from the launch hour on."""
    return snapshots.where(F.col("dt") >= F.lit(exp.launch_hour)).select(
        F.col("id").alias("_cs_id"), F.col("dt").alias("_cs_dt"),
        "revenue_type", "current_optimization_state")


def crm_scale_zone(crm_campaigns: DataFrame, crm_opportunities: DataFrame,
                   since_day: str | None, how: str = "inner") -> DataFrame:
    """CRM campaign id and day -> scale zone, through that day's opportunity.

    ``how='left'`` keeps CRM campaign rows without an opportunity (zone NULL).
    Repeated snapshot keys repeat rows.
    """
    cc = crm_campaigns
    co = crm_opportunities
    if since_day is not None:
        cc = cc.where(F.col("dt") >= F.lit(since_day))
        co = co.where(F.col("dt") >= F.lit(since_day))
    cc = cc.select(F.col("campaign_id_18_digit__c").alias("_crm_id"),
                   F.col("opportunity__c").alias("_crm_opp"), F.col("dt").alias("_crm_day"))
    co = co.select(F.col("opportunity_id_18_digit__c").alias("_opp_id"),
                   F.col("scale_zone__c").alias("scale_zone"), F.col("dt").alias("_opp_day"))
    joined = cc.join(co, (cc["_crm_opp"] == co["_opp_id"]) & (cc["_crm_day"] == co["_opp_day"]), how)
    return joined.select("_crm_id", "_crm_day", "_crm_opp", "scale_zone")


def state_in_force(snapshots: DataFrame, hours: DataFrame) -> DataFrame:
    """Like ``campaign_state``, for the campaign and arrival hour of each row of
    ``hours`` (``campaign_id``, ``dt``): the state at the latest snapshot at or
    before that hour, however old.

    Copies of one snapshot hour are merged column by column: a value beats NULL,
    then the smallest wins. Hours before a campaign's first snapshot are left out.
    The window spans the hours of one campaign, a number bounded by the calendar."""
    known = snapshots.groupBy("id", "dt").agg(
        F.struct(F.min("revenue_type").alias("revenue_type"),
                 F.min("current_optimization_state").alias("current_optimization_state")).alias("state"))
    asked = hours.select(F.col("campaign_id").alias("id"), "dt").where("id IS NOT NULL").distinct() \
        .withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    merged = asked.join(known, ["id", "dt"], "full").withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    return merged.where("asked AND state IS NOT NULL").select(
        F.col("id").alias("_cs_id"), F.col("dt").alias("_cs_dt"), "state.*")


def campaign_hour_state(state: DataFrame, campaigns: DataFrame, crm_campaigns: DataFrame,
                        crm_opportunities: DataFrame, exp: Experiment) -> DataFrame:
    """Per campaign, CRM id and arrival hour: revenue type, optimisation state
    and scale zone, for hours where all three snapshots match."""
    # A campaign listed twice has already doubled its rows in the fact.
    camp = campaigns.select(F.col("id").alias("_c_id"),
                            F.col("salesforce_campaign_id").alias("_c_sf")).distinct()
    zone = crm_scale_zone(crm_campaigns, crm_opportunities, exp.launch_day)
    s = state.join(camp, state["_cs_id"] == camp["_c_id"], "inner")
    s = s.withColumn("_cs_day", F.substring("_cs_dt", 1, 10))
    s = s.join(zone, (s["_c_sf"] == zone["_crm_id"]) & (s["_cs_day"] == zone["_crm_day"]), "inner")
    return s.select("_cs_id", "_c_sf", "_cs_dt", "revenue_type", "current_optimization_state",
                    "scale_zone")


def _daily_rollup(joined: DataFrame) -> DataFrame:
    keyed = joined.withColumn("impression_at", day_of_label("impression_at")) \
                  .withColumn("dt", day_of_label("dt"))
    return keyed.groupBy(*REPORT_KEYS).agg(
        *[F.sum(m).cast(MEASURE_TYPES[m]).alias(m) for m in MEASURES]
    ).select(*REPORT_COLUMNS)


def daily_report_from_fact(fact: DataFrame, snapshots: DataFrame, campaigns: DataFrame,
                           crm_campaigns: DataFrame, crm_opportunities: DataFrame,
                           exp: Experiment = DEFAULT_EXPERIMENT, in_force: bool = False) -> DataFrame:
    """The daily report: fact rows since launch that find campaign state, CRM
    campaign and opportunity, summed per impression day, arrival day and the
    other 23 keys. Fact rows without all three matches drop; repeated snapshot
    keys repeat fact rows.

    With ``in_force``, a row takes its campaign's latest state at or before its
    hour, so hours without a snapshot lose nothing; ``fact`` is then read twice
    and should be a stored one."""
    f = fact_since_launch(fact, exp)
    state = state_in_force(snapshots, f) if in_force else campaign_state(snapshots, exp)
    state = campaign_hour_state(state, campaigns, crm_campaigns, crm_opportunities, exp)
    joined = f.join(
        state,
        (f["campaign_id"] == state["_cs_id"]) & (f["dt"] == state["_cs_dt"])
        & (f["salesforce_campaign_id"] == state["_c_sf"]),
        "inner",
    )
    return _daily_rollup(joined)


def spread_missing(key: str, by: list[str]) -> Column:
    """A second join key for a left join by ``key``: 0 where it is known. Rows
    where it is NULL can match nothing and get numbers that differ, so that they
    do not all meet in one task."""
    return F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*by), F.lit(4096)) + 1).otherwise(F.lit(0))


def with_campaign_state(fact: DataFrame, snapshots: DataFrame,
                        since: str | None = None) -> DataFrame:
    """Each fact row with the revenue type and optimisation state of its
    campaign recorded for the same arrival hour (left join; no fallback to an
    earlier hour; repeated snapshot rows repeat the fact row)."""
    s = snapshots if since is None else snapshots.where(F.col("dt") >= F.lit(since))
    s = s.select(F.col("id").alias("_cs_id"), F.col("dt").alias("_cs_dt"),
                 "revenue_type", "current_optimization_state").withColumn("_known", _zero("_cs_id"))
    f = fact.withColumn("_spread", spread_missing("campaign_id", DIMS))
    out = f.join(s, (f["campaign_id"] == s["_cs_id"]) & (f["dt"] == s["_cs_dt"]) & (f["_spread"] == s["_known"]), "left")
    return out.drop("_cs_id", "_cs_dt", "_spread", "_known")


def _zero(column: str) -> Column:
    """0 in every row, as a value of the row: Spark would take a constant out of
    the join's keys."""
    return F.pmod(F.xxhash64(column), F.lit(1))


def daily_report_keep_unmatched_from_fact(fact: DataFrame, snapshots: DataFrame,
                                          crm_campaigns: DataFrame, crm_opportunities: DataFrame,
                                          exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Daily report that keeps bid rows and fact rows without snapshot matches
    (their state and zone are NULL), so totals reconcile with the fact."""
    f = launched_fact(fact, exp)
    f = with_campaign_state(f, snapshots, exp.launch_hour)
    zone = crm_scale_zone(crm_campaigns, crm_opportunities, exp.launch_day, how="left") \
        .drop("_crm_opp")
    zone = zone.withColumn("_known", _zero("_crm_id"))
    f = f.withColumn("_f_day", F.substring("dt", 1, 10)) \
        .withColumn("_spread", spread_missing("salesforce_campaign_id", DIMS))
    joined = f.join(zone, (f["salesforce_campaign_id"] == zone["_crm_id"]) & (f["_f_day"] == zone["_crm_day"])
                    & (f["_spread"] == zone["_known"]), "left")
    return _daily_rollup(joined)


def campaign_scale_zone_by_day_from(campaigns: DataFrame, crm_campaigns: DataFrame,
                                    crm_opportunities: DataFrame) -> DataFrame:
    """Each campaign's CRM opportunity and scale zone for every day on which
    both CRM snapshots match exactly."""
    zone = crm_scale_zone(crm_campaigns, crm_opportunities, None)
    camp = campaigns.select(F.col("id").alias("campaign_id"),
                            F.col("salesforce_campaign_id").alias("_sf"))
    out = camp.join(zone, camp["_sf"] == zone["_crm_id"], "inner")
    return out.select("campaign_id", F.to_date("_crm_day").alias("day"),
                      F.col("_crm_opp").alias("opportunity_id"), "scale_zone")


def unmatched_report_rows_from_fact(fact: DataFrame, snapshots: DataFrame,
                                    crm_campaigns: DataFrame, crm_opportunities: DataFrame,
                                    exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Fact rows since launch that the daily report drops, by the first
    missing snapshot: campaign state, CRM campaign, or opportunity."""
    f = fact_since_launch(fact, exp).select("dt", "campaign_id", "salesforce_campaign_id",
                                            "spend_micros")
    f = f.withColumn("_day", F.substring("dt", 1, 10))
    state_keys = snapshots.where(F.col("dt") >= F.lit(exp.launch_hour)) \
        .select(F.col("id").alias("_s_id"), F.col("dt").alias("_s_dt")).distinct() \
        .withColumn("_has_state", F.lit(True))
    crm = crm_campaigns.where(F.col("dt") >= F.lit(exp.launch_day))
    crm_keys = crm.select(F.col("campaign_id_18_digit__c").alias("_k_id"),
                          F.col("dt").alias("_k_day")).distinct() \
        .withColumn("_has_crm", F.lit(True))
    opp_keys = crm_scale_zone(crm_campaigns, crm_opportunities, exp.launch_day) \
        .select(F.col("_crm_id").alias("_o_id"), F.col("_crm_day").alias("_o_day")).distinct() \
        .withColumn("_has_opp", F.lit(True))
    x = f.join(state_keys, (f["campaign_id"] == state_keys["_s_id"])
               & (f["dt"] == state_keys["_s_dt"]), "left")
    x = x.join(crm_keys, (x["salesforce_campaign_id"] == crm_keys["_k_id"])
               & (x["_day"] == crm_keys["_k_day"]), "left")
    x = x.join(opp_keys, (x["salesforce_campaign_id"] == opp_keys["_o_id"])
               & (x["_day"] == opp_keys["_o_day"]), "left")
    reason = (F.when(F.col("_has_state").isNull(), F.lit("no_campaign_state"))
              .when(F.col("_has_crm").isNull(), F.lit("no_crm_campaign"))
              .when(F.col("_has_opp").isNull(), F.lit("no_opportunity")))
    return (x.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(F.to_date("_day").alias("dt"), "reason")
            .agg(F.count(F.lit(1)).alias("fact_rows"),
                 sum_or_zero("spend_micros").cast("long").alias("spend_micros")))


RECONCILED_MEASURES = ["impressions", "spend_micros", "installs", "customer_revenue_micros_d7", "bids"]


def report_reconciliation_from(fact: DataFrame, report: DataFrame,
                               exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Per arrival day and measure: fact total since launch, report total and
    the difference lost to the launch filter and snapshot joins."""
    def totals(df: DataFrame, day: F.Column, prefix: str) -> DataFrame:
        return df.groupBy(day.alias("dt")).agg(
            *[F.coalesce(F.sum(m).cast("double"), F.lit(0.0)).alias(prefix + m)
              for m in RECONCILED_MEASURES])

    ft = totals(fact_since_launch(fact, exp), day_of_label("dt"), "f_")
    rt = totals(report, F.col("dt"), "r_")
    j = ft.join(rt, "dt", "left")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("f_" + m).alias("fact_total"),
                 F.coalesce(F.col("r_" + m), F.lit(0.0)).alias("report_total"))
        for m in RECONCILED_MEASURES]))
    out = j.select("dt", stacked.alias("s")).select("dt", "s.*")
    return out.withColumn("difference", F.col("fact_total") - F.col("report_total"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables


def _snapshots(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "campaign_snapshots"),
            read_table(spark, tables_dir, "crm_campaigns"),
            read_table(spark, tables_dir, "crm_opportunities"))


def _fact(spark: SparkSession, tables_dir: str, exp: Experiment) -> DataFrame:
    from adfunnel.plans.funnel import hourly_funnel

    return hourly_funnel(spark, tables_dir, exp=exp)


def daily_report(spark: SparkSession, tables_dir: str,
                 exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    snaps, crm_c, crm_o = _snapshots(spark, tables_dir)
    return daily_report_from_fact(_fact(spark, tables_dir, exp), snaps,
                                  read_table(spark, tables_dir, "campaigns"), crm_c, crm_o, exp)


def daily_report_keep_unmatched(spark: SparkSession, tables_dir: str,
                                exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    snaps, crm_c, crm_o = _snapshots(spark, tables_dir)
    return daily_report_keep_unmatched_from_fact(_fact(spark, tables_dir, exp), snaps, crm_c,
                                                 crm_o, exp)


def fact_since_launch_job(spark: SparkSession, tables_dir: str,
                          exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return fact_since_launch(_fact(spark, tables_dir, exp), exp)


def fact_with_campaign_state(spark: SparkSession, tables_dir: str,
                             exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    return with_campaign_state(_fact(spark, tables_dir, exp),
                               read_table(spark, tables_dir, "campaign_snapshots"))


def campaign_scale_zone_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, crm_c, crm_o = _snapshots(spark, tables_dir)
    return campaign_scale_zone_by_day_from(read_table(spark, tables_dir, "campaigns"), crm_c, crm_o)


def unmatched_report_rows(spark: SparkSession, tables_dir: str,
                          exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    snaps, crm_c, crm_o = _snapshots(spark, tables_dir)
    return unmatched_report_rows_from_fact(_fact(spark, tables_dir, exp), snaps, crm_c, crm_o, exp)


def snapshots_since(spark: SparkSession, tables_dir: str,
                    exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Hourly campaign snapshots from the launch hour on, all copies kept."""
    return read_table(spark, tables_dir, "campaign_snapshots") \
        .where(F.col("dt") >= F.lit(exp.launch_hour))

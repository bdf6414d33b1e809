"""Audits of the raw logs, dimensions and the hourly fact.

Each audit is one scan plus map-side-combined aggregations; results are small
(per table, hour, rule or key) and never pass through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adfunnel.config import DEFAULT_EXPERIMENT, Experiment
from adfunnel.functions.columns import (
    MS_PER_HOUR,
    ad_format_group,
    country_group,
    first_slot_payout,
    hour_label,
    net_revenue,
    sum_or_zero,
)
from adfunnel.operators import stages
from adfunnel.operators.joins import broadcast_if_bounded
from adfunnel.schemas import EVENT_PATHS, LOG_ID_COLUMNS
from adfunnel.sources.tables import read_log, read_table

LOGS = ["bid_log", "impression_log", "install_log", "app_event_log"]
# Bid-context prefix of each log (app events carry three, see EVENT_PATHS).
LOG_PREFIX = {"bid_log": "", "impression_log": "bid__", "install_log": "impression__bid__"}


def _stack(rows: list[tuple[str, Column]], name: str, value: str) -> Column:
    """Array of (name, value) structs to unpivot a one-row aggregate."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias(name), v.alias(value)) for n, v in rows]))


# ---------------------------------------------------------------------------
# Classifier audits over impressions


def country_group_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw device country -> reporting country group, with volume."""
    imp = read_log(spark, tables_dir, "impression_log")
    out = imp.groupBy(F.col("bid__bid_request__device__geo__country").alias("country")).agg(
        F.count(F.lit(1)).alias("impressions"), sum_or_zero("spend_micros").cast("long").alias("spend_micros"))
    return out.select("country", country_group("country").alias("country_grouped"),
                      "impressions", "spend_micros")


def ad_format_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw creative format -> reporting ad-format group, with volume."""
    imp = read_log(spark, tables_dir, "impression_log")
    out = imp.groupBy(F.col("bid__creative__ad_format").alias("creative_format")).agg(
        F.count(F.lit(1)).alias("impressions"), sum_or_zero("spend_micros").cast("long").alias("spend_micros"))
    return out.select("creative_format", ad_format_group("creative_format").alias("ad_format"),
                      "impressions", "spend_micros")


def payout_type_mix(spark: SparkSession, tables_dir: str,
                    exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Impressions by exchange and first-slot payout terms, with net revenue."""
    imp = read_log(spark, tables_dir, "impression_log")
    slots = F.col("bid__bid_request__impressions")
    payout = first_slot_payout(slots)
    state = (F.when(slots.isNull(), F.lit("null_array"))
             .when(F.size(slots) == 0, F.lit("empty_array"))
             .when(payout.isNull(), F.lit("null_payout"))
             .otherwise(F.lit("present")))
    rows = imp.select(
        F.col("bid__bid_request__exchange").alias("exchange"),
        state.alias("slot_state"),
        F.when(payout.isNotNull(), payout.getField("payout_type")).alias("payout_type"),
        "spend_micros",
        net_revenue("bid__bid_request__exchange", slots, "spend_micros", "mediation_price_micros",
                    exp.house_exchange).alias("nr"),
    )
    return rows.groupBy("exchange", "slot_state", "payout_type").agg(
        F.count(F.lit(1)).alias("impressions"),
        sum_or_zero("spend_micros").cast("long").alias("spend_micros"),
        F.sum("nr").alias("aovx_nr_micros"),
    )


def sample_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid log rows and estimated bids per arrival hour and sampling rate."""
    bids = read_log(spark, tables_dir, "bid_log")
    return bids.groupBy("dt", "sample_rate").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.lit(1.0) / F.col("sample_rate")).alias("bids"))


def credited_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.credited(read_log(spark, tables_dir, "install_log")) \
        .select("install_id", "dt", "is_viewthrough")


def credited_app_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.credited(read_log(spark, tables_dir, "app_event_log")) \
        .select("event_id", "dt", "custom_event_id", "customer_revenue_micros")


def impression_hour_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each impression with the UTC hour it was served (time-zone free)."""
    return read_log(spark, tables_dir, "impression_log") \
        .select("impression_id", "at", hour_label("at").alias("impression_at"))


def impression_net_revenue(spark: SparkSession, tables_dir: str,
                           exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Net revenue of each impression on the house exchange after payout."""
    return read_log(spark, tables_dir, "impression_log").select(
        "impression_id", "dt",
        net_revenue("bid__bid_request__exchange", "bid__bid_request__impressions", "spend_micros",
                    "mediation_price_micros", exp.house_exchange).alias("aovx_nr_micros"))


# ---------------------------------------------------------------------------
# Event timing


def lag_class(lag_ms: Column, window_ms: int) -> Column:
    return (F.when(lag_ms.isNull(), F.lit("no_lag"))
            .when(lag_ms < 0, F.lit("before_impression"))
            .when(lag_ms < F.lit(window_ms), F.lit("in_window"))
            .otherwise(F.lit("after_window")))


def _resolved(spark: SparkSession, tables_dir: str, exp: Experiment) -> DataFrame:
    return stages.resolved_events(read_log(spark, tables_dir, "app_event_log"), exp)


def late_conversion_audit(spark: SparkSession, tables_dir: str,
                          exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Experiment events by timing relative to their impression."""
    ev = _resolved(spark, tables_dir, exp)
    is_target = F.coalesce(F.col("custom_event_id") == F.col("target_event_id"), F.lit(False))
    return ev.groupBy("ab_test_group_id", lag_class(F.col("lag_ms"), exp.window_ms).alias("lag_class")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_target).alias("target_rows"),
             F.sum("customer_revenue_micros").alias("revenue_micros"))


def conversion_lag_histogram(spark: SparkSession, tables_dir: str,
                             exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Events per arm and whole days from impression (floored)."""
    ev = _resolved(spark, tables_dir, exp).where(F.col("lag_ms").isNotNull())
    day_ms = F.lit(86_400_000)
    lag_day = ((F.col("lag_ms") - F.pmod(F.col("lag_ms"), day_ms)) / day_ms).cast("long")
    is_target = F.coalesce(F.col("custom_event_id") == F.col("target_event_id"), F.lit(False))
    return ev.groupBy("ab_test_group_id", lag_day.alias("lag_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_target).alias("target_events"))


# ---------------------------------------------------------------------------
# Arrival-hour checks


def dt_epoch_hour(dt: Column) -> Column:
    """Epoch hour named by an hour label, NULL unless the label is exactly
    ``yyyy-MM-ddTHH:00:00Z`` and names a real UTC hour."""
    shaped = dt.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:00:00Z$")
    ts = F.try_to_timestamp(dt, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    hour = (F.unix_seconds(ts) / F.lit(3600)).cast("long")
    # Round trip: a real hour formats back to the same label.
    real = hour_label(hour * F.lit(MS_PER_HOUR)) == dt
    return F.when(shaped & real, hour)


def _log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [read_log(spark, tables_dir, t).select(F.lit(t).alias("table_name"), "dt", "at")
             for t in LOGS]
    return reduce(DataFrame.unionByName, parts)


def late_arrival_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many hours after the event itself each log's rows arrive."""
    rows = _log_times(spark, tables_dir)
    dt_hour = dt_epoch_hour(F.col("dt"))
    at_hour = ((F.col("at") - F.pmod(F.col("at"), F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)).cast("long")
    delay = dt_hour - at_hour
    bucket = (F.when(delay < 0, F.lit("early")).when(delay == 0, F.lit("0"))
              .when(delay == 1, F.lit("1")).when(delay < 24, F.lit("2-23")).otherwise(F.lit("24+")))
    counted = rows.where(dt_hour.isNotNull() & F.col("at").isNotNull()) \
        .groupBy("table_name", bucket.alias("delay_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("table_name"))
    return counted.withColumn("share", F.col("rows") / total)


LOG_PROBLEMS = ["bad_dt", "dt_before_event", "null_at"]


def _log_problem_flags(df: DataFrame) -> tuple[Column, Column, Column]:
    dt_hour = dt_epoch_hour(F.col("dt"))
    at_hour = ((F.col("at") - F.pmod(F.col("at"), F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)).cast("long")
    bad_dt = dt_hour.isNull()
    before = dt_hour.isNotNull() & F.col("at").isNotNull() & (dt_hour < at_hour)
    null_at = F.col("at").isNull()
    return bad_dt, before, null_at


def log_dt_validation(spark: SparkSession, tables_dir: str,
                      quarantine_path: str | None = None) -> DataFrame:
    """Rows with an unusable arrival hour or event time, per log and problem
    (all 12 combinations, zeros included). With ``quarantine_path`` (a new
    folder), rows whose ``dt`` is unusable are written there, one folder per
    log, and kept out of every aggregate of this job."""
    counts = []
    for t in LOGS:
        df = read_log(spark, tables_dir, t)
        bad_dt, before, null_at = _log_problem_flags(df)
        if quarantine_path is not None:
            df.where(bad_dt).write.mode("errorifexists").parquet(f"{quarantine_path}/{t}")
        agg = df.agg(F.count_if(bad_dt).alias("bad_dt"), F.count_if(before).alias("dt_before_event"),
                     F.count_if(null_at).alias("null_at"))
        counts.append(agg.select(F.lit(t).alias("table_name"),
                                 _stack([(p, F.col(p)) for p in LOG_PROBLEMS], "problem", "row_count")
                                 .alias("s")).select("table_name", "s.problem", "s.row_count"))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------------------
# Keys and repeats


def _contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(kind, id) for every bid context of every log row; app events give one
    per filled path."""
    kinds = [("customer", "customer_id"), ("app", "app_id"), ("campaign", "campaign_id")]
    parts = []
    for t, p in LOG_PREFIX.items():
        df = read_log(spark, tables_dir, t)
        parts.append(df.select(F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), F.col(p + c).alias("id")) for k, c in kinds])).alias("x")))
    ev = read_log(spark, tables_dir, "app_event_log")
    parts.append(ev.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(path + "bid__" + c).alias("id"))
        for path in EVENT_PATHS for k, c in kinds])).alias("x")))
    return reduce(DataFrame.unionByName, parts).select("x.kind", "x.id").where(F.col("id").isNotNull())


def unknown_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids used by the logs but absent from the dimension tables."""
    used = _contexts(spark, tables_dir).groupBy("kind", "id").agg(F.count(F.lit(1)).alias("row_count"))
    known = reduce(DataFrame.unionByName, [
        read_table(spark, tables_dir, t).select(F.lit(k).alias("kind"), F.col("id"))
        for k, t in [("customer", "advertisers"), ("app", "apps"), ("campaign", "campaigns")]
    ]).distinct()
    known = broadcast_if_bounded(known)
    return used.join(known, ["kind", "id"], "left_anti").select("kind", "id", "row_count")


REPEAT_KEYS = {
    "advertisers": ("id", None),
    "apps": ("id", None),
    "campaigns": ("id", None),
    "campaign_snapshots": ("id", "dt"),
    "crm_campaigns": ("campaign_id_18_digit__c", "dt"),
    "crm_opportunities": ("opportunity_id_18_digit__c", "dt"),
}


def repeated_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension and snapshot keys occurring more than once, and how many
    different versions of the row they carry."""
    parts = []
    for t, (key, dt) in REPEAT_KEYS.items():
        df = read_table(spark, tables_dir, t)
        cols = df.columns
        versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        out = versions.groupBy(F.col(key).cast("string").alias("key_value"),
                               (F.col(dt) if dt else F.lit(None).cast("string")).alias("dt")) \
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
        parts.append(out.where(F.col("copies") >= 2).select(F.lit(t).alias("table_name"), "key_value",
                                                            "dt", "copies", "versions"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log and arrival hour: rows, distinct ids, exact repeats and ids
    already delivered in an earlier hour.

    Rows that agree on id and arrival hour are copies of each other (a
    property of the logs), so distinct whole rows per hour are distinct ids.
    """
    parts = []
    for t in LOGS:
        idc = LOG_ID_COLUMNS[t]
        per_id = read_log(spark, tables_dir, t).groupBy("dt", F.col(idc).alias("id")) \
            .agg(F.count(F.lit(1)).alias("_n"))
        first_dt = F.min("dt").over(Window.partitionBy("id"))
        per_id = per_id.withColumn("_redelivered", first_dt < F.col("dt"))
        parts.append(per_id.groupBy("dt").agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
            (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
            F.count_if("_redelivered").alias("redelivered_ids"),
        ).select(F.lit(t).alias("table_name"), "dt", "rows", "distinct_ids", "repeated_rows",
                 "redelivered_ids"))
    return reduce(DataFrame.unionByName, parts)


ANOMALIES = ["null_array", "empty_array", "no_test", "repeated_test", "null_group", "mixed_arms"]


def _assignment_arrays(spark: SparkSession, tables_dir: str, exp: Experiment) -> dict[str, Column]:
    arrays = {t: F.col(p + stages.ASSIGNMENTS) for t, p in LOG_PREFIX.items()}
    arrays["app_event_log"] = F.coalesce(*[F.col(p + "bid__" + stages.ASSIGNMENTS)
                                           for p in exp.assignment_paths])
    return arrays


def assignment_anomalies(spark: SparkSession, tables_dir: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Rows whose experiment assignments are missing, empty, repeated or
    inconsistent, per log (all 24 combinations, zeros included)."""
    parts = []
    for t, arr in _assignment_arrays(spark, tables_dir, exp).items():
        mine = stages.experiment_assignments(arr, exp)
        n_mine = F.size(mine)
        group_ids = F.transform(mine, lambda a: a.getField("group").getField("id"))
        flags = {
            "null_array": arr.isNull(),
            "empty_array": arr.isNotNull() & (F.size(arr) == 0),
            "no_test": arr.isNotNull() & (F.size(arr) > 0) & (n_mine == 0),
            "repeated_test": n_mine >= 2,
            "null_group": F.exists(mine, lambda a: a.getField("group").isNull()
                                   | a.getField("group").getField("id").isNull()),
            "mixed_arms": F.size(F.array_distinct(group_ids)) > 1,
        }
        df = read_log(spark, tables_dir, t)
        agg = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(a) for a, c in flags.items()])
        parts.append(agg.select(F.lit(t).alias("table_name"),
                                _stack([(a, F.col(a)) for a in ANOMALIES], "anomaly", "row_count")
                                .alias("s")).select("table_name", "s.anomaly", "s.row_count"))
    return reduce(DataFrame.unionByName, parts)


def spend_arm_agreement(spark: SparkSession, tables_dir: str,
                        exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Request arm against winning spend-group arm, per stage."""
    parts = [
        stages.bid_rows(read_log(spark, tables_dir, "bid_log"), exp).select(F.lit("bids").alias("stage"), "*"),
        stages.impression_rows(read_log(spark, tables_dir, "impression_log"), exp)
        .select(F.lit("impressions").alias("stage"), "*"),
        stages.install_rows(read_log(spark, tables_dir, "install_log"), exp)
        .select(F.lit("installs").alias("stage"), "*"),
    ]
    rows = reduce(DataFrame.unionByName, [p.select("stage", "ab_test_group_id",
                                                   "spend_based_ab_test_group") for p in parts])
    counted = rows.groupBy("stage", "ab_test_group_id", "spend_based_ab_test_group") \
        .agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("stage", "ab_test_group_id"))
    return counted.withColumn("share", F.col("rows") / total)


def attribution_path_mix(spark: SparkSession, tables_dir: str,
                         exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Which attribution paths events carry, and how many experiment rows
    they yield."""
    ev = read_log(spark, tables_dir, "app_event_log")
    paths = F.concat(*[F.when(F.col(p + "at").isNotNull(), F.lit("1")).otherwise(F.lit("0"))
                       for p in EVENT_PATHS])
    is_credited = F.coalesce((F.col("is_uncredited") == F.lit(False))
                             & (F.col("for_reporting") == F.lit(True)), F.lit(False))
    arr = _assignment_arrays(spark, tables_dir, exp)["app_event_log"]
    n_rows = F.coalesce(F.size(stages.experiment_assignments(arr, exp)), F.lit(0))
    n_rows = F.when(n_rows < 0, F.lit(0)).otherwise(n_rows)
    return ev.groupBy(paths.alias("paths")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_credited).alias("credited"),
        F.sum(F.when(is_credited, n_rows).otherwise(F.lit(0))).cast("long").alias("experiment_rows"),
    )


# ---------------------------------------------------------------------------
# Fact checks


def funnel_invariant_violations_from(fact: DataFrame) -> DataFrame:
    """Rows of the hourly fact that break a law of its measures, per law."""
    checks = {
        "capped_above_uncapped": F.col("capped_customer_revenue_micros_d7")
        > F.col("customer_revenue_micros_d7"),
        "first_above_target": F.col("target_events_first_d7") > F.col("target_events_d7"),
        "negative_count": (F.col("impressions") < 0) | (F.col("installs") < 0)
        | (F.col("target_events_d7") < 0) | (F.col("target_events_first_d7") < 0),
        "spend_without_impressions": (F.col("spend_micros") != 0) & (F.col("impressions") == 0),
    }
    agg = fact.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in checks.items()])
    return agg.select(_stack([(n, F.col(n)) for n in checks], "check_name", "violations").alias("s")) \
        .select("s.check_name", "s.violations")


def funnel_invariant_violations(spark: SparkSession, tables_dir: str,
                                exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    from adfunnel.plans.funnel import hourly_funnel

    return funnel_invariant_violations_from(hourly_funnel(spark, tables_dir, exp=exp))


def log_dt_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation counts, with unusable rows written to a quarantine folder in
    the session's shared work folder."""
    from adfunnel.sources.fact_store import new_run_dir

    return log_dt_validation(spark, tables_dir, new_run_dir(spark, "quarantine"))




def install_lag_by_arm(spark: SparkSession, tables_dir: str,
                       exp: Experiment = DEFAULT_EXPERIMENT) -> DataFrame:
    """Credited installs per arm by whole hours from their impression to the
    install, to check that installs are credited to the right impression hour
    and to see how late attribution arrives. Rows count once per assignment
    to the experiment, like the funnel's install stage."""
    inst = stages.credited(read_log(spark, tables_dir, "install_log"))
    rows = stages.explode_experiment(inst, F.col("impression__bid__" + stages.ASSIGNMENTS), exp)
    lag = F.col("at") - F.col("impression__at")
    hours = ((lag - F.pmod(lag, F.lit(MS_PER_HOUR))) / F.lit(MS_PER_HOUR)).cast("long")
    bucket = (F.when(lag.isNull(), F.lit("no_lag")).when(hours < 0, F.lit("negative"))
              .when(hours == 0, F.lit("0")).when(hours == 1, F.lit("1"))
              .when(hours < 24, F.lit("2-23")).when(hours < 168, F.lit("24-167"))
              .otherwise(F.lit("168+")))
    counted = rows.groupBy(F.col("_assignment.group.id").alias("ab_test_group_id"),
                           bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("installs"))
    total = F.sum("installs").over(Window.partitionBy("ab_test_group_id"))
    return counted.withColumn("share", F.col("installs") / total)

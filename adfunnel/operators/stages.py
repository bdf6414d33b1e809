"""Funnel stages: each log projected onto the 18 reporting dimensions.

A stage is one log seen through its bid-context prefix. ``conform`` expands a
row into one row per assignment to the experiment (the assignment array is
filtered before it is exploded, so non-experiment elements never become rows)
and classifies the context into ``DIMS``. Each stage then carries its own
row-level measures; aggregation happens later, once, over all stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.config import AD_FORMAT_GROUPS, DEFAULT_AD_FORMAT, NAMED_COUNTRIES, Experiment
from adfunnel.functions.columns import (
    ad_format_group,
    bool_text,
    country_group,
    hour_label,
    hour_number,
    in_window,
    net_revenue,
    spend_arm,
)
from adfunnel.schemas import (
    DIMS,
    EVENT_PATHS,
    MEASURE_TYPES,
    MEASURES,
    SPEND_GROUP_LONG,
    SPEND_GROUP_SHORT,
    bid_context,
)

ASSIGNMENTS = "bid_request__ab_test_assignments"


def experiment_assignments(assignments: Column, exp: Experiment) -> Column:
    """The elements of an assignment array that belong to the experiment, or to any
    test with an id if the experiment names none.

    NULL and empty arrays give NULL/empty; an element listed twice stays twice
    unless ``exp.count_repeated_assignments`` is off, which keeps the first.
    """
    mine = F.filter(assignments, lambda a: a.getField("id").isNotNull() if exp.test_id is None
                    else a.getField("id") == F.lit(exp.test_id))
    return mine if exp.count_repeated_assignments else F.slice(mine, 1, 1)


def explode_experiment(df: DataFrame, assignments: Column, exp: Experiment,
                       alias: str = "_assignment") -> DataFrame:
    """One row per experiment assignment of each input row (inner explode)."""
    return df.select("*", F.explode(experiment_assignments(assignments, exp)).alias(alias))


def conformed_dims(prefix: str, exp: Experiment, *, impression_ms: Column | None,
                   viewthrough: Column | None, spend_group: str,
                   treatment_label: str | None = None,
                   assignment: str = "_assignment", hour_numbers: bool = False) -> list[Column]:
    """The 18 dimension columns of a stage, in output order.

    With ``hour_numbers`` the impression hour is the hour number (for
    grouping); ``operators.aggregates.with_hour_labels`` formats it after
    aggregation."""
    p = prefix

    def c(name: str) -> Column:
        return F.col(p + name)

    grp = F.col(assignment).getField("group")
    return [
        _impression_hour(impression_ms, hour_numbers).alias("impression_at"),
        grp.getField("id").alias("ab_test_group_id"),
        grp.getField("name").alias("ab_test_group_name"),
        c("bid_request__exchange").alias("exchange"),
        c("customer_id").alias("customer_id"),
        c("app_id").alias("dest_app_id"),
        c("campaign_id").alias("campaign_id"),
        country_group(c("bid_request__device__geo__country")).alias("country_grouped"),
        bool_text(c("bid_request__non_personalized")).alias("non_personalized"),
        (bool_text(viewthrough) if viewthrough is not None else F.lit("N/A")).alias("is_viewthrough"),
        c("app_platform").alias("platform"),
        c("ad_group_type").alias("ad_group_type"),
        c("price_data__model_type").alias("model_type"),
        c("exploratory").alias("is_exploratory"),
        ad_format_group(c("creative__ad_format")).alias("ad_format"),
        c("campaign_tracker_type").alias("campaign_tracker_type"),
        c("bid_request__auction_type").alias("auction_type"),
        spend_arm(c(spend_group), exp, treatment_label).alias("spend_based_ab_test_group"),
    ]


def _impression_hour(impression_ms: Column | None, hour_numbers: bool) -> Column:
    if impression_ms is None:
        return F.lit(None).cast("long" if hour_numbers else "string")
    return hour_number(impression_ms) if hour_numbers else hour_label(impression_ms)


def fixed_labels(exp: Experiment) -> dict[str, list[str]]:
    """Dimensions whose values are given by rules, not read from a log, with
    every label that the rules can give."""
    return {
        "country_grouped": ["asia pacific", *NAMED_COUNTRIES, "others"],
        "non_personalized": ["true", "false"],
        "is_viewthrough": ["N/A", "true", "false"],
        "ad_format": [*(group for _, group in AD_FORMAT_GROUPS), DEFAULT_AD_FORMAT],
        "spend_based_ab_test_group": [exp.control_label, exp.treatment_label, exp.install_treatment_label,
                                      exp.no_arm_label],
    }


def number_labels(df: DataFrame, exp: Experiment) -> DataFrame:
    """``fixed_labels`` as their number in the list; NULL stays NULL.

    Text keys are most of the bytes that a sum moves, and numbers group alike.
    ``restore_labels`` turns them back after the last shuffle."""
    return df.withColumns({c: F.array_position(F.array(*map(F.lit, labels)), F.col(c)).cast("int")
                           for c, labels in fixed_labels(exp).items()})


def restore_labels(df: DataFrame, exp: Experiment) -> DataFrame:
    """The labels of ``number_labels``. Plain ``element_at`` gives a label also
    where the number is NULL."""
    return df.withColumns({c: F.try_element_at(F.array(*map(F.lit, labels)), F.col(c))
                           for c, labels in fixed_labels(exp).items()})


def zero_measures(owned: dict[str, Column]) -> list[Column]:
    """All 12 measures in order: the stage's own, and typed zeros for the rest."""
    out = []
    for m in MEASURES:
        if m in owned:
            out.append(owned[m].cast(MEASURE_TYPES[m]).alias(m))
        else:
            out.append(F.lit(0).cast(MEASURE_TYPES[m]).alias(m))
    return out


# --------------------------------------------------------------------------
# bids, impressions, installs


def credited(df: DataFrame) -> DataFrame:
    """Rows credited to the campaign and meant for reporting; NULL flags drop."""
    return df.where((F.col("is_uncredited") == F.lit(False)) & (F.col("for_reporting") == F.lit(True)))


def bid_rows(bids: DataFrame, exp: Experiment, keep: tuple[str, ...] = (),
             hour_numbers: bool = False) -> DataFrame:
    """Sampled bids, one row per experiment assignment, with the row's bid
    estimate ``1 / sample_rate``."""
    x = explode_experiment(bids, F.col(ASSIGNMENTS), exp)
    dims = conformed_dims("", exp, impression_ms=None, viewthrough=None,
                          spend_group=SPEND_GROUP_LONG, hour_numbers=hour_numbers)
    return x.select(*keep, "dt", *dims, (F.lit(1.0) / F.col("sample_rate")).alias("bids"))


def impression_rows(impressions: DataFrame, exp: Experiment,
                    keep: tuple[str, ...] = (), hour_numbers: bool = False) -> DataFrame:
    """Impressions, one row per experiment assignment, with delivery measures."""
    x = explode_experiment(impressions, F.col("bid__" + ASSIGNMENTS), exp)
    dims = conformed_dims("bid__", exp, impression_ms=F.col("at"), viewthrough=None,
                          spend_group=SPEND_GROUP_LONG, hour_numbers=hour_numbers)
    return x.select(
        *keep, "dt", *dims,
        F.lit(1).cast("long").alias("impressions"),
        F.col("spend_micros"),
        F.col("revenue_micros"),
        F.col("bid__price_data__conversion_likelihood").alias("expected_val"),
        net_revenue("bid__bid_request__exchange", "bid__bid_request__impressions",
                    "spend_micros", "mediation_price_micros",
                    exp.house_exchange).alias("aovx_nr_micros"),
    )


def install_rows(installs: DataFrame, exp: Experiment, keep: tuple[str, ...] = (),
                 hour_numbers: bool = False) -> DataFrame:
    """Credited installs, one row per experiment assignment, under their
    impression's hour."""
    x = explode_experiment(credited(installs), F.col("impression__bid__" + ASSIGNMENTS), exp)
    dims = conformed_dims("impression__bid__", exp, impression_ms=F.col("impression__at"),
                          viewthrough=F.col("is_viewthrough"), spend_group=SPEND_GROUP_SHORT,
                          treatment_label=exp.install_treatment_label, hour_numbers=hour_numbers)
    return x.select(*keep, "dt", *dims, F.lit(1).cast("long").alias("installs"))


# --------------------------------------------------------------------------
# in-app events


RESOLVED_FIELDS = ["auction_id", "at", "bid__campaign_target_event_id"] + [
    "bid__" + f.name for f in bid_context("", SPEND_GROUP_SHORT)
    if f.name != ASSIGNMENTS
]


def resolved_events(events: DataFrame, exp: Experiment,
                    paths: tuple[str, ...] = EVENT_PATHS, hour_numbers: bool = False,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Credited events with their attribution paths resolved, one row per
    experiment assignment.

    Each field is, field by field, the first non-NULL among the paths in
    priority order, so one row can mix paths. The assignment array comes from
    the first non-NULL array among ``exp.assignment_paths`` only; an empty
    array there wins over a filled later one.
    """
    ev = credited(events)
    resolved = [F.coalesce(*[F.col(p + f) for p in paths]).alias("_r_" + f) for f in RESOLVED_FIELDS]
    arr = F.coalesce(*[F.col(p + "bid__" + ASSIGNMENTS) for p in exp.assignment_paths])
    base = ev.select(
        "event_id", "dt", "at", "custom_event_id", "customer_revenue_micros",
        "is_viewthrough", "first_occurrence", *resolved,
        F.explode(experiment_assignments(arr, exp)).alias("_assignment"),
    )
    dims = conformed_dims("_r_bid__", exp, impression_ms=F.col("_r_at"),
                          viewthrough=F.col("is_viewthrough"), spend_group=SPEND_GROUP_SHORT,
                          hour_numbers=hour_numbers)
    return base.select(
        *keep, "event_id", "dt",
        F.col("_r_auction_id").alias("auction_id"),
        F.col("_r_at").alias("impression_ms"),
        F.col("_r_bid__campaign_target_event_id").alias("target_event_id"),
        (F.col("at") - F.col("_r_at")).alias("lag_ms"),
        *dims,
        "at", "custom_event_id", "customer_revenue_micros", "first_occurrence",
    )


RESOLVE_EVENT_PATHS_COLUMNS = ["event_id", "dt", "auction_id", "impression_ms", "target_event_id",
                               "lag_ms"] + DIMS


def event_measures(resolved: DataFrame, exp: Experiment, keep: tuple[str, ...] = ()) -> DataFrame:
    """Row-level seven-day measures of resolved events.

    Events outside the window (or with no impression time) contribute 0 to
    every measure; an in-window event with NULL revenue contributes NULL.
    """
    win = in_window(F.col("at"), F.col("impression_ms"), exp.window_ms)
    is_target = F.col("custom_event_id") == F.col("target_event_id")
    # A NULL condition counts as false, exactly like the else branch of CASE.
    target_hit = F.coalesce(win & is_target, F.lit(False))
    first_hit = F.coalesce(win & is_target & F.col("first_occurrence"), F.lit(False))
    return resolved.select(
        *keep, "dt", "auction_id", *DIMS,
        F.when(target_hit, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("target_events_d7"),
        F.when(F.coalesce(win, F.lit(False)), F.col("customer_revenue_micros"))
        .otherwise(F.lit(0).cast("long")).alias("customer_revenue_micros_d7"),
        F.when(first_hit, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("target_events_first_d7"),
    )

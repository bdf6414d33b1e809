"""Declared schemas of the inputs, and the column lists of the outputs.

Logs are wide: nested records are flattened into column names joined by
``__``. The same bid context appears in every log under its own prefix, so the
context is declared once and prefixed per log.
"""

from __future__ import annotations

from pyspark.sql import types as T

ASSIGNMENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("group", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
    ])),
])
ASSIGNMENTS = T.ArrayType(ASSIGNMENT)
ID_ARRAY = T.ArrayType(T.LongType())
AD_SLOTS = T.ArrayType(T.StructType([
    T.StructField("payout", T.StructType([
        T.StructField("payout_type", T.StringType()),
        T.StructField("publisher_flat_cpm_micros", T.LongType()),
        T.StructField("publisher_revenue_share", T.DoubleType()),
    ])),
]))

# The spend-group column is spelled differently in the conversion logs.
SPEND_GROUP_LONG = "auction_result__winner__spend_group__ab_test_group_ids"
SPEND_GROUP_SHORT = "spend_group_ab_test_group_ids"


def bid_context(prefix: str = "", spend_group: str = SPEND_GROUP_LONG) -> list[T.StructField]:
    """The 15 bid-context fields under ``prefix``."""
    fields = [
        ("bid_request__ab_test_assignments", ASSIGNMENTS),
        ("bid_request__exchange", T.StringType()),
        ("customer_id", T.LongType()),
        ("app_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("bid_request__device__geo__country", T.StringType()),
        ("bid_request__non_personalized", T.BooleanType()),
        ("app_platform", T.StringType()),
        ("ad_group_type", T.StringType()),
        ("price_data__model_type", T.StringType()),
        ("exploratory", T.BooleanType()),
        ("creative__ad_format", T.StringType()),
        ("campaign_tracker_type", T.StringType()),
        ("bid_request__auction_type", T.StringType()),
        (spend_group, ID_ARRAY),
    ]
    return [T.StructField(prefix + name, dtype) for name, dtype in fields]


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype)


BID_LOG = T.StructType(
    [_f("bid_id", T.LongType())]
    + bid_context("")
    + [_f("at", T.LongType()), _f("sample_rate", T.DoubleType()), _f("dt", T.StringType())]
)

IMPRESSION_LOG = T.StructType(
    [_f("impression_id", T.LongType()), _f("at", T.LongType())]
    + bid_context("bid__")
    + [
        _f("bid__auction_id", T.StringType()),
        _f("bid__price_data__conversion_likelihood", T.DoubleType()),
        _f("bid__bid_request__impressions", AD_SLOTS),
        _f("spend_micros", T.LongType()),
        _f("revenue_micros", T.LongType()),
        _f("mediation_price_micros", T.LongType()),
        _f("dt", T.StringType()),
    ]
)

INSTALL_LOG = T.StructType(
    [
        _f("install_id", T.LongType()),
        _f("at", T.LongType()),
        _f("impression__at", T.LongType()),
        _f("impression__auction_id", T.StringType()),
    ]
    + bid_context("impression__bid__", SPEND_GROUP_SHORT)
    + [
        _f("is_viewthrough", T.BooleanType()),
        _f("is_uncredited", T.BooleanType()),
        _f("for_reporting", T.BooleanType()),
        _f("dt", T.StringType()),
    ]
)

# Attribution paths of an in-app event, in priority order.
EVENT_PATHS = ("install_imp__", "reeng_imp__", "attrib_imp__")


def _event_path(path: str) -> list[T.StructField]:
    return [
        _f(path + "auction_id", T.StringType()),
        _f(path + "at", T.LongType()),
        _f(path + "bid__campaign_target_event_id", T.LongType()),
    ] + bid_context(path + "bid__", SPEND_GROUP_SHORT)


APP_EVENT_LOG = T.StructType(
    [
        _f("event_id", T.LongType()),
        _f("at", T.LongType()),
        _f("custom_event_id", T.LongType()),
        _f("customer_revenue_micros", T.LongType()),
        _f("is_viewthrough", T.BooleanType()),
        _f("first_occurrence", T.BooleanType()),
        _f("is_uncredited", T.BooleanType()),
        _f("for_reporting", T.BooleanType()),
    ]
    + [fld for path in EVENT_PATHS for fld in _event_path(path)]
    + [_f("dt", T.StringType())]
)

ADVERTISERS = T.StructType([_f("id", T.LongType()), _f("company", T.StringType())])
APPS = T.StructType([
    _f("id", T.LongType()), _f("display_name", T.StringType()),
    _f("platform", T.StringType()), _f("customer_id", T.LongType()),
])
CAMPAIGNS = T.StructType([
    _f("id", T.LongType()), _f("display_name", T.StringType()),
    _f("salesforce_campaign_id", T.StringType()),
    _f("customer_id", T.LongType()), _f("app_id", T.LongType()),
])
CAMPAIGN_SNAPSHOTS = T.StructType([
    _f("id", T.LongType()), _f("revenue_type", T.StringType()),
    _f("current_optimization_state", T.StringType()), _f("dt", T.StringType()),
])
CRM_CAMPAIGNS = T.StructType([
    _f("campaign_id_18_digit__c", T.StringType()), _f("opportunity__c", T.StringType()),
    _f("dt", T.StringType()),
])
CRM_OPPORTUNITIES = T.StructType([
    _f("opportunity_id_18_digit__c", T.StringType()), _f("scale_zone__c", T.StringType()),
    _f("dt", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bid_log": BID_LOG,
    "impression_log": IMPRESSION_LOG,
    "install_log": INSTALL_LOG,
    "app_event_log": APP_EVENT_LOG,
    "advertisers": ADVERTISERS,
    "apps": APPS,
    "campaigns": CAMPAIGNS,
    "campaign_snapshots": CAMPAIGN_SNAPSHOTS,
    "crm_campaigns": CRM_CAMPAIGNS,
    "crm_opportunities": CRM_OPPORTUNITIES,
}

LOG_ID_COLUMNS = {
    "bid_log": "bid_id",
    "impression_log": "impression_id",
    "install_log": "install_id",
    "app_event_log": "event_id",
}

# The 18 reporting dimensions, in output order.
DIMS = [
    "impression_at", "ab_test_group_id", "ab_test_group_name", "exchange", "customer_id",
    "dest_app_id", "campaign_id", "country_grouped", "non_personalized", "is_viewthrough",
    "platform", "ad_group_type", "model_type", "is_exploratory", "ad_format",
    "campaign_tracker_type", "auction_type", "spend_based_ab_test_group",
]

NAMES = ["customer_name", "dest_app_name", "campaign_name", "salesforce_campaign_id"]

# The 12 additive measures, in output order, with their types.
MEASURE_TYPES = {
    "impressions": T.LongType(),
    "spend_micros": T.LongType(),
    "revenue_micros": T.LongType(),
    "installs": T.LongType(),
    "target_events_d7": T.LongType(),
    "customer_revenue_micros_d7": T.LongType(),
    "target_events_first_d7": T.LongType(),
    "capped_customer_revenue_micros_d7": T.LongType(),
    "squared_capped_customer_revenue_d7": T.DoubleType(),
    "expected_val": T.DoubleType(),
    "bids": T.DoubleType(),
    "aovx_nr_micros": T.DoubleType(),
}
MEASURES = list(MEASURE_TYPES)

# Columns of the stored hourly fact, in order; dt is also its partition column.
FACT_COLUMNS = DIMS + NAMES + MEASURES + ["dt"]
FACT_KEYS = ["dt"] + DIMS + NAMES

# Columns of the daily report, in order.
REPORT_KEYS = (
    ["impression_at", "dt"] + DIMS[1:] + ["customer_name", "dest_app_name", "campaign_name",
                                           "revenue_type", "current_optimization_state",
                                           "scale_zone"]
)
REPORT_COLUMNS = REPORT_KEYS + MEASURES

# SQL types of all columns of the stored fact and the stored report.
COLUMN_TYPES = (
    dict.fromkeys(FACT_KEYS + REPORT_KEYS, "string")
    | dict.fromkeys(["ab_test_group_id", "customer_id", "dest_app_id", "campaign_id"], "bigint")
    | {"is_exploratory": "boolean"}
    | {name: t.simpleString() for name, t in MEASURE_TYPES.items()}
)

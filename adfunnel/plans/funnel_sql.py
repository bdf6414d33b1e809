"""Check SQL (DuckDB dialect) for the funnel stages and the hourly funnel.

Each constant states, in plain SQL over the raw tables registered as views
under their own names, what the matching Spark job returns; the tests run
both and compare. The SQL is written for clarity, not speed.

DuckDB notes: ``at`` is a keyword and is quoted; ``||`` is used instead of
CONCAT because CONCAT skips NULLs; bigint sums are cast back to BIGINT.
"""

from __future__ import annotations

APAC = ("'ZA','KE','AE','SA','BH','KW','OM','QA','LB','JO','SY','IQ','IR','IL','PS','CY','YE',"
        "'EG','TR','AZ','AM','GE','KZ','UZ','TM','AF','PK','KG','TJ','SG','ID','MY','KR','TW',"
        "'HK','PH','TH','VN'")


def _hour(ms: str) -> str:
    return (f"strftime(make_timestamp((({ms}) // 3600000) * 3600000 * 1000), "
            f"'%Y-%m-%dT%H:00:00Z')")


def _dims(p: str, impression_ms: str | None, viewthrough: str | None, spend_ids: str,
          treatment_label: str = "experiment") -> str:
    """The 18 dimensions for a context under prefix ``p``; ``a`` is the assignment."""
    hour = _hour(impression_ms) if impression_ms else "CAST(NULL AS VARCHAR)"
    vt = f"CAST({viewthrough} AS VARCHAR)" if viewthrough else "'N/A'"
    country = f"{p}bid_request__device__geo__country"
    fmt = f"{p}creative__ad_format"
    return f"""
      {hour} AS impression_at,
      a."group".id AS ab_test_group_id,
      a."group".name AS ab_test_group_name,
      {p}bid_request__exchange AS exchange,
      {p}customer_id AS customer_id,
      {p}app_id AS dest_app_id,
      {p}campaign_id AS campaign_id,
      CASE WHEN {country} IN ({APAC}) THEN 'asia pacific'
           WHEN {country} IN ('US','GB','IN','JP','BR') THEN {country}
           ELSE 'others' END AS country_grouped,
      CAST({p}bid_request__non_personalized AS VARCHAR) AS non_personalized,
      {vt} AS is_viewthrough,
      {p}app_platform AS platform,
      {p}ad_group_type AS ad_group_type,
      {p}price_data__model_type AS model_type,
      {p}exploratory AS is_exploratory,
      CASE WHEN {fmt} = 'video' THEN 'VAST'
           WHEN {fmt} = 'native' THEN 'native'
           WHEN {fmt} IN ('320x50', '728x90') THEN 'banner'
           WHEN {fmt} = '300x250' THEN 'mrec'
           ELSE 'html-interstitial' END AS ad_format,
      {p}campaign_tracker_type AS campaign_tracker_type,
      {p}bid_request__auction_type AS auction_type,
      CASE WHEN list_contains({p}{spend_ids}, 2457) THEN 'control'
           WHEN list_contains({p}{spend_ids}, 2519) THEN '{treatment_label}'
           ELSE 'none' END AS spend_based_ab_test_group"""


DIM_LIST = ("impression_at, ab_test_group_id, ab_test_group_name, exchange, customer_id, "
            "dest_app_id, campaign_id, country_grouped, non_personalized, is_viewthrough, "
            "platform, ad_group_type, model_type, is_exploratory, ad_format, "
            "campaign_tracker_type, auction_type, spend_based_ab_test_group")


def _explode(table: str, array: str, where: str = "TRUE") -> str:
    return (f"(SELECT t.*, UNNEST(list_filter(t.{array}, lambda x: x.id = 1101)) AS a "
            f"FROM {table} t WHERE {where})")


CREDITED = "is_uncredited = false AND for_reporting = true"

BID_ROWS_SQL = f"""
SELECT dt, {_dims('', None, None, 'auction_result__winner__spend_group__ab_test_group_ids')},
       1.0 / sample_rate AS bids
FROM {_explode('bid_log', 'bid_request__ab_test_assignments')}
"""

IMPRESSION_ROWS_SQL = f"""
SELECT dt, {_dims('bid__', '"at"', None, 'auction_result__winner__spend_group__ab_test_group_ids')},
       spend_micros, revenue_micros,
       bid__price_data__conversion_likelihood AS expected_val,
       CASE WHEN bid__bid_request__exchange = 'OWNED'
                 AND bid__bid_request__impressions[1].payout.payout_type = 'FLAT_CPM'
            THEN CAST(spend_micros - bid__bid_request__impressions[1].payout.publisher_flat_cpm_micros // 1000 AS DOUBLE)
            WHEN bid__bid_request__exchange = 'OWNED'
                 AND bid__bid_request__impressions[1].payout.payout_type = 'REVENUE_SHARE'
            THEN spend_micros * (1.0 - bid__bid_request__impressions[1].payout.publisher_revenue_share)
            WHEN bid__bid_request__exchange = 'OWNED'
                 AND bid__bid_request__impressions[1].payout.payout_type = 'HEADER_BIDDING'
            THEN CAST(spend_micros - mediation_price_micros AS DOUBLE)
            ELSE 0.0 END AS aovx_nr_micros
FROM {_explode('impression_log', 'bid__bid_request__ab_test_assignments')}
"""

INSTALL_ROWS_SQL = f"""
SELECT dt, {_dims('impression__bid__', 'impression__at', 'is_viewthrough',
                  'spend_group_ab_test_group_ids', 'win-and-imp-02-98-rescaled')}
FROM {_explode('install_log', 'impression__bid__bid_request__ab_test_assignments', CREDITED)}
"""

_PATHS = ("install_imp__", "reeng_imp__", "attrib_imp__")
_EVENT_FIELDS = (
    "auction_id", "at", "bid__campaign_target_event_id", "bid__bid_request__exchange",
    "bid__customer_id", "bid__app_id", "bid__campaign_id", "bid__bid_request__device__geo__country",
    "bid__bid_request__non_personalized", "bid__app_platform", "bid__ad_group_type",
    "bid__price_data__model_type", "bid__exploratory", "bid__creative__ad_format",
    "bid__campaign_tracker_type", "bid__bid_request__auction_type",
    "bid__spend_group_ab_test_group_ids",
)
_COALESCED = ",\n       ".join(
    f"COALESCE({', '.join(p + f for p in _PATHS)}) AS r_{f}" for f in _EVENT_FIELDS)

RESOLVED_EVENTS_SQL = f"""
SELECT event_id, dt, r_auction_id AS auction_id, r_at AS impression_ms,
       r_bid__campaign_target_event_id AS target_event_id, "at" - r_at AS lag_ms,
       {_dims('r_bid__', 'r_at', 'is_viewthrough', 'spend_group_ab_test_group_ids')},
       "at", custom_event_id, customer_revenue_micros, first_occurrence
FROM (
  SELECT e.*, {_COALESCED},
         UNNEST(list_filter(COALESCE(install_imp__bid__bid_request__ab_test_assignments,
                                     reeng_imp__bid__bid_request__ab_test_assignments),
                            lambda x: x.id = 1101)) AS a
  FROM app_event_log e
  WHERE {CREDITED}
)
"""

PER_AUCTION_SQL = f"""
SELECT dt, auction_id, {DIM_LIST},
       CAST(SUM(CASE WHEN "at" - impression_ms < 604800000 AND custom_event_id = target_event_id
                     THEN 1 ELSE 0 END) AS BIGINT) AS target_events_d7,
       CAST(SUM(CASE WHEN "at" - impression_ms < 604800000 THEN customer_revenue_micros ELSE 0 END)
            AS BIGINT) AS customer_revenue_micros_d7,
       CAST(SUM(CASE WHEN "at" - impression_ms < 604800000 AND custom_event_id = target_event_id
                          AND first_occurrence THEN 1 ELSE 0 END) AS BIGINT) AS target_events_first_d7
FROM ({RESOLVED_EVENTS_SQL})
GROUP BY ALL
"""

_CAPPED = """CAST(SUM(CASE WHEN customer_revenue_micros_d7 > 500000000 THEN 500000000
                     ELSE customer_revenue_micros_d7 END) AS BIGINT) AS capped_customer_revenue_micros_d7,
       SUM(POWER(CASE WHEN CAST(customer_revenue_micros_d7 AS DOUBLE) / 1e6 > 500 THEN 500.0
                      ELSE CAST(customer_revenue_micros_d7 AS DOUBLE) / 1e6 END, 2))
           AS squared_capped_customer_revenue_d7"""

ESTIMATED_BIDS_SQL = f"""
SELECT dt, {DIM_LIST}, SUM(bids) AS bids FROM ({BID_ROWS_SQL}) GROUP BY ALL
"""

DELIVERY_TOTALS_SQL = f"""
SELECT dt, {DIM_LIST}, COUNT(*) AS impressions,
       CAST(SUM(spend_micros) AS BIGINT) AS spend_micros,
       CAST(SUM(revenue_micros) AS BIGINT) AS revenue_micros
FROM ({IMPRESSION_ROWS_SQL}) GROUP BY ALL
"""

EXPECTED_CONVERSIONS_SQL = f"""
SELECT dt, {DIM_LIST}, SUM(expected_val) AS expected_val FROM ({IMPRESSION_ROWS_SQL}) GROUP BY ALL
"""

NET_REVENUE_TOTALS_SQL = f"""
SELECT dt, {DIM_LIST}, SUM(aovx_nr_micros) AS aovx_nr_micros FROM ({IMPRESSION_ROWS_SQL}) GROUP BY ALL
"""

INSTALL_COUNTS_SQL = f"""
SELECT dt, {DIM_LIST}, COUNT(*) AS installs FROM ({INSTALL_ROWS_SQL}) GROUP BY ALL
"""

TARGET_EVENTS_D7_SQL = f"""
SELECT dt, {DIM_LIST}, CAST(SUM(target_events_d7) AS BIGINT) AS target_events_d7
FROM ({PER_AUCTION_SQL}) GROUP BY ALL
"""

FIRST_TARGET_EVENTS_D7_SQL = f"""
SELECT dt, {DIM_LIST}, CAST(SUM(target_events_first_d7) AS BIGINT) AS target_events_first_d7
FROM ({PER_AUCTION_SQL}) GROUP BY ALL
"""

WINDOWED_REVENUE_D7_SQL = f"""
SELECT dt, {DIM_LIST}, CAST(SUM(customer_revenue_micros_d7) AS BIGINT) AS customer_revenue_micros_d7
FROM ({PER_AUCTION_SQL}) GROUP BY ALL
"""

CAPPED_AUCTION_REVENUE_SQL = f"""
SELECT dt, {DIM_LIST}, {_CAPPED} FROM ({PER_AUCTION_SQL}) GROUP BY ALL
"""

DOWNFUNNEL_TOTALS_SQL = f"""
SELECT dt, {DIM_LIST},
       CAST(SUM(target_events_d7) AS BIGINT) AS target_events_d7,
       CAST(SUM(customer_revenue_micros_d7) AS BIGINT) AS customer_revenue_micros_d7,
       CAST(SUM(target_events_first_d7) AS BIGINT) AS target_events_first_d7,
       {_CAPPED}
FROM ({PER_AUCTION_SQL}) GROUP BY ALL
"""

# The hourly fact: every stage summed per arrival hour and dimension set, then
# joined to the names and summed again per the 22 keys (names included).
HOURLY_FUNNEL_SQL = f"""
WITH funnel AS (
  SELECT dt, {DIM_LIST}, 0 AS impressions, 0 AS spend_micros, 0 AS revenue_micros, 0 AS installs,
         0 AS target_events_d7, 0 AS customer_revenue_micros_d7, 0 AS target_events_first_d7,
         0 AS capped_customer_revenue_micros_d7, 0.0 AS squared_capped_customer_revenue_d7,
         0.0 AS expected_val, bids, 0.0 AS aovx_nr_micros
  FROM ({ESTIMATED_BIDS_SQL})
  UNION ALL
  SELECT dt, {DIM_LIST}, COUNT(*), SUM(spend_micros), SUM(revenue_micros), 0, 0, 0, 0, 0, 0.0,
         SUM(expected_val), 0.0, SUM(aovx_nr_micros)
  FROM ({IMPRESSION_ROWS_SQL}) GROUP BY ALL
  UNION ALL
  SELECT dt, {DIM_LIST}, 0, 0, 0, installs, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0
  FROM ({INSTALL_COUNTS_SQL})
  UNION ALL
  SELECT dt, {DIM_LIST}, 0, 0, 0, 0, target_events_d7, customer_revenue_micros_d7,
         target_events_first_d7, capped_customer_revenue_micros_d7,
         squared_capped_customer_revenue_d7, 0.0, 0.0, 0.0
  FROM ({DOWNFUNNEL_TOTALS_SQL})
)
SELECT f.impression_at, f.ab_test_group_id, f.ab_test_group_name, f.exchange, f.customer_id,
       f.dest_app_id, f.campaign_id, f.country_grouped, f.non_personalized, f.is_viewthrough,
       f.platform, f.ad_group_type, f.model_type, f.is_exploratory, f.ad_format,
       f.campaign_tracker_type, f.auction_type, f.spend_based_ab_test_group,
       adv.company AS customer_name, ap.display_name AS dest_app_name,
       c.display_name AS campaign_name, c.salesforce_campaign_id AS salesforce_campaign_id,
       CAST(SUM(impressions) AS BIGINT) AS impressions,
       CAST(SUM(spend_micros) AS BIGINT) AS spend_micros,
       CAST(SUM(revenue_micros) AS BIGINT) AS revenue_micros,
       CAST(SUM(installs) AS BIGINT) AS installs,
       CAST(SUM(target_events_d7) AS BIGINT) AS target_events_d7,
       CAST(SUM(customer_revenue_micros_d7) AS BIGINT) AS customer_revenue_micros_d7,
       CAST(SUM(target_events_first_d7) AS BIGINT) AS target_events_first_d7,
       CAST(SUM(capped_customer_revenue_micros_d7) AS BIGINT) AS capped_customer_revenue_micros_d7,
       SUM(squared_capped_customer_revenue_d7) AS squared_capped_customer_revenue_d7,
       SUM(expected_val) AS expected_val,
       SUM(bids) AS bids,
       SUM(aovx_nr_micros) AS aovx_nr_micros,
       f.dt
FROM funnel f
LEFT JOIN advertisers adv ON f.customer_id = adv.id
LEFT JOIN apps ap ON f.dest_app_id = ap.id
LEFT JOIN campaigns c ON f.campaign_id = c.id
GROUP BY ALL
"""

"""Check SQL (DuckDB dialect) for the audits and the row-level readers."""

from __future__ import annotations

from adfunnel.plans.funnel_sql import (
    APAC,
    BID_ROWS_SQL,
    DIM_LIST,
    HOURLY_FUNNEL_SQL,
    IMPRESSION_ROWS_SQL,
    INSTALL_ROWS_SQL,
    PER_AUCTION_SQL,
    RESOLVED_EVENTS_SQL,
    _dims,
    _explode,
    _hour,
)

BIDS_IN_HOURS_SQL = "SELECT * FROM bid_log"
IMPRESSIONS_IN_HOURS_SQL = "SELECT * FROM impression_log"
INSTALLS_IN_HOURS_SQL = "SELECT * FROM install_log"
APP_EVENTS_IN_HOURS_SQL = "SELECT * FROM app_event_log"

CREDITED_INSTALLS_SQL = """
SELECT install_id, dt, is_viewthrough FROM install_log
WHERE is_uncredited = false AND for_reporting = true
"""

CREDITED_APP_EVENTS_SQL = """
SELECT event_id, dt, custom_event_id, customer_revenue_micros FROM app_event_log
WHERE is_uncredited = false AND for_reporting = true
"""

IMPRESSION_HOUR_LABELS_SQL = f"""
SELECT impression_id, "at", {_hour('"at"')} AS impression_at FROM impression_log
"""

_NET = """CASE WHEN bid__bid_request__exchange = 'OWNED'
                 AND bid__bid_request__impressions[1].payout.payout_type = 'FLAT_CPM'
            THEN CAST(spend_micros - bid__bid_request__impressions[1].payout.publisher_flat_cpm_micros // 1000 AS DOUBLE)
            WHEN bid__bid_request__exchange = 'OWNED'
                 AND bid__bid_request__impressions[1].payout.payout_type = 'REVENUE_SHARE'
            THEN spend_micros * (1.0 - bid__bid_request__impressions[1].payout.publisher_revenue_share)
            WHEN bid__bid_request__exchange = 'OWNED'
                 AND bid__bid_request__impressions[1].payout.payout_type = 'HEADER_BIDDING'
            THEN CAST(spend_micros - mediation_price_micros AS DOUBLE)
            ELSE 0.0 END"""

IMPRESSION_NET_REVENUE_SQL = f"""
SELECT impression_id, dt, {_NET} AS aovx_nr_micros FROM impression_log
"""

COUNTRY_GROUP_MIX_SQL = f"""
SELECT bid__bid_request__device__geo__country AS country,
       CASE WHEN bid__bid_request__device__geo__country IN ({APAC}) THEN 'asia pacific'
            WHEN bid__bid_request__device__geo__country IN ('US','GB','IN','JP','BR')
              THEN bid__bid_request__device__geo__country
            ELSE 'others' END AS country_grouped,
       COUNT(*) AS impressions, CAST(COALESCE(SUM(spend_micros), 0) AS BIGINT) AS spend_micros
FROM impression_log GROUP BY ALL
"""

AD_FORMAT_MIX_SQL = """
SELECT bid__creative__ad_format AS creative_format,
       CASE WHEN bid__creative__ad_format = 'video' THEN 'VAST'
            WHEN bid__creative__ad_format = 'native' THEN 'native'
            WHEN bid__creative__ad_format IN ('320x50', '728x90') THEN 'banner'
            WHEN bid__creative__ad_format = '300x250' THEN 'mrec'
            ELSE 'html-interstitial' END AS ad_format,
       COUNT(*) AS impressions, CAST(COALESCE(SUM(spend_micros), 0) AS BIGINT) AS spend_micros
FROM impression_log GROUP BY ALL
"""

PAYOUT_TYPE_MIX_SQL = f"""
SELECT bid__bid_request__exchange AS exchange,
       CASE WHEN bid__bid_request__impressions IS NULL THEN 'null_array'
            WHEN len(bid__bid_request__impressions) = 0 THEN 'empty_array'
            WHEN bid__bid_request__impressions[1].payout IS NULL THEN 'null_payout'
            ELSE 'present' END AS slot_state,
       bid__bid_request__impressions[1].payout.payout_type AS payout_type,
       COUNT(*) AS impressions, CAST(COALESCE(SUM(spend_micros), 0) AS BIGINT) AS spend_micros,
       SUM({_NET}) AS aovx_nr_micros
FROM impression_log GROUP BY ALL
"""

SAMPLE_RATE_PROFILE_SQL = """
SELECT dt, sample_rate, COUNT(*) AS "rows", SUM(1.0 / sample_rate) AS bids
FROM bid_log GROUP BY ALL
"""

CONFORMED_IMPRESSIONS_SQL = f"""
SELECT impression_id, dt,
       {_dims('bid__', '"at"', None, 'auction_result__winner__spend_group__ab_test_group_ids')}
FROM {_explode('impression_log', 'bid__bid_request__ab_test_assignments')}
"""

EXPERIMENT_ASSIGNMENT_ROWS_SQL = """
SELECT bid_id, dt, a."group".id AS ab_test_group_id, a."group".name AS ab_test_group_name
FROM (SELECT bid_id, dt, UNNEST(list_filter(bid_request__ab_test_assignments,
                                            lambda x: x.id = 1101)) AS a FROM bid_log)
"""

RESOLVE_EVENT_PATHS_SQL = f"""
SELECT event_id, dt, auction_id, impression_ms, target_event_id, lag_ms, {DIM_LIST}
FROM ({RESOLVED_EVENTS_SQL})
"""

_LAG_CLASS = """CASE WHEN lag_ms IS NULL THEN 'no_lag'
            WHEN lag_ms < 0 THEN 'before_impression'
            WHEN lag_ms < 604800000 THEN 'in_window'
            ELSE 'after_window' END"""

LATE_CONVERSION_AUDIT_SQL = f"""
SELECT ab_test_group_id, {_LAG_CLASS} AS lag_class, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE custom_event_id = target_event_id) AS target_rows,
       CAST(SUM(customer_revenue_micros) AS BIGINT) AS revenue_micros
FROM ({RESOLVED_EVENTS_SQL}) GROUP BY ALL
"""

CONVERSION_LAG_HISTOGRAM_SQL = f"""
SELECT ab_test_group_id, CAST(floor(lag_ms / 86400000.0) AS BIGINT) AS lag_day, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE custom_event_id = target_event_id) AS target_events
FROM ({RESOLVED_EVENTS_SQL}) WHERE lag_ms IS NOT NULL GROUP BY ALL
"""

_LOG_TIMES = """
SELECT 'bid_log' AS table_name, dt, "at" FROM bid_log
UNION ALL SELECT 'impression_log', dt, "at" FROM impression_log
UNION ALL SELECT 'install_log', dt, "at" FROM install_log
UNION ALL SELECT 'app_event_log', dt, "at" FROM app_event_log
"""

_VALID_DT = f"""(dt IS NOT NULL AND regexp_full_match(dt, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:00:00Z')
  AND try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
  AND strftime(try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:00:00Z') = dt)"""

_DT_HOUR = "CAST(epoch(try_strptime(dt, '%Y-%m-%dT%H:%M:%SZ')) // 3600 AS BIGINT)"

LATE_ARRIVAL_SHARE_SQL = f"""
WITH t AS (
  SELECT table_name, {_DT_HOUR} - ("at" // 3600000) AS delay FROM ({_LOG_TIMES})
  WHERE {_VALID_DT} AND "at" IS NOT NULL
), b AS (
  SELECT table_name,
         CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN '0' WHEN delay = 1 THEN '1'
              WHEN delay < 24 THEN '2-23' ELSE '24+' END AS delay_bucket,
         COUNT(*) AS "rows"
  FROM t GROUP BY ALL
)
SELECT table_name, delay_bucket, "rows", "rows" / SUM("rows") OVER (PARTITION BY table_name) AS share
FROM b
"""

LOG_DT_VALIDATION_SQL = f"""
WITH t AS (SELECT * FROM ({_LOG_TIMES})),
c AS (
  SELECT table_name,
         COUNT(*) FILTER (WHERE NOT {_VALID_DT}) AS bad_dt,
         COUNT(*) FILTER (WHERE {_VALID_DT} AND "at" IS NOT NULL
                          AND {_DT_HOUR} < "at" // 3600000) AS dt_before_event,
         COUNT(*) FILTER (WHERE "at" IS NULL) AS null_at
  FROM t GROUP BY table_name
)
SELECT table_name, 'bad_dt' AS problem, bad_dt AS row_count FROM c
UNION ALL SELECT table_name, 'dt_before_event', dt_before_event FROM c
UNION ALL SELECT table_name, 'null_at', null_at FROM c
"""

_CONTEXTS = """
SELECT k.kind, k.id FROM (
  SELECT [{'kind': 'customer', 'id': customer_id}, {'kind': 'app', 'id': app_id},
          {'kind': 'campaign', 'id': campaign_id}] AS ks FROM bid_log
  UNION ALL
  SELECT [{'kind': 'customer', 'id': bid__customer_id}, {'kind': 'app', 'id': bid__app_id},
          {'kind': 'campaign', 'id': bid__campaign_id}] FROM impression_log
  UNION ALL
  SELECT [{'kind': 'customer', 'id': impression__bid__customer_id},
          {'kind': 'app', 'id': impression__bid__app_id},
          {'kind': 'campaign', 'id': impression__bid__campaign_id}] FROM install_log
  UNION ALL
  SELECT [{'kind': 'customer', 'id': install_imp__bid__customer_id},
          {'kind': 'app', 'id': install_imp__bid__app_id},
          {'kind': 'campaign', 'id': install_imp__bid__campaign_id},
          {'kind': 'customer', 'id': reeng_imp__bid__customer_id},
          {'kind': 'app', 'id': reeng_imp__bid__app_id},
          {'kind': 'campaign', 'id': reeng_imp__bid__campaign_id},
          {'kind': 'customer', 'id': attrib_imp__bid__customer_id},
          {'kind': 'app', 'id': attrib_imp__bid__app_id},
          {'kind': 'campaign', 'id': attrib_imp__bid__campaign_id}] FROM app_event_log
) s, UNNEST(s.ks) AS u(k)
WHERE k.id IS NOT NULL
"""

UNKNOWN_DIMENSION_IDS_SQL = f"""
SELECT kind, id, COUNT(*) AS row_count FROM ({_CONTEXTS}) c
WHERE NOT (
  (kind = 'customer' AND id IN (SELECT id FROM advertisers WHERE id IS NOT NULL))
  OR (kind = 'app' AND id IN (SELECT id FROM apps WHERE id IS NOT NULL))
  OR (kind = 'campaign' AND id IN (SELECT id FROM campaigns WHERE id IS NOT NULL)))
GROUP BY ALL
"""


def _dup(table: str, idc: str) -> str:
    return f"""
SELECT '{table}' AS table_name, dt, COUNT(*) AS "rows", COUNT(DISTINCT {idc}) AS distinct_ids,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} d2 WHERE d2.dt = d.dt))
         AS repeated_rows,
       COUNT(DISTINCT {idc}) FILTER (WHERE {idc} IN (
         SELECT {idc} FROM {table} e WHERE e.dt < d.dt)) AS redelivered_ids
FROM {table} d GROUP BY dt"""


DUPLICATE_LOG_ROWS_SQL = " UNION ALL ".join([
    _dup("bid_log", "bid_id"), _dup("impression_log", "impression_id"),
    _dup("install_log", "install_id"), _dup("app_event_log", "event_id")])


def _repeat(table: str, key: str, dt: str | None) -> str:
    dtc = "dt" if dt else "CAST(NULL AS VARCHAR)"
    grp = f"{key}, dt" if dt else key
    return f"""
SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, {dtc} AS dt,
       COUNT(*) AS copies, (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} t2
         WHERE t2.{key} IS NOT DISTINCT FROM t.{key}
         {"AND t2.dt IS NOT DISTINCT FROM t.dt" if dt else ""})) AS versions
FROM {table} t GROUP BY {grp} HAVING COUNT(*) >= 2"""


REPEATED_DIMENSION_KEYS_SQL = " UNION ALL ".join([
    _repeat("advertisers", "id", None), _repeat("apps", "id", None),
    _repeat("campaigns", "id", None), _repeat("campaign_snapshots", "id", "dt"),
    _repeat("crm_campaigns", "campaign_id_18_digit__c", "dt"),
    _repeat("crm_opportunities", "opportunity_id_18_digit__c", "dt")])


def _anomalies(table: str, arr: str) -> str:
    mine = f"list_filter({arr}, lambda x: x.id = 1101)"
    checks = {
        "null_array": f"{arr} IS NULL",
        "empty_array": f"{arr} IS NOT NULL AND len({arr}) = 0",
        "no_test": f"{arr} IS NOT NULL AND len({arr}) > 0 AND len({mine}) = 0",
        "repeated_test": f"len({mine}) >= 2",
        "null_group": f"len(list_filter({mine}, lambda x: x."
                      f"\"group\" IS NULL OR x.\"group\".id IS NULL)) > 0",
        "mixed_arms": f"len(list_distinct(list_transform({mine}, lambda x: "
                      f"COALESCE(CAST(x.\"group\".id AS VARCHAR), '<null>')))) > 1",
    }
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS anomaly, "
        f"COUNT(*) FILTER (WHERE COALESCE({cond}, false)) AS row_count FROM {table}"
        for name, cond in checks.items())


ASSIGNMENT_ANOMALIES_SQL = " UNION ALL ".join([
    _anomalies("bid_log", "bid_request__ab_test_assignments"),
    _anomalies("impression_log", "bid__bid_request__ab_test_assignments"),
    _anomalies("install_log", "impression__bid__bid_request__ab_test_assignments"),
    _anomalies("app_event_log", "COALESCE(install_imp__bid__bid_request__ab_test_assignments, "
                                "reeng_imp__bid__bid_request__ab_test_assignments)"),
])

SPEND_ARM_AGREEMENT_SQL = f"""
WITH r AS (
  SELECT 'bids' AS stage, ab_test_group_id, spend_based_ab_test_group FROM ({BID_ROWS_SQL})
  UNION ALL SELECT 'impressions', ab_test_group_id, spend_based_ab_test_group FROM ({IMPRESSION_ROWS_SQL})
  UNION ALL SELECT 'installs', ab_test_group_id, spend_based_ab_test_group FROM ({INSTALL_ROWS_SQL})
), c AS (SELECT stage, ab_test_group_id, spend_based_ab_test_group, COUNT(*) AS "rows" FROM r GROUP BY ALL)
SELECT *, "rows" / SUM("rows") OVER (PARTITION BY stage, ab_test_group_id) AS share FROM c
"""

ATTRIBUTION_PATH_MIX_SQL = """
SELECT (CASE WHEN install_imp__at IS NOT NULL THEN '1' ELSE '0' END) ||
       (CASE WHEN reeng_imp__at IS NOT NULL THEN '1' ELSE '0' END) ||
       (CASE WHEN attrib_imp__at IS NOT NULL THEN '1' ELSE '0' END) AS paths,
       COUNT(*) AS events,
       COUNT(*) FILTER (WHERE is_uncredited = false AND for_reporting = true) AS credited,
       CAST(COALESCE(SUM(CASE WHEN is_uncredited = false AND for_reporting = true
            THEN len(list_filter(COALESCE(install_imp__bid__bid_request__ab_test_assignments,
                                          reeng_imp__bid__bid_request__ab_test_assignments),
                                 lambda x: x.id = 1101)) ELSE 0 END), 0) AS BIGINT) AS experiment_rows
FROM app_event_log GROUP BY ALL
"""

FUNNEL_INVARIANT_VIOLATIONS_SQL = f"""
WITH f AS ({HOURLY_FUNNEL_SQL})
SELECT 'capped_above_uncapped' AS check_name,
       COUNT(*) FILTER (WHERE capped_customer_revenue_micros_d7 > customer_revenue_micros_d7) AS violations FROM f
UNION ALL SELECT 'first_above_target', COUNT(*) FILTER (WHERE target_events_first_d7 > target_events_d7) FROM f
UNION ALL SELECT 'negative_count', COUNT(*) FILTER (WHERE impressions < 0 OR installs < 0
       OR target_events_d7 < 0 OR target_events_first_d7 < 0) FROM f
UNION ALL SELECT 'spend_without_impressions',
       COUNT(*) FILTER (WHERE spend_micros <> 0 AND impressions = 0) FROM f
"""

REVENUE_CAP_IMPACT_SQL = f"""
SELECT ab_test_group_id, COUNT(*) AS auction_rows,
       COUNT(*) FILTER (WHERE customer_revenue_micros_d7 > 500000000) AS over_cap,
       COUNT(*) FILTER (WHERE customer_revenue_micros_d7 IS NULL) AS null_revenue,
       CAST(COALESCE(SUM(customer_revenue_micros_d7), 0) AS BIGINT) AS revenue_micros,
       CAST(COALESCE(SUM(CASE WHEN customer_revenue_micros_d7 > 500000000 THEN 500000000
                                ELSE customer_revenue_micros_d7 END), 0) AS BIGINT) AS capped_micros,
       CAST(COALESCE(SUM(customer_revenue_micros_d7), 0)
            - COALESCE(SUM(CASE WHEN customer_revenue_micros_d7 > 500000000 THEN 500000000
                                ELSE customer_revenue_micros_d7 END), 0) AS BIGINT) AS removed_micros
FROM ({PER_AUCTION_SQL}) GROUP BY ALL
"""

INSTALL_LAG_BY_ARM_SQL = """
WITH r AS (
  SELECT a."group".id AS ab_test_group_id, "at" - impression__at AS lag
  FROM (SELECT *, UNNEST(list_filter(impression__bid__bid_request__ab_test_assignments,
                                     lambda x: x.id = 1101)) AS a
        FROM install_log WHERE is_uncredited = false AND for_reporting = true)
), b AS (
  SELECT ab_test_group_id,
         CASE WHEN lag IS NULL THEN 'no_lag'
              WHEN floor(lag / 3600000.0) < 0 THEN 'negative'
              WHEN floor(lag / 3600000.0) = 0 THEN '0'
              WHEN floor(lag / 3600000.0) = 1 THEN '1'
              WHEN floor(lag / 3600000.0) < 24 THEN '2-23'
              WHEN floor(lag / 3600000.0) < 168 THEN '24-167'
              ELSE '168+' END AS lag_bucket,
         COUNT(*) AS installs
  FROM r GROUP BY ALL
)
SELECT *, installs / SUM(installs) OVER (PARTITION BY ab_test_group_id) AS share FROM b
"""

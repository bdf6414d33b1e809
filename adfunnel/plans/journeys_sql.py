"""Check SQL (DuckDB dialect) for served auctions, the scorecard and stored tables."""

from __future__ import annotations

from adfunnel.plans.audits_sql import IMPRESSION_NET_REVENUE_SQL


def _once(log: str, key: str) -> str:
    return f"(SELECT * FROM {log} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY dt) = 1)"


def _path(field: str) -> str:
    return f"COALESCE(install_imp__{field}, reeng_imp__{field}, attrib_imp__{field})"


AUCTION_JOURNEYS_SQL = f"""
WITH net AS (SELECT DISTINCT impression_id, dt, aovx_nr_micros FROM ({IMPRESSION_NET_REVENUE_SQL})),
served AS (
  SELECT i.*, n.aovx_nr_micros FROM {_once('impression_log', 'impression_id')} i
  JOIN net n ON n.impression_id = i.impression_id AND n.dt = i.dt
  QUALIFY row_number() OVER (PARTITION BY bid__auction_id ORDER BY i."at", i.impression_id) = 1
),
installed AS (
  SELECT impression__auction_id AS a, COUNT(*) AS installs FROM {_once('install_log', 'install_id')}
  WHERE NOT is_uncredited AND for_reporting GROUP BY 1
),
happened AS (
  SELECT {_path('auction_id')} AS a,
         COUNT(*) FILTER (WHERE custom_event_id = {_path('bid__campaign_target_event_id')}) AS targets,
         COALESCE(SUM(customer_revenue_micros), 0) AS revenue
  FROM {_once('app_event_log', 'event_id')}
  WHERE NOT is_uncredited AND for_reporting AND "at" - {_path('at')} < 604800000 GROUP BY 1
)
SELECT bid__auction_id AS auction_id,
       strftime(make_timestamp("at" * 1000), '%Y-%m-%dT%H:00:00Z') AS impression_at,
       list_filter(bid__bid_request__ab_test_assignments, lambda x: x.id = 1101)[1]."group".id AS ab_test_group_id,
       bid__campaign_id AS campaign_id, spend_micros, aovx_nr_micros,
       COALESCE(installs, 0) AS installs, COALESCE(targets, 0) AS target_events_d7,
       CAST(COALESCE(revenue, 0) AS BIGINT) AS customer_revenue_micros_d7
FROM served LEFT JOIN installed i ON i.a = bid__auction_id LEFT JOIN happened h ON h.a = bid__auction_id
"""

# Two-sided p-values are left to the caller: DuckDB has no normal distribution.
_METRICS = """
  ('net_revenue_per_impression', net, 1), ('spend_per_impression', spend, 1), ('install_rate', installs, 1),
  ('target_rate', target_events_d7, 1), ('capped_revenue_per_impression', capped, 1), ('margin', net, spend),
  ('cost_per_install', spend, installs), ('roas_d7', capped, spend)
"""
SCORECARD_WITHOUT_P_SQL = f"""
WITH u AS (
  SELECT ab_test_group_id = 2519 AS treated, CAST(COALESCE(spend_micros, 0) AS DOUBLE) AS spend,
         COALESCE(aovx_nr_micros, 0) AS net, installs, target_events_d7,
         LEAST(customer_revenue_micros_d7, 500000000) AS capped
  FROM ({AUCTION_JOURNEYS_SQL}) WHERE ab_test_group_id IN (2457, 2519) AND impression_at >= '2023-08-15T22:00'
),
m AS (SELECT treated, metric, CAST(y AS DOUBLE) AS y, CAST(x AS DOUBLE) AS x
      FROM u, LATERAL (VALUES {_METRICS}) AS t(metric, y, x)),
r AS (SELECT metric, treated, SUM(y) / NULLIF(SUM(x), 0) AS r, SUM(x) AS sx FROM m GROUP BY ALL),
v AS (SELECT metric, treated, ANY_VALUE(r.r) AS r, SUM((y - r.r * x) ** 2) / ANY_VALUE(NULLIF(sx, 0)) ** 2 AS v
      FROM m JOIN r USING (metric, treated) GROUP BY ALL)
SELECT c.metric, c.r AS control, e.r AS experiment, e.r - c.r AS diff, (e.r - c.r) / NULLIF(c.r, 0) AS relative_lift,
       sqrt(c.v + e.v) AS std_error, (e.r - c.r) / NULLIF(sqrt(c.v + e.v), 0) AS z
FROM v c JOIN v e ON c.metric = e.metric AND NOT c.treated AND e.treated
"""

PARTITION_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, dt, COUNT(*) AS row_count, COUNT(DISTINCT {key}) AS distinct_ids FROM {table} GROUP BY dt"
    for table, key in [
        ("bid_log", "bid_id"), ("impression_log", "impression_id"), ("install_log", "install_id"), ("app_event_log", "event_id"),
        ("campaign_snapshots", "id"), ("crm_campaigns", "campaign_id_18_digit__c"),
        ("crm_opportunities", "opportunity_id_18_digit__c")])

"""Check SQL (DuckDB dialect) for readouts and breakdowns with exact
results. Statistics that need a normal or chi-square tail are tested
against direct computations instead (DuckDB has no such function)."""

from __future__ import annotations

from adfunnel.plans.funnel_sql import HOURLY_FUNNEL_SQL, PER_AUCTION_SQL, _hour
from adfunnel.plans.report_sql import DAILY_REPORT_SQL

_LAUNCHED = f"""WITH fact AS ({HOURLY_FUNNEL_SQL}),
launched AS (
  SELECT * FROM fact WHERE dt >= '2023-08-15T22:00'
    AND (impression_at IS NULL OR impression_at >= '2023-08-15T22:00')
)"""


def _s(col: str, kind: str = "BIGINT") -> str:
    zero = "0.0" if kind == "DOUBLE" else "0"
    return f"CAST(COALESCE(SUM({col}), {zero}) AS {kind}) AS {col}"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN {den} <> 0 THEN CAST({num} AS DOUBLE) / {den} END"


def _readout_sql(keys: str, where: str = "TRUE") -> str:
    """Per-arm sums of the launched fact per ``keys`` and the statistics of
    capped revenue per impression."""
    return f"""{_LAUNCHED},
s AS (
  SELECT {keys}, {_s('bids', 'DOUBLE')}, {_s('impressions')}, {_s('spend_micros')},
         {_s('aovx_nr_micros', 'DOUBLE')}, {_s('installs')}, {_s('target_events_d7')},
         {_s('capped_customer_revenue_micros_d7')}, {_s('squared_capped_customer_revenue_d7', 'DOUBLE')}
  FROM launched WHERE {where} GROUP BY ALL
)
SELECT *,
  CASE WHEN impressions > 0 THEN capped_customer_revenue_micros_d7 / 1e6 / impressions END AS revenue_per_impression,
  CASE WHEN impressions > 0 THEN squared_capped_customer_revenue_d7 / impressions
       - power(capped_customer_revenue_micros_d7 / 1e6 / impressions, 2) END AS revenue_variance,
  CASE WHEN impressions > 0 THEN sqrt((squared_capped_customer_revenue_d7 / impressions
       - power(capped_customer_revenue_micros_d7 / 1e6 / impressions, 2)) / impressions) END AS std_error,
  CASE WHEN impressions > 0 THEN installs / impressions END AS install_rate,
  CASE WHEN impressions > 0 THEN target_events_d7 / impressions END AS target_rate
FROM s
"""


ARM_READOUT_SQL = _readout_sql("ab_test_group_id")


def one_test_readout_sql(test_id: int) -> str:
    """The readout of one test over all hours, before and after the launch."""
    sql = _readout_sql(f"{test_id} AS ab_test_id, ab_test_group_id").replace("1101", str(test_id))
    return sql.replace("2023-08-15T22:00", "").replace("CASE WHEN impressions > 0 THEN sqrt((", "CASE WHEN revenue_variance >= 0 THEN sqrt((")


ARM_READOUT_BY_DAY_SQL = _readout_sql(
    "ab_test_group_id, CAST(substr(impression_at, 1, 10) AS DATE) AS impression_day",
    "impression_at IS NOT NULL")

EXCHANGE_MARGIN_SQL = f"""{_LAUNCHED},
s AS (SELECT exchange, ab_test_group_id, {_s('impressions')}, {_s('spend_micros')},
             {_s('aovx_nr_micros', 'DOUBLE')} FROM launched GROUP BY ALL)
SELECT *, {_ratio('aovx_nr_micros', 'spend_micros')} AS margin FROM s
"""

COUNTRY_GROUP_PERFORMANCE_SQL = f"""{_LAUNCHED},
s AS (SELECT country_grouped, ab_test_group_id, {_s('impressions')}, {_s('spend_micros')},
             {_s('installs')}, {_s('target_events_d7')}, {_s('capped_customer_revenue_micros_d7')}
      FROM launched GROUP BY ALL)
SELECT *, {_ratio('capped_customer_revenue_micros_d7', 'spend_micros')} AS capped_roas FROM s
"""

COST_PER_INSTALL_BY_ARM_SQL = f"""{_LAUNCHED},
s AS (SELECT ab_test_group_id, platform, {_s('spend_micros')}, {_s('installs')},
             {_s('target_events_d7')} FROM launched GROUP BY ALL)
SELECT *, {_ratio('spend_micros', 'installs')} AS cpi_micros,
       {_ratio('spend_micros', 'target_events_d7')} AS cost_per_target_micros FROM s
"""

ROAS_D7_BY_ARM_SQL = f"""{_LAUNCHED},
s AS (SELECT ab_test_group_id, CAST(substr(impression_at, 1, 10) AS DATE) AS impression_day,
             {_s('spend_micros')}, {_s('customer_revenue_micros_d7')},
             {_s('capped_customer_revenue_micros_d7')}
      FROM launched WHERE impression_at IS NOT NULL GROUP BY ALL)
SELECT *, {_ratio('customer_revenue_micros_d7', 'spend_micros')} AS roas_d7,
       {_ratio('capped_customer_revenue_micros_d7', 'spend_micros')} AS capped_roas_d7 FROM s
"""

VIEWTHROUGH_SPLIT_SQL = f"""{_LAUNCHED},
s AS (SELECT ab_test_group_id, is_viewthrough, {_s('installs')}, {_s('target_events_d7')}
      FROM launched WHERE is_viewthrough IS NULL OR is_viewthrough <> 'N/A' GROUP BY ALL)
SELECT *, {_ratio('installs', 'SUM(installs) OVER (PARTITION BY ab_test_group_id)')} AS install_share
FROM s
"""

EXPLORATORY_TRAFFIC_SHARE_SQL = f"""{_LAUNCHED},
s AS (SELECT ab_test_group_id, is_exploratory, {_s('impressions')}, {_s('spend_micros')}
      FROM launched GROUP BY ALL)
SELECT *, {_ratio('spend_micros', 'SUM(spend_micros) OVER (PARTITION BY ab_test_group_id)')} AS spend_share
FROM s
"""

LIKELIHOOD_CALIBRATION_SQL = f"""{_LAUNCHED},
s AS (SELECT ab_test_group_id, model_type, {_s('expected_val', 'DOUBLE')}, {_s('installs')}
      FROM launched GROUP BY ALL)
SELECT *, {_ratio('installs', 'expected_val')} AS calibration FROM s
"""

BID_WIN_RATE_SQL = f"""WITH fact AS ({HOURLY_FUNNEL_SQL}),
s AS (SELECT dt, ab_test_group_id, {_s('bids', 'DOUBLE')}, {_s('impressions')} FROM fact GROUP BY ALL)
SELECT *, {_ratio('impressions', 'bids')} AS win_rate FROM s
"""

TOP_CAMPAIGNS_BY_NET_REVENUE_SQL = f"""{_LAUNCHED},
s AS (SELECT ab_test_group_id, campaign_id, SUM(aovx_nr_micros) AS aovx_nr_micros,
             CAST(SUM(spend_micros) AS BIGINT) AS spend_micros
      FROM launched WHERE campaign_id IS NOT NULL GROUP BY ALL HAVING SUM(aovx_nr_micros) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ab_test_group_id
                                       ORDER BY aovx_nr_micros DESC, campaign_id ASC) AS INTEGER) AS rank
      FROM s)
SELECT r.ab_test_group_id, r.rank, r.campaign_id, c.display_name AS campaign_name,
       r.aovx_nr_micros, r.spend_micros
FROM r LEFT JOIN campaigns c ON c.id = r.campaign_id WHERE r.rank <= 10
"""


def _report_breakdown(key: str) -> str:
    return f"""WITH report AS ({DAILY_REPORT_SQL}),
s AS (SELECT ab_test_group_id, {key}, {_s('impressions')}, {_s('spend_micros')}, {_s('installs')},
             {_s('target_events_d7')}, {_s('capped_customer_revenue_micros_d7')}
      FROM report GROUP BY ALL)
SELECT *, {_ratio('capped_customer_revenue_micros_d7', 'spend_micros')} AS capped_roas FROM s
"""


OPTIMIZATION_STATE_BREAKDOWN_SQL = _report_breakdown("current_optimization_state")
SCALE_ZONE_BREAKDOWN_SQL = _report_breakdown("scale_zone")

ARM_DAILY_CUMULATIVE_SQL = f"""WITH report AS ({DAILY_REPORT_SQL}),
d AS (SELECT ab_test_group_id, impression_at AS impression_day,
             {_s('impressions')}, {_s('spend_micros')}, {_s('installs')},
             {_s('capped_customer_revenue_micros_d7')} FROM report GROUP BY ALL)
SELECT ab_test_group_id, impression_day, impressions AS day_impressions,
       spend_micros AS day_spend_micros, installs AS day_installs,
       capped_customer_revenue_micros_d7 AS day_capped_revenue_micros,
       CAST(SUM(impressions) OVER w AS BIGINT) AS cum_impressions,
       CAST(SUM(spend_micros) OVER w AS BIGINT) AS cum_spend_micros,
       CAST(SUM(installs) OVER w AS BIGINT) AS cum_installs,
       CAST(SUM(capped_customer_revenue_micros_d7) OVER w AS BIGINT) AS cum_capped_revenue_micros
FROM d WINDOW w AS (PARTITION BY ab_test_group_id ORDER BY impression_day
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COHORT_ARRIVAL_MATRIX_SQL = f"""WITH report AS ({DAILY_REPORT_SQL}),
c AS (SELECT ab_test_group_id, impression_at AS impression_day, dt AS arrival_day,
             {_s('installs')}, {_s('target_events_d7')}, {_s('customer_revenue_micros_d7')}
      FROM report GROUP BY ALL)
SELECT ab_test_group_id, impression_day, arrival_day,
       CAST(arrival_day - impression_day AS BIGINT) AS days_late,
       installs, target_events_d7, customer_revenue_micros_d7,
       {_ratio('SUM(installs) OVER (PARTITION BY ab_test_group_id, impression_day ORDER BY arrival_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
               'SUM(installs) OVER (PARTITION BY ab_test_group_id, impression_day)')} AS installs_cum_share
FROM c
"""

HOURLY_SPEND_PACING_SQL = f"""
WITH h AS (SELECT bid__campaign_id AS campaign_id, {_hour('"at"')} AS hour,
                  CAST(COALESCE(SUM(spend_micros), 0) AS BIGINT) AS spend_micros
           FROM impression_log GROUP BY ALL)
SELECT campaign_id, hour, spend_micros,
       {_ratio('spend_micros', 'SUM(spend_micros) OVER (PARTITION BY campaign_id, substr(hour, 1, 10))')} AS day_share,
       {_ratio('SUM(spend_micros) OVER (PARTITION BY campaign_id, substr(hour, 1, 10) ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
               'SUM(spend_micros) OVER (PARTITION BY campaign_id, substr(hour, 1, 10))')} AS cum_day_share
FROM h
"""

ESTIMATED_BIDS_VARIANCE_SQL = """
SELECT dt, a."group".id AS ab_test_group_id, SUM(1.0 / sample_rate) AS bids,
       SUM((1.0 - sample_rate) / (sample_rate * sample_rate)) AS bids_variance,
       sqrt(SUM((1.0 - sample_rate) / (sample_rate * sample_rate))) AS bids_std_error
FROM (SELECT dt, sample_rate, UNNEST(list_filter(bid_request__ab_test_assignments,
                                                 lambda x: x.id = 1101)) AS a
      FROM bid_log WHERE sample_rate IS NOT NULL)
GROUP BY ALL
"""

INSTALL_IMPRESSION_LINKAGE_SQL = """
WITH i AS (
  SELECT install_id, any_value(impression__auction_id) AS auction_id,
         any_value(list_filter(impression__bid__bid_request__ab_test_assignments,
                               lambda x: x.id = 1101)[1]."group".id) AS ab_test_group_id
  FROM install_log WHERE is_uncredited = false AND for_reporting = true GROUP BY install_id
)
SELECT ab_test_group_id, COUNT(*) AS installs,
       COUNT(*) FILTER (WHERE auction_id IN (SELECT bid__auction_id FROM impression_log)) AS linked,
       COUNT(*) FILTER (WHERE auction_id IN (SELECT bid__auction_id FROM impression_log)) / COUNT(*)
         AS link_rate
FROM i GROUP BY ALL
"""

REPORT_RECONCILIATION_SQL = f"""WITH fact AS ({HOURLY_FUNNEL_SQL}),
f AS (SELECT CAST(substr(dt, 1, 10) AS DATE) AS dt,
             COALESCE(SUM(impressions), 0)::DOUBLE AS impressions,
             COALESCE(SUM(spend_micros), 0)::DOUBLE AS spend_micros,
             COALESCE(SUM(installs), 0)::DOUBLE AS installs,
             COALESCE(SUM(customer_revenue_micros_d7), 0)::DOUBLE AS customer_revenue_micros_d7,
             COALESCE(SUM(bids), 0)::DOUBLE AS bids
      FROM fact WHERE dt >= '2023-08-15T22:00' AND impression_at >= '2023-08-15T22:00' GROUP BY 1),
report AS ({DAILY_REPORT_SQL}),
r AS (SELECT dt, COALESCE(SUM(impressions), 0)::DOUBLE AS impressions,
             COALESCE(SUM(spend_micros), 0)::DOUBLE AS spend_micros,
             COALESCE(SUM(installs), 0)::DOUBLE AS installs,
             COALESCE(SUM(customer_revenue_micros_d7), 0)::DOUBLE AS customer_revenue_micros_d7,
             COALESCE(SUM(bids), 0)::DOUBLE AS bids
      FROM report GROUP BY 1),
j AS (SELECT f.dt, f.impressions AS fi, f.spend_micros AS fs, f.installs AS fn,
             f.customer_revenue_micros_d7 AS fc, f.bids AS fb,
             COALESCE(r.impressions, 0) AS ri, COALESCE(r.spend_micros, 0) AS rs,
             COALESCE(r.installs, 0) AS rn, COALESCE(r.customer_revenue_micros_d7, 0) AS rc,
             COALESCE(r.bids, 0) AS rb
      FROM f LEFT JOIN r ON f.dt = r.dt)
SELECT dt, 'impressions' AS measure, fi AS fact_total, ri AS report_total, fi - ri AS difference FROM j
UNION ALL SELECT dt, 'spend_micros', fs, rs, fs - rs FROM j
UNION ALL SELECT dt, 'installs', fn, rn, fn - rn FROM j
UNION ALL SELECT dt, 'customer_revenue_micros_d7', fc, rc, fc - rc FROM j
UNION ALL SELECT dt, 'bids', fb, rb, fb - rb FROM j
"""

CURRENT_CAMPAIGN_STATE_SQL = """
WITH latest AS (SELECT id, MAX(dt) AS as_of FROM campaign_snapshots GROUP BY id)
SELECT s.id, l.as_of, MIN(s.revenue_type) AS revenue_type,
       MIN(s.current_optimization_state) AS current_optimization_state
FROM campaign_snapshots s JOIN latest l ON s.id = l.id AND s.dt = l.as_of
GROUP BY s.id, l.as_of
"""

AUCTION_VALUES_SQL = f"SELECT ab_test_group_id, customer_revenue_micros_d7 AS v FROM ({PER_AUCTION_SQL})"

CAMPAIGN_STATE_HISTORY_SQL = """
WITH h AS (
  SELECT id, dt, MIN(revenue_type) AS revenue_type,
         MIN(current_optimization_state) AS current_optimization_state
  FROM campaign_snapshots GROUP BY id, dt
), c AS (
  SELECT *, LAG(dt) OVER w AS prev_dt, LAG(revenue_type) OVER w AS prev_rt,
         LAG(current_optimization_state) OVER w AS prev_st
  FROM h WINDOW w AS (PARTITION BY id ORDER BY dt)
), k AS (
  SELECT id, dt, revenue_type, current_optimization_state FROM c
  WHERE prev_dt IS NULL OR prev_rt IS DISTINCT FROM revenue_type
     OR prev_st IS DISTINCT FROM current_optimization_state
)
SELECT id, dt AS valid_from, LEAD(dt) OVER (PARTITION BY id ORDER BY dt) AS valid_to,
       revenue_type, current_optimization_state FROM k
"""

FACT_WITH_STATE_IN_FORCE_SQL = f"""WITH fact AS ({HOURLY_FUNNEL_SQL}),
h AS (
  SELECT id, dt, MIN(revenue_type) AS revenue_type,
         MIN(current_optimization_state) AS current_optimization_state
  FROM campaign_snapshots GROUP BY id, dt
)
SELECT f.*, h.revenue_type, h.current_optimization_state
FROM fact f ASOF LEFT JOIN h ON f.campaign_id = h.id AND f.dt >= h.dt
"""

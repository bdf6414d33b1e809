"""Check SQL (DuckDB dialect) for the daily report and its snapshot joins,
computed from the hourly fact, itself stated by ``HOURLY_FUNNEL_SQL``."""

from __future__ import annotations

from adfunnel.plans.funnel_sql import HOURLY_FUNNEL_SQL

_FACT = f"WITH fact AS ({HOURLY_FUNNEL_SQL})"

_REPORT_SELECT = """
SELECT CAST(substr(f.impression_at, 1, 10) AS DATE) AS impression_at,
       CAST(substr(f.dt, 1, 10) AS DATE) AS dt,
       f.ab_test_group_id, f.ab_test_group_name, f.exchange, f.customer_id, f.dest_app_id,
       f.campaign_id, f.country_grouped, f.non_personalized, f.is_viewthrough, f.platform,
       f.ad_group_type, f.model_type, f.is_exploratory, f.ad_format, f.campaign_tracker_type,
       f.auction_type, f.spend_based_ab_test_group, f.customer_name, f.dest_app_name,
       f.campaign_name, s.revenue_type, s.current_optimization_state,
       o.scale_zone__c AS scale_zone,
       CAST(SUM(f.impressions) AS BIGINT) AS impressions,
       CAST(SUM(f.spend_micros) AS BIGINT) AS spend_micros,
       CAST(SUM(f.revenue_micros) AS BIGINT) AS revenue_micros,
       CAST(SUM(f.installs) AS BIGINT) AS installs,
       CAST(SUM(f.target_events_d7) AS BIGINT) AS target_events_d7,
       CAST(SUM(f.customer_revenue_micros_d7) AS BIGINT) AS customer_revenue_micros_d7,
       CAST(SUM(f.target_events_first_d7) AS BIGINT) AS target_events_first_d7,
       CAST(SUM(f.capped_customer_revenue_micros_d7) AS BIGINT) AS capped_customer_revenue_micros_d7,
       SUM(f.squared_capped_customer_revenue_d7) AS squared_capped_customer_revenue_d7,
       SUM(f.expected_val) AS expected_val,
       SUM(f.bids) AS bids,
       SUM(f.aovx_nr_micros) AS aovx_nr_micros
"""

DAILY_REPORT_SQL = f"""{_FACT}
{_REPORT_SELECT}
FROM fact f
JOIN campaign_snapshots s ON s.id = f.campaign_id AND s.dt = f.dt
JOIN crm_campaigns c ON c.campaign_id_18_digit__c = f.salesforce_campaign_id
                    AND c.dt = substr(f.dt, 1, 10)
JOIN crm_opportunities o ON o.opportunity_id_18_digit__c = c.opportunity__c
                        AND o.dt = substr(f.dt, 1, 10)
WHERE f.dt >= '2023-08-15T22:00' AND f.impression_at >= '2023-08-15T22:00'
  AND s.dt >= '2023-08-15T22:00' AND c.dt >= '2023-08-15' AND o.dt >= '2023-08-15'
GROUP BY ALL
"""

STATE_IN_FORCE_REPORT_SQL = f"""{_FACT},
state AS (
  SELECT id, dt, MIN(revenue_type) AS revenue_type, MIN(current_optimization_state) AS current_optimization_state
  FROM campaign_snapshots GROUP BY id, dt
)
{_REPORT_SELECT}
FROM fact f
JOIN state s ON s.id = f.campaign_id
            AND s.dt = (SELECT MAX(l.dt) FROM state l WHERE l.id = f.campaign_id AND l.dt <= f.dt)
JOIN crm_campaigns c ON c.campaign_id_18_digit__c = f.salesforce_campaign_id AND c.dt = substr(f.dt, 1, 10)
JOIN crm_opportunities o ON o.opportunity_id_18_digit__c = c.opportunity__c AND o.dt = c.dt
WHERE f.dt >= '2023-08-15T22:00' AND f.impression_at >= '2023-08-15T22:00' AND c.dt >= '2023-08-15'
GROUP BY ALL
"""

DAILY_REPORT_KEEP_UNMATCHED_SQL = f"""{_FACT}
{_REPORT_SELECT}
FROM fact f
LEFT JOIN (SELECT * FROM campaign_snapshots WHERE dt >= '2023-08-15T22:00') s
       ON s.id = f.campaign_id AND s.dt = f.dt
LEFT JOIN (SELECT * FROM crm_campaigns WHERE dt >= '2023-08-15') c
       ON c.campaign_id_18_digit__c = f.salesforce_campaign_id AND c.dt = substr(f.dt, 1, 10)
LEFT JOIN (SELECT * FROM crm_opportunities WHERE dt >= '2023-08-15') o
       ON o.opportunity_id_18_digit__c = c.opportunity__c AND o.dt = c.dt
WHERE f.dt >= '2023-08-15T22:00'
  AND (f.impression_at IS NULL OR f.impression_at >= '2023-08-15T22:00')
GROUP BY ALL
"""

FACT_SINCE_LAUNCH_SQL = f"""{_FACT}
SELECT * FROM fact WHERE dt >= '2023-08-15T22:00' AND impression_at >= '2023-08-15T22:00'
"""

FACT_WITH_CAMPAIGN_STATE_SQL = f"""{_FACT}
SELECT f.*, s.revenue_type, s.current_optimization_state
FROM fact f LEFT JOIN campaign_snapshots s ON s.id = f.campaign_id AND s.dt = f.dt
"""

CAMPAIGN_SCALE_ZONE_BY_DAY_SQL = """
SELECT cp.id AS campaign_id, CAST(c.dt AS DATE) AS day, c.opportunity__c AS opportunity_id,
       o.scale_zone__c AS scale_zone
FROM campaigns cp
JOIN crm_campaigns c ON c.campaign_id_18_digit__c = cp.salesforce_campaign_id
JOIN crm_opportunities o ON o.opportunity_id_18_digit__c = c.opportunity__c AND o.dt = c.dt
"""

UNMATCHED_REPORT_ROWS_SQL = f"""{_FACT},
launched AS (
  SELECT * FROM fact WHERE dt >= '2023-08-15T22:00' AND impression_at >= '2023-08-15T22:00'
),
flagged AS (
  SELECT l.dt, l.spend_micros,
    CASE WHEN NOT EXISTS (SELECT 1 FROM campaign_snapshots s
                          WHERE s.id = l.campaign_id AND s.dt = l.dt AND s.dt >= '2023-08-15T22:00')
           THEN 'no_campaign_state'
         WHEN NOT EXISTS (SELECT 1 FROM crm_campaigns c
                          WHERE c.campaign_id_18_digit__c = l.salesforce_campaign_id
                            AND c.dt = substr(l.dt, 1, 10) AND c.dt >= '2023-08-15')
           THEN 'no_crm_campaign'
         WHEN NOT EXISTS (SELECT 1 FROM crm_campaigns c JOIN crm_opportunities o
                            ON o.opportunity_id_18_digit__c = c.opportunity__c AND o.dt = c.dt
                          WHERE c.campaign_id_18_digit__c = l.salesforce_campaign_id
                            AND c.dt = substr(l.dt, 1, 10) AND c.dt >= '2023-08-15')
           THEN 'no_opportunity'
    END AS reason
  FROM launched l
)
SELECT CAST(substr(dt, 1, 10) AS DATE) AS dt, reason, COUNT(*) AS fact_rows,
       CAST(COALESCE(SUM(spend_micros), 0) AS BIGINT) AS spend_micros
FROM flagged WHERE reason IS NOT NULL GROUP BY ALL
"""

SNAPSHOTS_SINCE_SQL = """
SELECT id, revenue_type, current_optimization_state, dt FROM campaign_snapshots
WHERE dt >= '2023-08-15T22:00'
"""

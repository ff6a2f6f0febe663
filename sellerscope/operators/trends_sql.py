"""Reference SQL (DuckDB dialect) for the cohort, category and lateness views."""

from sellerscope.operators.facts_sql import FACT_CTES, TIME_SQL
from sellerscope.operators.scoring_sql import HEALTH_CTES, MONTHLY_CTES

SELLER_COHORT_RETENTION_SQL = f"""
WITH {MONTHLY_CTES},
firsts AS (
  SELECT seller_id, order_month, min(order_month) OVER (PARTITION BY seller_id) AS cohort_month
  FROM monthly WHERE order_month IS NOT NULL
),
counts AS (
  SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since_first,
         count(*)::BIGINT AS active_sellers
  FROM firsts GROUP BY 1, 2
),
sizes AS (SELECT cohort_month, active_sellers AS cohort_sellers FROM counts WHERE months_since_first = 0)
SELECT strftime(c.cohort_month, '%Y-%m') AS cohort_month_str, c.months_since_first, s.cohort_sellers,
       c.active_sellers, c.active_sellers / s.cohort_sellers AS retention_rate
FROM counts c JOIN sizes s USING (cohort_month)
"""

CATEGORY_HEALTH_BY_MONTH_SQL = f"""
WITH {HEALTH_CTES},
month_scores AS (SELECT * FROM monthly JOIN health USING (seller_id, order_month))
SELECT order_month_str, primary_category, count(*)::BIGINT AS active_sellers, avg(health_score) AS avg_health,
       count(*) FILTER (WHERE health_band = 'At-Risk')::BIGINT AS at_risk_sellers,
       count(*) FILTER (WHERE health_band = 'At-Risk') / count(*) AS at_risk_share,
       sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE AS gmv
FROM month_scores GROUP BY order_month_str, primary_category
"""

STATE_HEALTH_BY_MONTH_SQL = f"""
WITH {HEALTH_CTES}
SELECT order_month_str, seller_state, count(DISTINCT seller_id)::BIGINT AS sellers, avg(health_score) AS avg_health,
       avg(CASE WHEN health_band = 'At-Risk' THEN 1.0 ELSE 0.0 END) AS at_risk_share
FROM monthly JOIN health USING (seller_id, order_month) GROUP BY order_month_str, seller_state
"""

LATE_DELIVERY_REVIEW_EFFECT_SQL = f"""
WITH {FACT_CTES},
bucketed AS (
  SELECT strftime(order_month, '%Y-%m') AS order_month_str,
         CASE WHEN late_days IS NULL THEN 0 WHEN late_days <= 0 THEN 1 WHEN late_days <= 3 THEN 2
              WHEN late_days <= 7 THEN 3 WHEN late_days <= 14 THEN 4 ELSE 5 END AS late_bucket_rank,
         CASE WHEN late_days IS NULL THEN 'delay unknown' WHEN late_days <= 0 THEN 'on time'
              WHEN late_days <= 3 THEN 'late 0-3 days' WHEN late_days <= 7 THEN 'late 3-7 days'
              WHEN late_days <= 14 THEN 'late 7-14 days' ELSE 'late over 14 days' END AS late_bucket,
         order_id, review_score, good_review, bad_review
  FROM facts
)
SELECT order_month_str, late_bucket_rank, late_bucket, count(*)::BIGINT AS orders,
       count(review_score)::BIGINT AS reviewed_orders, avg(review_score) AS avg_review_score,
       avg(good_review) AS good_review_rate, avg(bad_review) AS bad_review_rate
FROM bucketed GROUP BY 1, 2, 3
"""

ORDER_BACKLOG_DAILY_SQL = f"""
WITH {FACT_CTES},
times AS (
  SELECT order_id, {TIME_SQL.format(c='order_purchase_timestamp')}::DATE AS bought, {TIME_SQL.format(c='order_delivered_carrier_date')}::DATE AS handed,
         {TIME_SQL.format(c='order_delivered_customer_date')}::DATE AS delivered, {TIME_SQL.format(c='order_estimated_delivery_date')}::DATE AS promised
  FROM order_headers
),
timed AS (SELECT f.seller_id, f.order_status, f.gmv, t.* FROM facts f JOIN times t USING (order_id)),
days AS (SELECT unnest(generate_series((SELECT min(bought) FROM timed), (SELECT max(bought) FROM timed), INTERVAL 1 DAY))::DATE AS day)
SELECT seller_id, day, count(*)::BIGINT AS open_orders, count(*) FILTER (WHERE handed IS NULL OR handed > day)::BIGINT AS awaiting_carrier,
       count(*) FILTER (WHERE promised <= day)::BIGINT AS overdue_orders, count(*) FILTER (WHERE greatest(promised, bought) = day AND promised IS NOT NULL)::BIGINT AS newly_overdue,
       coalesce(sum(CASE WHEN promised <= day THEN CAST(gmv AS DECIMAL(20,2)) END), 0)::DOUBLE AS overdue_gmv
FROM timed JOIN days ON bought <= day AND (delivered > day OR (delivered IS NULL AND coalesce(order_status NOT IN ('canceled', 'unavailable', 'delivered'), true)))
GROUP BY 1, 2
"""

"""Reference SQL (DuckDB dialect) for the lists that account managers act on."""

from sellerscope.operators.facts_sql import FACT_CTES, TIME_SQL
from sellerscope.operators.reports_sql import SELLER_CTES

LAPSED_SELLERS_SQL = f"""
WITH {SELLER_CTES}
SELECT seller_id, order_month, date_diff('month', order_month, (SELECT max(order_month) FROM snapshot))::BIGINT AS idle_months,
       seller_state, seller_city, primary_category, fulfillment_score, satisfaction_score, retention_score, growth_score,
       health_score, health_band, dominant_issue, active_months, lifetime_gmv, lifetime_orders
FROM snapshot WHERE idle_months >= 3
"""

WINBACK_BUYERS_SQL = f"""
WITH {SELLER_CTES},
purchases AS (SELECT f.*, o.purchased FROM facts f JOIN orders o USING (order_id)),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY seller_id, customer_unique_id ORDER BY purchased DESC, order_id DESC) AS back
  FROM purchases WHERE customer_unique_id IS NOT NULL
),
pairs AS (
  SELECT seller_id, customer_unique_id, count(*)::BIGINT AS orders, sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE AS gmv,
         max(purchased) AS last_purchase, max(CASE WHEN back = 1 THEN review_score END) AS last_review_score
  FROM ordered GROUP BY 1, 2
)
SELECT p.*, EXISTS (
         SELECT 1 FROM purchases x WHERE x.customer_unique_id = p.customer_unique_id AND x.seller_id <> p.seller_id
         AND x.purchased > p.last_purchase) AS bought_elsewhere_since,
       a.recommended_action
FROM pairs p LEFT JOIN actions a USING (seller_id)
WHERE epoch((SELECT max(purchased) FROM purchases)) - epoch(last_purchase) >= 90 * 86400
"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
counts AS (SELECT product_id, count(*)::BIGINT AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT p.*, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM held) / (a.orders * b.orders)::DOUBLE AS lift
FROM pairs p JOIN counts a ON a.product_id = product_a JOIN counts b ON b.product_id = product_b
"""

SHIPPING_DIAGNOSTICS_SQL = f"""
WITH {FACT_CTES},
times AS (
  SELECT order_id, {TIME_SQL.format(c='order_approved_at')} AS approved,
         {TIME_SQL.format(c='order_delivered_carrier_date')} AS handed, {TIME_SQL.format(c='order_delivered_customer_date')} AS arrived
  FROM order_headers
),
deadlines AS (
  SELECT order_id, seller_id, max({TIME_SQL.format(c='shipping_limit_date')}) AS deadline FROM order_items GROUP BY 1, 2
),
shipped AS (
  SELECT f.seller_id, f.order_month, coalesce(f.delay_days > 0, false) AS late, t.*, d.deadline
  FROM facts f JOIN times t USING (order_id) LEFT JOIN deadlines d ON d.order_id = f.order_id AND d.seller_id = f.seller_id
  WHERE f.is_delivered
)
SELECT seller_id, order_month, count(*)::BIGINT AS delivered_orders, count(*) FILTER (WHERE late)::BIGINT AS late_orders,
       count(*) FILTER (WHERE late AND handed > deadline)::BIGINT AS late_by_seller,
       count(*) FILTER (WHERE late AND handed <= deadline)::BIGINT AS late_by_carrier,
       count(*) FILTER (WHERE late AND (handed IS NULL OR deadline IS NULL))::BIGINT AS late_unknown,
       avg((epoch(handed) - epoch(approved)) / 86400) AS avg_handling_days,
       avg((epoch(arrived) - epoch(handed)) / 86400) AS avg_transit_days
FROM shipped GROUP BY 1, 2
"""

PRODUCT_REVIEW_AUDIT_SQL = f"""
WITH {FACT_CTES},
named AS (
  SELECT product_id, coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
         product_photos_qty, product_description_length
  FROM products p LEFT JOIN category_translation t USING (product_category_name)
),
sales AS (
  SELECT DISTINCT i.order_id, i.seller_id, i.product_id, coalesce(n.category, 'Unknown') AS category, review_score, bad_review,
         on_time_delivery, product_photos_qty, product_description_length
  FROM order_items i JOIN facts f ON f.order_id = i.order_id AND f.seller_id = i.seller_id LEFT JOIN named n USING (product_id)
  WHERE i.product_id IS NOT NULL
),
rates AS (
  SELECT category, count(*) FILTER (WHERE bad_review = 1) / nullif(count(review_score), 0)::DOUBLE AS category_bad_rate FROM sales GROUP BY 1
)
SELECT seller_id, product_id, category, count(*)::BIGINT AS orders, count(review_score)::BIGINT AS reviewed_orders,
       avg(review_score) AS avg_review_score, count(*) FILTER (WHERE bad_review = 1)::BIGINT AS bad_reviews,
       count(*) FILTER (WHERE bad_review = 1 AND on_time_delivery = 1)::BIGINT AS bad_reviews_on_time, category_bad_rate,
       count(*) FILTER (WHERE bad_review = 1) - coalesce(count(review_score) * category_bad_rate, 0) AS excess_bad_reviews,
       product_photos_qty, product_description_length
FROM sales JOIN rates USING (category)
GROUP BY seller_id, product_id, category, category_bad_rate, product_photos_qty, product_description_length
"""

BUYERS_LOST_TO_DELAYS_SQL = f"""
WITH {FACT_CTES},
times AS (SELECT order_id, {TIME_SQL.format(c='order_purchase_timestamp')} AS bought, {TIME_SQL.format(c='order_delivered_customer_date')} AS arrived FROM order_headers),
timed AS (SELECT f.*, t.bought, t.arrived FROM facts f JOIN times t USING (order_id)),
first_orders AS (
  SELECT a.seller_id, a.order_month, a.delay_days > 0 AS late, EXISTS (
           SELECT 1 FROM timed b WHERE b.seller_id = a.seller_id AND b.customer_unique_id = a.customer_unique_id AND b.order_id <> a.order_id
           AND b.bought > a.arrived AND epoch(b.bought) - epoch(a.arrived) <= 180 * 86400) AS returned
  FROM timed a WHERE customer_seller_order_number = 1 AND is_delivered AND delay_days IS NOT NULL
    AND epoch((SELECT max(bought) FROM timed)) - epoch(arrived) >= 180 * 86400
),
months AS (
  SELECT seller_id, order_month, count(*) FILTER (WHERE late) AS l, count(*) FILTER (WHERE late AND returned) AS lr,
         count(*) FILTER (WHERE NOT late) AS o, count(*) FILTER (WHERE NOT late AND returned) AS r
  FROM first_orders GROUP BY 1, 2 HAVING l > 0 AND o > 0
)
SELECT seller_id, sum(l)::BIGINT AS late_buyers, sum(lr)::BIGINT AS late_returned, sum(o)::BIGINT AS on_time_buyers, sum(r)::BIGINT AS on_time_returned,
       sum(l * r / o::DOUBLE) AS expected_returned, round(sum(l * r / o::DOUBLE) - sum(lr), 9) AS lost_buyers
FROM months GROUP BY 1
"""

_METRICS = ("delivered_rate", "on_time_rate", "avg_late_days", "avg_review_score", "good_review_rate", "repeat_order_rate", "gmv_momentum", "order_momentum")
_OF = ("fulfillment", "fulfillment", "fulfillment", "satisfaction", "satisfaction", "retention", "growth", "growth")
_LONG = " UNION ALL ".join(
    f"SELECT seller_id, primary_category, health_score, dominant_issue, '{c}' AS component, {k} AS place, '{m}' AS metric, {m} AS value, {m}_z AS z FROM newest"
    for k, (m, c) in enumerate(zip(_METRICS, _OF))
)

# Every column but the sentence, whose wording is free.
INTERVENTION_BRIEFS_WITHOUT_TEXT = f"""
WITH {SELLER_CTES},
newest AS (
  SELECT s.seller_id, s.primary_category, s.health_score, s.dominant_issue, {', '.join(f'm.{m}, z.{m}_z' for m in _METRICS)}
  FROM snapshot s JOIN monthly m USING (seller_id, order_month) JOIN zscores z USING (seller_id, order_month)
),
metrics AS ({_LONG}),
weakest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY z, place) AS rn FROM metrics WHERE component = dominant_issue) WHERE rn = 1
),
peers AS (SELECT metric, primary_category, median(value) AS peer FROM metrics WHERE health_score >= 75 GROUP BY 1, 2),
overall AS (SELECT metric, median(value) AS everyone FROM metrics WHERE health_score >= 75 GROUP BY 1)
SELECT a.seller_id, a.intervention_priority, a.health_score, a.dominant_issue, a.recommended_action, w.metric AS weakest_metric,
       w.value AS metric_value, coalesce(p.peer, o.everyone) AS benchmark_value, s.lifetime_gmv
FROM actions a JOIN snapshot s USING (seller_id) LEFT JOIN weakest w USING (seller_id)
LEFT JOIN peers p ON p.metric = w.metric AND p.primary_category = w.primary_category LEFT JOIN overall o ON o.metric = w.metric
WHERE a.intervention_priority IN ('High', 'Medium')
"""

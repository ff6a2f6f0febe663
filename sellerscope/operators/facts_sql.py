"""Reference SQL (DuckDB dialect) for the order-level facts, over views named after the raw tables.

These statements say what the Spark jobs of ``facts`` return; the tests run
both and compare. CTE fragments are shared by the later stages' SQL.
"""

# Valid time: exactly 'YYYY-MM-DD HH:MM:SS' naming a real calendar time.
TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)


def _t(c: str) -> str:
    return TIME_SQL.format(c=c)


FACT_CTES = f"""
items AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items
),
cats AS (
  SELECT p.product_id, p.product_category_name,
         coalesce(t.product_category_name_english, p.product_category_name) AS category
  FROM products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
lines AS (
  SELECT i.*, c.category FROM items i LEFT JOIN cats c ON i.product_id = c.product_id
  WHERE i.order_id IS NOT NULL AND i.seller_id IS NOT NULL
),
cat_mode AS (
  SELECT order_id, seller_id, category FROM (
    SELECT order_id, seller_id, category,
           row_number() OVER (PARTITION BY order_id, seller_id ORDER BY count(*) DESC, category ASC) AS rn
    FROM lines WHERE category IS NOT NULL GROUP BY order_id, seller_id, category
  ) WHERE rn = 1
),
rollup AS (
  SELECT l.order_id, l.seller_id,
         coalesce(sum(CAST(price AS DECIMAL(20,2))), 0)::DOUBLE AS gmv,
         coalesce(sum(CAST(freight_value AS DECIMAL(20,2))), 0)::DOUBLE AS freight_value,
         count(*)::BIGINT AS item_count,
         count(DISTINCT product_id)::BIGINT AS product_count,
         coalesce(any_value(m.category), 'Unknown') AS primary_category
  FROM lines l LEFT JOIN cat_mode m ON l.order_id = m.order_id AND l.seller_id = m.seller_id
  GROUP BY l.order_id, l.seller_id
),
parsed AS (
  SELECT order_id, customer_id, order_status,
         {_t('order_purchase_timestamp')} AS purchased,
         {_t('order_delivered_customer_date')} AS delivered,
         {_t('order_estimated_delivery_date')} AS estimated
  FROM order_headers
),
delivery AS (
  SELECT *,
         coalesce(order_status = 'delivered', false) AND delivered IS NOT NULL AS is_delivered,
         (epoch(delivered) - epoch(purchased)) / 86400.0 AS delivery_days,
         (epoch(delivered) - epoch(estimated)) / 86400.0 AS delay_days
  FROM parsed
),
orders AS (
  SELECT *,
         CASE WHEN delay_days < -30 THEN -30.0 WHEN delay_days > 60 THEN 60.0 ELSE delay_days END AS delay_days_clipped,
         CASE WHEN delay_days < 0 THEN 0.0 ELSE delay_days END AS late_days,
         CASE WHEN NOT is_delivered THEN NULL WHEN delay_days IS NULL THEN 0.0
              WHEN delay_days <= 0 THEN 1.0 ELSE 0.0 END AS on_time_delivery,
         CAST(date_trunc('month', purchased) AS DATE) AS order_month
  FROM delivery WHERE purchased IS NOT NULL
),
review_rollup AS (
  SELECT order_id,
         avg(CASE WHEN isnan(review_score) THEN NULL ELSE review_score END) AS review_score,
         count(DISTINCT review_id)::BIGINT AS review_count
  FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE order_id IS NOT NULL)
  GROUP BY order_id
),
joined AS (
  SELECT r.*, o.order_status, o.purchased, o.order_month, o.is_delivered, o.delivery_days, o.delay_days,
         o.delay_days_clipped, o.late_days, o.on_time_delivery,
         CASE WHEN v.review_score < 1 THEN 1.0 WHEN v.review_score > 5 THEN 5.0 ELSE v.review_score END AS review_score,
         v.review_count, b.customer_unique_id, b.customer_state, m.seller_city, m.seller_state
  FROM rollup r
  JOIN orders o ON r.order_id = o.order_id
  LEFT JOIN review_rollup v ON r.order_id = v.order_id
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN merchants m ON r.seller_id = m.seller_id
),
facts AS (
  SELECT order_id, seller_id, order_month, order_status, gmv, freight_value, item_count, product_count,
         primary_category, is_delivered, delivery_days, delay_days, delay_days_clipped, late_days,
         on_time_delivery, review_score, review_count,
         CASE WHEN review_score IS NULL THEN NULL WHEN review_score >= 4 THEN 1.0 ELSE 0.0 END AS good_review,
         CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END AS bad_review,
         customer_unique_id, customer_state, seller_city, seller_state,
         CASE WHEN customer_unique_id IS NOT NULL THEN row_number() OVER (
           PARTITION BY seller_id, customer_unique_id ORDER BY purchased, order_id) END::BIGINT
           AS customer_seller_order_number
  FROM joined
)"""

ORDER_SELLER_FACTS_SQL = f"""
WITH {FACT_CTES}
SELECT *, coalesce(customer_seller_order_number > 1, false) AS is_repeat_order FROM facts
"""

ORDER_SELLER_ROLLUP_SQL = f"WITH {FACT_CTES} SELECT * FROM rollup"

ORDER_DELIVERY_FEATURES_SQL = f"""
WITH {FACT_CTES}
SELECT order_id, order_status, is_delivered, delivery_days, delay_days,
       CASE WHEN delay_days < -30 THEN -30.0 WHEN delay_days > 60 THEN 60.0 ELSE delay_days END AS delay_days_clipped,
       CASE WHEN delay_days < 0 THEN 0.0 ELSE delay_days END AS late_days,
       CASE WHEN NOT is_delivered THEN NULL WHEN delay_days IS NULL THEN 0.0
            WHEN delay_days <= 0 THEN 1.0 ELSE 0.0 END AS on_time_delivery
FROM delivery
"""

ORDER_REVIEW_ROLLUP_SQL = f"WITH {FACT_CTES} SELECT * FROM review_rollup"

TRANSLATE_CATEGORIES_SQL = f"WITH {FACT_CTES} SELECT * FROM cats"

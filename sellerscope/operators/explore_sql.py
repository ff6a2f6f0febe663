"""Reference SQL (DuckDB dialect) for the exploration family and the raw-input queries."""

from sellerscope.operators.facts_sql import FACT_CTES, TIME_SQL
from sellerscope.operators.reports_sql import SELLER_CTES


def _t(c: str) -> str:
    return TIME_SQL.format(c=c)


EXPLORE_CTES = f"""
x_lines AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items),
x_orders AS (
  SELECT order_id, customer_id, {_t('order_purchase_timestamp')} AS order_purchase_timestamp,
         {_t('order_delivered_customer_date')} AS order_delivered_customer_date,
         {_t('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM order_headers
),
x_reviews AS (
  SELECT DISTINCT order_id, review_id, CASE WHEN isnan(review_score) THEN NULL ELSE review_score END AS review_score
  FROM order_reviews
),
item_facts AS (
  SELECT l.order_id, l.order_item_id, r.review_id, l.seller_id, l.price, r.review_score, b.customer_unique_id,
         o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date
  FROM x_lines l JOIN x_orders o USING (order_id)
  LEFT JOIN x_reviews r USING (order_id)
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
),
item_features AS (
  SELECT order_id, order_item_id, review_id, seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
         CASE WHEN dd < -30 THEN -30.0 WHEN dd > 60 THEN 60.0 ELSE dd END AS delivery_delay,
         coalesce(review_score >= 4, false) AS good_review,
         CASE WHEN review_score < 1 THEN 1.0 WHEN review_score > 5 THEN 5.0 ELSE review_score END AS review_score,
         ln(1 + price) AS log_price, price, customer_unique_id
  FROM (SELECT *, floor((epoch(order_delivered_customer_date) - epoch(order_estimated_delivery_date)) / 86400.0)::DOUBLE
                  AS dd FROM item_facts)
),
item_monthly AS (
  SELECT seller_id, order_month, coalesce(sum(CAST(price AS DECIMAL(20,2))), 0)::DOUBLE AS gmv,
         avg(delivery_delay) AS avg_delay, avg(review_score) AS avg_review,
         count(DISTINCT order_id)::BIGINT AS order_count
  FROM item_features WHERE seller_id IS NOT NULL GROUP BY seller_id, order_month
),
pair_orders AS (
  SELECT seller_id, customer_unique_id, count(DISTINCT order_id) AS orders FROM item_facts
  WHERE seller_id IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY seller_id, customer_unique_id
),
repeat_rows AS (
  SELECT f.order_id, f.order_item_id, f.review_id, f.seller_id, f.customer_unique_id FROM item_facts f
  WHERE EXISTS (SELECT 1 FROM pair_orders p WHERE p.orders > 1 AND p.seller_id = f.seller_id
                AND p.customer_unique_id = f.customer_unique_id)
),
repeat_rate AS (
  SELECT t.seller_id, t.total_orders, coalesce(r.repeat_orders, 0)::BIGINT AS repeat_orders,
         coalesce(r.repeat_orders, 0) / t.total_orders AS repeat_rate
  FROM (SELECT seller_id, count(DISTINCT order_id)::BIGINT AS total_orders FROM item_facts
        WHERE seller_id IS NOT NULL GROUP BY seller_id) t
  LEFT JOIN (SELECT seller_id, count(DISTINCT order_id)::BIGINT AS repeat_orders FROM repeat_rows GROUP BY seller_id) r
    USING (seller_id)
),
good_rate AS (
  SELECT seller_id, order_month, avg(CASE WHEN good_review THEN 1.0 ELSE 0.0 END) AS good_review_rate
  FROM item_features WHERE seller_id IS NOT NULL GROUP BY seller_id, order_month
),
health_base AS (
  SELECT m.*, r.repeat_rate, g.good_review_rate
  FROM item_monthly m LEFT JOIN repeat_rate r USING (seller_id)
  LEFT JOIN good_rate g ON g.seller_id = m.seller_id AND g.order_month IS NOT DISTINCT FROM m.order_month
),
health_moments AS (
  SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in ("good_review_rate", "avg_review", "avg_delay", "gmv"))}
  FROM health_base
),
item_health AS (
  SELECT seller_id, order_month, gmv, avg_delay, avg_review, order_count, repeat_rate, good_review_rate,
         0.4 * z_good + 0.3 * z_review - 0.2 * z_delay + 0.1 * z_gmv AS health_score
  FROM (
    SELECT b.*,
      {", ".join(f"CASE WHEN b.{c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE (b.{c} - m_{c}) / s_{c} END AS z_{n}"
                 for c, n in (("good_review_rate", "good"), ("avg_review", "review"), ("avg_delay", "delay"), ("gmv", "gmv")))}
    FROM health_base b, health_moments)
)"""


def _q(body: str) -> str:
    return f"WITH {EXPLORE_CTES} {body}"


ITEM_FACTS_SQL = _q("SELECT * FROM item_facts")
ITEM_FEATURES_SQL = _q(
    "SELECT order_id, order_item_id, review_id, seller_id, order_month, delivery_delay, good_review, review_score, "
    "log_price FROM item_features"
)
ITEM_MONTHLY_METRICS_SQL = _q("SELECT * FROM item_monthly")
REPEAT_CUSTOMER_ORDERS_SQL = _q("SELECT * FROM repeat_rows")
LIFETIME_REPEAT_RATE_SQL = _q("SELECT * FROM repeat_rate")
ITEM_GOOD_REVIEW_RATE_SQL = _q("SELECT * FROM good_rate")
REPEAT_CUSTOMER_SHARE_SQL = _q(
    """SELECT s.seller_id, coalesce(p.customers, 0)::BIGINT AS customers,
              coalesce(p.repeat_customers, 0)::BIGINT AS repeat_customers,
              CASE WHEN coalesce(p.customers, 0) > 0 THEN p.repeat_customers / p.customers END AS repeat_customer_share
       FROM (SELECT DISTINCT seller_id FROM item_facts WHERE seller_id IS NOT NULL) s
       LEFT JOIN (SELECT seller_id, count(*) AS customers, count(*) FILTER (WHERE orders > 1) AS repeat_customers
                  FROM pair_orders GROUP BY seller_id) p USING (seller_id)"""
)
ITEM_HEALTH_MONTHLY_SQL = _q("SELECT * FROM item_health")
TOP_BOTTOM_MERCHANTS_SQL = _q(
    """SELECT * FROM (
         SELECT 'top' AS side, row_number() OVER (ORDER BY health_score DESC NULLS LAST, seller_id,
                order_month NULLS LAST)::BIGINT AS position, seller_id, order_month, health_score FROM item_health)
       WHERE position <= 5
       UNION ALL
       SELECT * FROM (
         SELECT 'bottom' AS side, row_number() OVER (ORDER BY health_score ASC NULLS LAST, seller_id,
                order_month NULLS LAST)::BIGINT AS position, seller_id, order_month, health_score FROM item_health)
       WHERE position <= 5"""
)

_CORR_COLS = ("health_score", "avg_delay", "avg_review", "good_review_rate", "gmv")


def _corr(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    r = (f"CASE WHEN count(*) FILTER (WHERE {both}) >= 2 AND stddev_pop({a}) FILTER (WHERE {both}) > 0 "
         f"AND stddev_pop({b}) FILTER (WHERE {both}) > 0 THEN greatest(-1.0, least(1.0, "
         f"covar_pop({a}, {b}) FILTER (WHERE {both}) / (stddev_pop({a}) FILTER (WHERE {both}) * "
         f"stddev_pop({b}) FILTER (WHERE {both})))) END")
    if a == b:
        r = f"CASE WHEN ({r}) IS NOT NULL THEN 1.0 END"
    return f"SELECT '{a}' AS x, '{b}' AS y, {r} AS correlation FROM item_health"


CORRELATION_MATRIX_SQL = _q(" UNION ALL ".join(_corr(a, b) for a in _CORR_COLS for b in _CORR_COLS))

_DESCRIBED = ("gmv", "avg_delay", "avg_review", "order_count", "repeat_rate", "good_review_rate", "health_score")
DESCRIBE_COLUMNS_SQL = _q(
    " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean,
                   CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min,
                   quantile_cont({c}, 0.25)::DOUBLE AS p25, quantile_cont({c}, 0.5)::DOUBLE AS p50,
                   quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max FROM item_health"""
        for c in _DESCRIBED
    )
)
TABLE_SHAPES_SQL = _q(
    " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS row_count, "
        f"(SELECT count(*) FROM (DESCRIBE {t}))::BIGINT AS column_count"
        for t in ("order_headers", "order_items", "order_reviews", "buyers", "merchants")
    )
    + " UNION ALL SELECT 'item_facts', (SELECT count(*) FROM item_facts)::BIGINT, 10::BIGINT"
)

# ---------------------------------------------------------------- raw inputs

_REQUIRED = (("order_headers", 8), ("order_items", 6), ("order_reviews", 3), ("buyers", 3), ("merchants", 3),
             ("products", 2), ("category_translation", 2))
LOAD_RAW_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count, {n}::BIGINT AS column_count FROM {t}"
    for t, n in _REQUIRED
)

PARSE_ORDER_TIMES_SQL = (
    "SELECT order_id, order_status, "
    + ", ".join(
        f"{_t(c)} AS {c}"
        for c in ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                  "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    + " FROM order_headers"
)

RAW_INPUT_AUDIT_SQL = f"""
WITH failures AS (
  SELECT 'order_headers' AS table_name, 'null_customer' AS reason, count(*) AS n FROM order_headers
    WHERE customer_id IS NULL
  UNION ALL SELECT 'order_headers', 'unknown_customer', count(*) FROM order_headers h
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM buyers b WHERE b.customer_id = h.customer_id)
  UNION ALL SELECT 'order_headers', 'bad_purchase_time', count(*) FROM order_headers
    WHERE ({_t('order_purchase_timestamp')}) IS NULL
  UNION ALL SELECT 'order_items', 'null_seller', count(*) FROM order_items WHERE seller_id IS NULL
  UNION ALL SELECT 'order_items', 'null_price', count(*) FROM order_items WHERE price IS NULL
  UNION ALL SELECT 'order_items', 'unknown_order', count(*) FROM order_items i
    WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = i.order_id)
  UNION ALL SELECT 'order_items', 'repeated_row', coalesce(sum(c - 1), 0) FROM (
    SELECT *, count(*) AS c FROM order_items GROUP BY ALL)
  UNION ALL SELECT 'order_reviews', 'bad_score', count(*) FROM order_reviews
    WHERE review_score IS NULL OR isnan(review_score) OR review_score < 1 OR review_score > 5
  UNION ALL SELECT 'order_reviews', 'repeated_row', coalesce(sum(c - 1), 0) FROM (
    SELECT *, count(*) AS c FROM order_reviews GROUP BY ALL)
),
totals AS (
  SELECT 'order_headers' AS table_name, count(*) AS total_rows FROM order_headers
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
)
SELECT f.table_name, f.reason, f.n::BIGINT AS failed_rows, t.total_rows::BIGINT AS total_rows
FROM failures f JOIN totals t USING (table_name) WHERE f.n > 0
"""

ITEM_CATEGORIES_SQL = f"""WITH {FACT_CTES}
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value, c.category
FROM items i LEFT JOIN cats c ON i.product_id = c.product_id"""

REPEAT_ORDER_SEQUENCE_SQL = f"""WITH {FACT_CTES}
SELECT order_id, seller_id, customer_unique_id, customer_seller_order_number,
       coalesce(customer_seller_order_number > 1, false) AS is_repeat_order
FROM facts"""

REGRESSION_SAMPLE_SQL = f"""WITH {SELLER_CTES},
buckets AS (
  SELECT m.seller_id, m.order_month,
         CASE WHEN t.primary_category IS NULL THEN 'Other' ELSE m.primary_category END AS category_bucket
  FROM monthly m LEFT JOIN (
    SELECT primary_category FROM monthly WHERE order_count >= 3 GROUP BY primary_category
    ORDER BY count(*) DESC, primary_category LIMIT 10) t USING (primary_category)
  WHERE m.order_count >= 3
)
SELECT s.seller_id, s.order_month, s.order_month_str AS month_factor, b.category_bucket, s.avg_review_score,
       s.avg_late_days, s.repeat_order_rate, s.gmv_momentum, s.health_score, ln(1 + s.gmv) AS log_gmv_control,
       ln(1 + s.order_count) AS log_orders_control
FROM month_scores s JOIN buckets b USING (seller_id, order_month)
WHERE s.order_count >= 3 AND s.avg_review_score IS NOT NULL AND s.avg_late_days IS NOT NULL
  AND s.repeat_order_rate IS NOT NULL AND s.gmv_momentum IS NOT NULL AND s.health_score IS NOT NULL"""

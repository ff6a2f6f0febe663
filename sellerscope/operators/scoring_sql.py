"""Reference SQL (DuckDB dialect) for seller-month metrics, z-scores and health scores."""

from sellerscope.operators.facts_sql import FACT_CTES


def _mode(col: str) -> str:
    return f"""
{col}_mode AS (
  SELECT seller_id, order_month, {col} FROM (
    SELECT seller_id, order_month, {col},
           row_number() OVER (PARTITION BY seller_id, order_month ORDER BY count(*) DESC, {col} ASC) AS rn
    FROM facts WHERE {col} IS NOT NULL GROUP BY seller_id, order_month, {col}
  ) WHERE rn = 1
)"""


MONTHLY_CTES = f"""{FACT_CTES},
{_mode('seller_state')},
{_mode('seller_city')},
{_mode('primary_category')},
month_agg AS (
  SELECT f.seller_id, f.order_month,
         coalesce(sum(CAST(gmv AS DECIMAL(20,2))), 0)::DOUBLE AS gmv,
         count(DISTINCT order_id)::BIGINT AS order_count,
         count(DISTINCT customer_unique_id)::BIGINT AS unique_customers,
         coalesce(sum(item_count), 0)::BIGINT AS item_count,
         sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE / count(gmv) AS avg_order_value,
         sum(CAST(freight_value AS DECIMAL(20,2)))::DOUBLE / count(freight_value) AS avg_freight_value,
         avg(CASE WHEN is_delivered THEN 1.0 ELSE 0.0 END) AS delivered_rate,
         avg(on_time_delivery) AS on_time_rate,
         avg(delivery_days) AS avg_delivery_days,
         coalesce(avg(delay_days_clipped), 0.0) AS avg_delay_days,
         coalesce(avg(late_days), 0.0) AS avg_late_days,
         avg(review_score) AS avg_review_score,
         coalesce(avg(good_review), 0.0) AS good_review_rate,
         coalesce(avg(bad_review), 0.0) AS bad_review_rate,
         coalesce(avg(CASE WHEN customer_seller_order_number > 1 THEN 1.0 ELSE 0.0 END), 0.0) AS repeat_order_rate
  FROM facts f GROUP BY f.seller_id, f.order_month
),
month_base AS (
  SELECT a.seller_id, a.order_month,
         coalesce(s.seller_state, 'Unknown') AS seller_state,
         coalesce(c.seller_city, 'Unknown') AS seller_city,
         coalesce(p.primary_category, 'Unknown') AS primary_category,
         a.* EXCLUDE (seller_id, order_month),
         strftime(a.order_month, '%Y-%m') AS order_month_str,
         row_number() OVER w::BIGINT AS merchant_age_months,
         ln(1 + a.gmv) AS log_gmv,
         lag(ln(1 + a.gmv)) OVER w AS prev_log_gmv,
         ln(1 + a.order_count) AS log_order_count,
         lag(ln(1 + a.order_count)) OVER w AS prev_log_order_count
  FROM month_agg a
  LEFT JOIN seller_state_mode s USING (seller_id, order_month)
  LEFT JOIN seller_city_mode c USING (seller_id, order_month)
  LEFT JOIN primary_category_mode p USING (seller_id, order_month)
  WINDOW w AS (PARTITION BY a.seller_id ORDER BY a.order_month)
),
monthly AS (
  SELECT *,
         coalesce(CASE WHEN log_gmv - prev_log_gmv < -2 THEN -2.0 WHEN log_gmv - prev_log_gmv > 2 THEN 2.0
                       ELSE log_gmv - prev_log_gmv END, 0.0) AS gmv_momentum,
         coalesce(CASE WHEN log_order_count - prev_log_order_count < -2 THEN -2.0
                       WHEN log_order_count - prev_log_order_count > 2 THEN 2.0
                       ELSE log_order_count - prev_log_order_count END, 0.0) AS order_momentum
  FROM month_base
)"""

SELLER_MONTH_METRICS_SQL = f"WITH {MONTHLY_CTES} SELECT * FROM monthly"

_METRICS = ["delivered_rate", "on_time_rate", "avg_late_days", "avg_review_score", "good_review_rate",
            "repeat_order_rate", "gmv_momentum", "order_momentum"]


def _imputed(m: str) -> str:
    return f"coalesce(CASE WHEN isinf({m}) OR isnan({m}) THEN NULL ELSE {m} END, med_{m}, 0.0)"


_med = ", ".join(f"median(CASE WHEN isinf({m}) OR isnan({m}) THEN NULL ELSE {m} END) AS med_{m}" for m in _METRICS)
_imp = ", ".join(f"{_imputed(m)} AS i_{m}" for m in _METRICS)
_mom = ", ".join(
    f"avg(i_{m}) AS mean_{m}, stddev_pop(i_{m}) AS sd_{m}, min(i_{m}) AS min_{m}, max(i_{m}) AS max_{m}"
    for m in _METRICS
)
_z = ", ".join(
    f"{'-' if m == 'avg_late_days' else ''}(CASE WHEN min_{m} = max_{m} THEN 0.0 "
    f"ELSE (i_{m} - mean_{m}) / sd_{m} END) AS {m}_z"
    for m in _METRICS
)

ZSCORE_CTES = f"""{MONTHLY_CTES},
medians AS (SELECT {_med} FROM monthly),
imputed AS (SELECT monthly.seller_id, monthly.order_month, {_imp} FROM monthly, medians),
moments AS (SELECT {_mom} FROM imputed),
zscores AS (SELECT seller_id, order_month, {_z} FROM imputed, moments)"""

METRIC_ZSCORES_SQL = f"WITH {ZSCORE_CTES} SELECT * FROM zscores"

_COMPONENTS = ["fulfillment", "satisfaction", "retention", "growth", "health"]


def _rank(c: str) -> str:
    return f"""
{c}_counts AS (
  SELECT round({c}_z, 9) AS x, count(*) AS eq FROM comps GROUP BY 1
),
{c}_ranks AS (
  SELECT x, CASE WHEN (SELECT count(*) FROM {c}_counts) <= 1 THEN 50.0 ELSE
         100.0 * (coalesce(sum(eq) OVER (ORDER BY x ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                  + (eq + 1) / 2.0) / (SELECT sum(eq) FROM {c}_counts) END AS {c}_score
  FROM {c}_counts
)"""


_ranks = ",".join(_rank(c) for c in _COMPONENTS)
_joins = "\n".join(f"  JOIN {c}_ranks ON round(comps.{c}_z, 9) = {c}_ranks.x" for c in _COMPONENTS)
_deltas = ", ".join(
    f"round({c}_score - lag({c}_score) OVER w, 9) AS {c}_score_delta" for c in _COMPONENTS
)


def _first_of(cols: list[str], labels: list[str]) -> str:
    low = f"least({', '.join(cols)})"
    whens = " ".join(f"WHEN {c} = {low} THEN '{lab}'" for c, lab in zip(cols, labels))
    return f"CASE {whens} END"


HEALTH_CTES = f"""{ZSCORE_CTES},
comp_parts AS (
  SELECT seller_id, order_month,
         0.35 * delivered_rate_z + 0.35 * on_time_rate_z + 0.30 * avg_late_days_z AS fulfillment_z,
         0.6 * avg_review_score_z + 0.4 * good_review_rate_z AS satisfaction_z,
         repeat_order_rate_z AS retention_z,
         0.7 * gmv_momentum_z + 0.3 * order_momentum_z AS growth_z
  FROM zscores
),
comps AS (
  SELECT *, 0.3 * fulfillment_z + 0.3 * satisfaction_z + 0.2 * retention_z + 0.2 * growth_z AS health_z
  FROM comp_parts
),{_ranks},
scored AS (
  SELECT comps.seller_id, comps.order_month, comps.health_z,
         fulfillment_score, satisfaction_score, retention_score, growth_score, health_score
  FROM comps
{_joins}
),
deltas AS (
  SELECT *, {_deltas} FROM scored WINDOW w AS (PARTITION BY seller_id ORDER BY order_month)
),
health AS (
SELECT seller_id, order_month, health_z, fulfillment_score, satisfaction_score, retention_score, growth_score,
       health_score, fulfillment_score_delta, satisfaction_score_delta, retention_score_delta, growth_score_delta,
       health_score_delta,
       CASE WHEN health_score <= 25 THEN 'At-Risk' WHEN health_score <= 50 THEN 'Watch'
            WHEN health_score <= 75 THEN 'Healthy' ELSE 'Strong' END AS health_band,
       {_first_of(['fulfillment_score', 'satisfaction_score', 'retention_score', 'growth_score'],
                  ['fulfillment', 'satisfaction', 'retention', 'growth'])} AS dominant_issue,
       CASE WHEN health_score_delta < 0 THEN {_first_of(
           ['fulfillment_score_delta', 'satisfaction_score_delta', 'retention_score_delta', 'growth_score_delta'],
           ['fulfillment', 'satisfaction', 'retention', 'growth'])} ELSE 'no_decline' END AS health_drop_driver
FROM deltas
)"""

HEALTH_SCORES_SQL = f"WITH {HEALTH_CTES} SELECT * FROM health"

_asof_ranks = ", ".join(
    f"CASE WHEN min(round({c}_z, 9)) OVER p = max(round({c}_z, 9)) OVER p THEN 50.0 ELSE 100.0 * ("
    f"rank() OVER (PARTITION BY as_of ORDER BY round({c}_z, 9)) - 1 "
    f"+ (count(*) OVER (PARTITION BY as_of, round({c}_z, 9)) + 1) / 2.0) / count(*) OVER p END AS {c}_score"
    for c in _COMPONENTS
)

HEALTH_SCORES_AS_OF_MONTH_SQL = f"""
WITH {MONTHLY_CTES},
pop AS (SELECT a.as_of, monthly.* FROM monthly JOIN (SELECT DISTINCT order_month AS as_of FROM monthly) a ON order_month <= as_of),
medians AS (SELECT as_of, {_med} FROM pop GROUP BY as_of),
imputed AS (SELECT as_of, seller_id, order_month, {_imp} FROM pop JOIN medians USING (as_of)),
moments AS (SELECT as_of, {_mom} FROM imputed GROUP BY as_of),
zscores AS (SELECT as_of, seller_id, order_month, {_z} FROM imputed JOIN moments USING (as_of)),
parts AS (
  SELECT as_of, seller_id, order_month,
         0.35 * delivered_rate_z + 0.35 * on_time_rate_z + 0.30 * avg_late_days_z AS fulfillment_z,
         0.6 * avg_review_score_z + 0.4 * good_review_rate_z AS satisfaction_z,
         repeat_order_rate_z AS retention_z, 0.7 * gmv_momentum_z + 0.3 * order_momentum_z AS growth_z
  FROM zscores
),
comps AS (SELECT *, 0.3 * fulfillment_z + 0.3 * satisfaction_z + 0.2 * retention_z + 0.2 * growth_z AS health_z FROM parts),
scored AS (SELECT as_of, seller_id, order_month, health_z, {_asof_ranks} FROM comps WINDOW p AS (PARTITION BY as_of)),
deltas AS (SELECT *, {_deltas} FROM scored WINDOW w AS (PARTITION BY as_of, seller_id ORDER BY order_month))
SELECT * EXCLUDE (as_of),
       CASE WHEN health_score <= 25 THEN 'At-Risk' WHEN health_score <= 50 THEN 'Watch'
            WHEN health_score <= 75 THEN 'Healthy' ELSE 'Strong' END AS health_band,
       {_first_of([f'{c}_score' for c in _COMPONENTS[:4]], _COMPONENTS[:4])} AS dominant_issue,
       CASE WHEN health_score_delta < 0 THEN {_first_of([f'{c}_score_delta' for c in _COMPONENTS[:4]], _COMPONENTS[:4])}
            ELSE 'no_decline' END AS health_drop_driver,
       CASE WHEN health_score < 25 OR coalesce(health_score_delta <= -20, false) THEN 'High'
            WHEN health_score < 50 OR coalesce(health_score_delta <= -10, false) THEN 'Medium' ELSE 'Low' END AS intervention_priority
FROM deltas WHERE order_month = as_of
"""

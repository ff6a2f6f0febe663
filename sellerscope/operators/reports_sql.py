"""Reference SQL (DuckDB dialect) for the per-seller views and report tables.

Segments here are the deterministic stand-in clusters
``least(floor(latest health_score / 20), 4)``, as in the report jobs.
"""

from sellerscope.operators.scoring_sql import HEALTH_CTES

_SCORES = "fulfillment_score, satisfaction_score, retention_score, growth_score, health_score"

_PRIORITY = (
    "CASE WHEN health_score < 25 OR coalesce(health_score_delta <= -20, false) THEN 'High' "
    "WHEN health_score < 50 OR coalesce(health_score_delta <= -10, false) THEN 'Medium' ELSE 'Low' END"
)
_ACTION = "CASE WHEN health_score >= 75 THEN 'nurture' ELSE coalesce(dominant_issue, 'growth') END"

SELLER_CTES = f"""{HEALTH_CTES},
month_scores AS (SELECT * FROM monthly JOIN health USING (seller_id, order_month)),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY order_month DESC) AS rn FROM month_scores)
  WHERE rn = 1
),
life AS (
  SELECT seller_id, count(*)::BIGINT AS active_months,
         sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE AS lifetime_gmv,
         sum(order_count)::BIGINT AS lifetime_orders,
         avg(health_score) AS avg_health_score,
         sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE / count(gmv) AS avg_monthly_gmv
  FROM month_scores GROUP BY seller_id
),
snapshot AS (
  SELECT l.seller_id, l.order_month, l.seller_state, l.seller_city, l.primary_category, l.gmv, l.order_count,
         l.fulfillment_score, l.satisfaction_score, l.retention_score, l.growth_score, l.health_score,
         l.health_score_delta, l.health_band, l.dominant_issue,
         f.active_months, f.lifetime_gmv, f.lifetime_orders, f.avg_health_score, f.avg_monthly_gmv,
         ln(1 + f.lifetime_gmv) AS lifetime_gmv_log
  FROM latest l JOIN life f USING (seller_id)
),
actions AS (
  SELECT seller_id, health_score, health_score_delta, dominant_issue,
         {_ACTION} AS recommended_action, {_PRIORITY} AS intervention_priority
  FROM snapshot
),
clusters AS (SELECT seller_id, least(floor(health_score / 20), 4)::BIGINT AS cluster_id FROM snapshot),
profiles AS (
  SELECT c.cluster_id, count(*)::BIGINT AS seller_count,
         avg(s.fulfillment_score) AS fulfillment_score, avg(s.satisfaction_score) AS satisfaction_score,
         avg(s.retention_score) AS retention_score, avg(s.growth_score) AS growth_score,
         avg(s.health_score) AS health_score, median(s.lifetime_gmv) AS median_lifetime_gmv,
         (SELECT median(lifetime_gmv) FROM snapshot) AS overall_median_lifetime_gmv
  FROM clusters c JOIN snapshot s USING (seller_id) GROUP BY c.cluster_id
),
labels AS (
  SELECT cluster_id, CASE
    WHEN health_score >= 70 AND median_lifetime_gmv >= overall_median_lifetime_gmv THEN 'Champions'
    WHEN growth_score >= 65 AND health_score >= 55 THEN 'Rising Stars'
    WHEN fulfillment_score <= 40 THEN 'Logistics Issue'
    WHEN satisfaction_score <= 40 THEN 'Review Risk'
    WHEN health_score <= 40 THEN 'At-Risk'
    ELSE 'Stable Core' END AS segment
  FROM profiles
),
seller_segments AS (SELECT c.seller_id, c.cluster_id, l.segment FROM clusters c JOIN labels l USING (cluster_id)),
dashboard AS (
  SELECT s.seller_id, s.order_month, s.order_month_str, s.seller_state, s.primary_category, s.gmv, s.order_count,
         s.avg_review_score, s.on_time_rate, s.fulfillment_score, s.satisfaction_score, s.retention_score,
         s.growth_score, s.health_score, s.health_score_delta, s.health_band, s.dominant_issue, s.health_drop_driver,
         g.cluster_id, g.segment, a.recommended_action AS latest_recommended_action,
         a.intervention_priority AS latest_intervention_priority, p.active_months, p.lifetime_gmv, p.lifetime_orders,
         CASE WHEN s.health_score >= 75 THEN 'nurture' ELSE coalesce(s.dominant_issue, 'growth') END
           AS recommended_action,
         CASE WHEN s.health_score < 25 OR coalesce(s.health_score_delta <= -20, false) THEN 'High'
              WHEN s.health_score < 50 OR coalesce(s.health_score_delta <= -10, false) THEN 'Medium'
              ELSE 'Low' END AS intervention_priority
  FROM month_scores s
  LEFT JOIN snapshot p USING (seller_id)
  LEFT JOIN seller_segments g USING (seller_id)
  LEFT JOIN actions a USING (seller_id)
),
view AS (
  SELECT seller_id, seller_state, primary_category, segment, health_score, health_band, fulfillment_score,
         satisfaction_score, retention_score, growth_score, dominant_issue, intervention_priority,
         recommended_action, gmv, order_count, lifetime_gmv, lifetime_orders
  FROM (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY order_month DESC) AS rn FROM dashboard)
  WHERE rn = 1
)"""


def _q(body: str) -> str:
    return f"WITH {SELLER_CTES} {body}"


MERCHANT_SNAPSHOT_SQL = _q("SELECT * FROM snapshot")
SELLER_ACTIONS_SQL = _q("SELECT * FROM actions")
CLUSTER_PROFILES_SQL = _q("SELECT * FROM profiles")
SEGMENT_LABELS_SQL = _q("SELECT * FROM labels")
DASHBOARD_DATASET_SQL = _q("SELECT * FROM dashboard")
FILTERED_LATEST_VIEW_SQL = _q("SELECT * FROM view")
INTERVENTIONS_SQL = _q(
    """SELECT s.seller_id, s.seller_state, s.seller_city, g.segment, s.health_score, s.health_band, s.dominant_issue,
              a.recommended_action, a.intervention_priority, s.lifetime_gmv, s.lifetime_orders
       FROM snapshot s LEFT JOIN seller_segments g USING (seller_id) LEFT JOIN actions a USING (seller_id)"""
)
WEAKEST_SELLERS_LATEST_SQL = _q(
    """SELECT row_number() OVER (ORDER BY health_score, seller_id)::BIGINT AS rank_position, seller_id, order_month,
              health_score, health_band, dominant_issue, fulfillment_score, satisfaction_score, retention_score,
              growth_score
       FROM snapshot ORDER BY health_score, seller_id LIMIT 30"""
)
PORTFOLIO_KPIS_SQL = _q(
    """SELECT count(*)::BIGINT AS merchant_count, coalesce(median(health_score), 0.0) AS median_health,
              coalesce(sum(CASE WHEN intervention_priority IN ('High', 'Medium')
                                THEN CAST(lifetime_gmv AS DECIMAL(20,2)) END), 0)::DOUBLE AS gmv_at_risk,
              count(*) FILTER (WHERE intervention_priority = 'High')::BIGINT AS high_priority_merchants
       FROM view"""
)
SEGMENT_MIX_SQL = _q("SELECT segment, count(*)::BIGINT AS merchants FROM view GROUP BY segment")
DRIVER_MIX_SQL = _q("SELECT dominant_issue, count(*)::BIGINT AS merchants FROM view GROUP BY dominant_issue")
COMPONENT_AVERAGES_SQL = _q(
    " UNION ALL ".join(
        f"SELECT '{c}' AS component, coalesce(avg(coalesce({c}_score, 0.0)), 0.0) AS average_score FROM view"
        for c in ("fulfillment", "satisfaction", "retention", "growth")
    )
)
FILTER_DOMAINS_SQL = _q(
    """SELECT domain, value, row_number() OVER (PARTITION BY domain ORDER BY value)::BIGINT AS position FROM (
         SELECT DISTINCT 'month' AS domain, order_month_str AS value FROM dashboard WHERE order_month_str IS NOT NULL
         UNION SELECT DISTINCT 'segment', segment FROM dashboard WHERE segment IS NOT NULL)"""
)
INTERVENTION_QUEUE_SQL = _q(
    """SELECT row_number() OVER (ORDER BY p, health_score, seller_id)::BIGINT AS queue_position, seller_id, segment,
              health_score, dominant_issue, intervention_priority, recommended_action,
              CASE WHEN lifetime_gmv IS NULL OR lifetime_gmv = 0 THEN gmv ELSE lifetime_gmv END AS value_shown,
              (SELECT count(*) FROM view)::BIGINT AS view_size
       FROM (SELECT *, CASE intervention_priority WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 WHEN 'Low' THEN 2
                            ELSE 3 END AS p FROM view)
       ORDER BY p, health_score, seller_id LIMIT 30"""
)
RISK_OVERVIEW_SQL = _q(
    """SELECT count(DISTINCT seller_id)::BIGINT AS active_merchants,
              count(DISTINCT CASE WHEN health_band = 'At-Risk' THEN seller_id END)::BIGINT AS at_risk_merchants,
              coalesce(median(health_score), 0.0) AS median_health,
              coalesce((SELECT sum(CAST(lifetime_gmv AS DECIMAL(20,2))) FROM (
                  SELECT DISTINCT seller_id, lifetime_gmv FROM dashboard
                  WHERE intervention_priority IN ('High', 'Medium'))), 0)::DOUBLE AS gmv_at_risk
       FROM dashboard"""
)
MONTHLY_TREND_SQL = _q(
    """SELECT order_month_str, avg(health_score) AS avg_health, median(health_score) AS median_health,
              sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE AS gmv, sum(order_count)::BIGINT AS orders,
              count(DISTINCT seller_id)::BIGINT AS active_merchants,
              count(*) FILTER (WHERE health_band = 'At-Risk')::BIGINT AS at_risk_merchants,
              avg(avg_review_score) AS avg_review_score, avg(on_time_rate) AS on_time_rate
       FROM month_scores GROUP BY order_month_str"""
)
MONTHLY_SEGMENT_TREND_SQL = _q(
    """SELECT order_month_str, segment, avg(health_score) AS avg_health,
              count(DISTINCT seller_id)::BIGINT AS merchant_months
       FROM dashboard GROUP BY order_month_str, segment"""
)
BAND_MIX_BY_MONTH_SQL = _q(
    """SELECT strftime(order_month, '%Y-%m') AS order_month_str, health_band,
              count(DISTINCT seller_id)::BIGINT AS sellers
       FROM health GROUP BY 1, 2"""
)
DROP_DRIVER_SUMMARY_SQL = _q(
    """SELECT health_drop_driver, count(*)::BIGINT AS seller_months, avg(fulfillment_score) AS fulfillment_score,
              avg(satisfaction_score) AS satisfaction_score, avg(retention_score) AS retention_score,
              avg(growth_score) AS growth_score, avg(health_score_delta) AS avg_health_delta
       FROM health GROUP BY health_drop_driver"""
)
HEADLINE_STATS_SQL = _q(
    """SELECT count(*)::BIGINT AS seller_months, count(DISTINCT seller_id)::BIGINT AS sellers,
              sum(CAST(gmv AS DECIMAL(20,2)))::DOUBLE AS total_gmv, avg(repeat_order_rate) AS mean_repeat_order_rate,
              avg(CASE WHEN repeat_order_rate > 0 THEN 1.0 ELSE 0.0 END) AS share_with_repeat
       FROM monthly"""
)
BAND_TRANSITIONS_SQL = _q(
    """SELECT order_month_str, from_band, to_band, count(*)::BIGINT AS sellers FROM (
         SELECT strftime(order_month, '%Y-%m') AS order_month_str, health_band AS to_band,
                lag(health_band) OVER (PARTITION BY seller_id ORDER BY order_month) AS from_band,
                lag(order_month) OVER (PARTITION BY seller_id ORDER BY order_month) AS prev_month
         FROM health) WHERE prev_month IS NOT NULL GROUP BY 1, 2, 3"""
)
POST_FLAG_RECOVERY_SQL = _q(
    f"""SELECT seller_id, order_month, next_order_month, health_score, next_health_score,
               next_health_score - health_score AS health_change, fulfillment_change, satisfaction_change,
               growth_change, next_health_score > 25 AS recovered
        FROM (
          SELECT seller_id, order_month, health_score, {_PRIORITY} AS priority,
                 lead(order_month) OVER w AS next_order_month, lead(health_score) OVER w AS next_health_score,
                 lead(fulfillment_score) OVER w - fulfillment_score AS fulfillment_change,
                 lead(satisfaction_score) OVER w - satisfaction_score AS satisfaction_change,
                 lead(growth_score) OVER w - growth_score AS growth_change
          FROM health WINDOW w AS (PARTITION BY seller_id ORDER BY order_month))
        WHERE priority = 'High' AND next_order_month IS NOT NULL"""
)
TOP_CATEGORY_BUCKET_SQL = _q(
    """SELECT m.seller_id, m.order_month, m.primary_category,
              CASE WHEN t.primary_category IS NULL THEN 'Other' ELSE m.primary_category END AS category_bucket
       FROM monthly m LEFT JOIN (
         SELECT primary_category FROM monthly WHERE order_count >= 3 GROUP BY primary_category
         ORDER BY count(*) DESC, primary_category LIMIT 10) t USING (primary_category)
       WHERE m.order_count >= 3"""
)
_COMPONENTS = ("fulfillment", "satisfaction", "retention", "growth")
REPORT_FILTER_VIEWS_SQL = _q(
    f""", pairs AS (
          SELECT segment, priority FROM (SELECT 'All' AS segment UNION SELECT segment FROM view WHERE segment IS NOT NULL),
                 (VALUES ('All'), ('High'), ('Medium'), ('Low')) p(priority)
        ), passing AS (
          SELECT p.segment AS s, p.priority AS p, v.*, row_number() OVER (PARTITION BY p.segment, p.priority ORDER BY
                 CASE intervention_priority WHEN 'High' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END, health_score, seller_id) AS place
          FROM pairs p JOIN view v ON p.segment IN ('All', v.segment) AND p.priority IN ('All', v.intervention_priority)
        )
        SELECT segment, priority, count(seller_id)::BIGINT AS merchant_count, coalesce(median(health_score), 0.0) AS median_health,
               coalesce(sum(CASE WHEN intervention_priority IN ('High', 'Medium') THEN CAST(lifetime_gmv AS DECIMAL(20,2)) END), 0)::DOUBLE AS gmv_at_risk,
               count(*) FILTER (WHERE intervention_priority = 'High')::BIGINT AS high_priority_merchants,
               {', '.join(f"coalesce(avg(CASE WHEN seller_id IS NOT NULL THEN coalesce({c}_score, 0.0) END), 0.0) AS {c}_average" for c in _COMPONENTS)},
               {', '.join(f"count(*) FILTER (WHERE dominant_issue = '{c}')::BIGINT AS {c}_issues" for c in _COMPONENTS)},
               coalesce(list(seller_id ORDER BY place) FILTER (WHERE place <= 30), []) AS queue
        FROM pairs LEFT JOIN (SELECT * EXCLUDE (segment), s AS segment, p AS priority FROM passing) USING (segment, priority) GROUP BY 1, 2"""
)

"""The analysts' reporting job: reload the exports, build every report and KPI, publish a page.

The full record lists go to the JSON payload (written by the executors). The page
itself embeds only the bounded reports: KPI cards, mixes, the 30-row queue, the
per-month trends, the driver tables and one view for each choice of its segment and
priority filters, so its size does not grow with sellers.
"""

from __future__ import annotations

import html
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerscope.operators import drivers, reports, segments
from sellerscope.session import cut
from sellerscope.sources import exports, storage

PAGE_REPORTS = (
    "portfolio_kpis", "segment_mix", "driver_mix", "component_averages", "intervention_queue", "risk_overview",
    "monthly_trend", "monthly_segment_trend", "top_drivers", "regression_highlights",
)


def build_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    dashboard = tables["dashboard_dataset"]
    view = segments.filtered_latest_view(dashboard)
    return {
        "filtered_latest_view": view,
        "portfolio_kpis": reports.portfolio_kpis(view),
        "segment_mix": reports.segment_mix(view),
        "driver_mix": reports.driver_mix(view),
        "component_averages": reports.component_averages(view),
        "intervention_queue": reports.intervention_queue(view),
        "risk_overview": reports.risk_overview(dashboard),
        "monthly_trend": reports.monthly_trend(dashboard),
        "monthly_segment_trend": reports.monthly_segment_trend(dashboard),
        "top_drivers": drivers.top_drivers(tables["feature_importance"]),
        "regression_highlights": drivers.regression_highlights(tables["regression_summaries"]),
        "interventions": tables["interventions"],
    }


def _table_html(name: str, rows: list[dict]) -> str:
    if not rows:
        return f"<h2>{html.escape(name)}</h2><p>No rows.</p>"
    cols = list(rows[0])
    head = "".join(f"<th>{html.escape(c)}</th>" for c in cols)
    body = "".join(
        "<tr>" + "".join(f"<td>{html.escape('' if r[c] is None else str(r[c]))}</td>" for c in cols) + "</tr>"
        for r in rows
    )
    return f"<h2>{html.escape(name)}</h2><table data-report='{html.escape(name)}'><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"


def filter_data(view: DataFrame) -> dict:
    """What the page needs to show any choice of its filters.

    ``views`` has a row per choice, ``sellers`` the details of every seller in one of their
    queues: at most 30 for each choice.
    """
    views = cut(reports.report_filter_views(view))
    queued = views.select(F.explode("queue").alias("seller_id")).distinct()
    value = F.when(F.coalesce(F.col("lifetime_gmv"), F.lit(0)) == 0, F.col("gmv")).otherwise(F.col("lifetime_gmv"))
    details = view.join(F.broadcast(queued), "seller_id").select(
        "seller_id", "segment", "health_score", "dominant_issue", "intervention_priority", "recommended_action", value
    )
    return {"views": [r.asDict() for r in views.collect()], "sellers": {r[0]: list(r)[1:] for r in details.collect()}}


def _filters_html(data: dict) -> str:
    """Two drop-down lists, and the data behind them."""
    segments = sorted({v["segment"] for v in data["views"]} - {reports.ALL})
    lists = {"segment": [reports.ALL, *segments], "priority": [reports.ALL, *reports.PRIORITIES]}
    choices = "".join(
        f"<label>{name.capitalize()} <select id='{name}'>" + "".join(f"<option>{html.escape(v)}</option>" for v in values) + "</select></label> "
        for name, values in lists.items()
    )
    # No text in the data can end the script element.
    return f"<p>{choices}</p><script type='application/json' id='views'>{json.dumps(data).replace('<', chr(92) + 'u003c')}</script>"


#: Fills the cards, mixes, means and the queue from the view that both filters name.
FILTER_SCRIPT = """
var data = JSON.parse(document.getElementById('views').textContent);
var components = ['fulfillment', 'satisfaction', 'retention', 'growth'];
function chosen(id) { return document.getElementById(id).value; }
function fill(report, rows) {
  var table = document.querySelector("table[data-report='" + report + "']");
  if (!table) return;
  table.tBodies[0].replaceChildren.apply(table.tBodies[0], rows.map(function (row) {
    var tr = document.createElement('tr');
    row.forEach(function (value) { tr.insertCell().textContent = value === null ? '' : value; });
    return tr;
  }));
}
function show() {
  var segment = chosen('segment'), priority = chosen('priority');
  var view = data.views.find(function (v) { return v.segment === segment && v.priority === priority; });
  fill('portfolio_kpis', [[view.merchant_count, view.median_health, view.gmv_at_risk, view.high_priority_merchants]]);
  fill('segment_mix', data.views.filter(function (v) {
    return v.priority === priority && v.segment !== 'All' && v.merchant_count > 0 && (segment === 'All' || v.segment === segment);
  }).map(function (v) { return [v.segment, v.merchant_count]; }));
  fill('driver_mix', components.map(function (c) { return [c, view[c + '_issues']]; }).filter(function (r) { return r[1] > 0; }));
  fill('component_averages', components.map(function (c) { return [c, view[c + '_average']]; }));
  fill('intervention_queue', view.queue.map(function (id, k) { return [k + 1, id].concat(data.sellers[id], [view.merchant_count]); }));
}
['segment', 'priority'].forEach(function (id) { document.getElementById(id).addEventListener('change', show); });
"""

PAGE_SCRIPT = """
document.querySelectorAll('table').forEach(function (t) {
  t.querySelectorAll('th').forEach(function (th, i) {
    th.addEventListener('click', function () {
      var rows = Array.from(t.tBodies[0].rows);
      var asc = th.dataset.asc !== 'true'; th.dataset.asc = asc;
      rows.sort(function (a, b) {
        var x = a.cells[i].textContent, y = b.cells[i].textContent;
        var nx = parseFloat(x), ny = parseFloat(y);
        var c = (!isNaN(nx) && !isNaN(ny)) ? nx - ny : x.localeCompare(y);
        return asc ? c : -c;
      });
      rows.forEach(function (r) { t.tBodies[0].appendChild(r); });
    });
  });
});
"""


def dashboard_report_build(spark: SparkSession, result_location: str, report_location: str) -> DataFrame:
    """Reload the exports, write the report payload and one HTML page; return record counts."""
    tables = exports.reload_tables(spark, result_location, exports.RELOADED_TABLES)
    built = build_reports(tables)
    months = reports.filter_domains(tables["dashboard_dataset"]).where(F.col("domain") == "month")
    counts = exports.write_report_payload(built, months, f"{report_location.rstrip('/')}/payload")
    sections = []
    for name in PAGE_REPORTS:
        # Each embedded report is bounded (cards, mixes, 30-row queue, per-month trends).
        rows = [r.asDict() for r in built[name].collect()]
        sections.append(_table_html(name, rows))
    manifest = exports.read_payload_manifest(spark, f"{report_location.rstrip('/')}/payload") or {}
    page = (
        "<!DOCTYPE html><html><head><meta charset='utf-8'><title>Seller health</title>"
        "<style>body{font-family:sans-serif;margin:2em}table{border-collapse:collapse;margin-bottom:2em}"
        "td,th{border:1px solid #ccc;padding:4px 8px}th{cursor:pointer;background:#f4f4f4}</style></head><body>"
        f"<h1>Seller health</h1><p>Generated {html.escape(str(manifest.get('generated_at', '')))}; months "
        f"{html.escape(json.dumps(manifest.get('months', [])[:1] + manifest.get('months', [])[-1:]))}.</p>"
        + _filters_html(filter_data(built["filtered_latest_view"]))
        + "".join(sections)
        + f"<script>{PAGE_SCRIPT}{FILTER_SCRIPT}</script></body></html>"
    )
    storage.write_text(spark, f"{report_location.rstrip('/')}/index.html", page)
    return counts

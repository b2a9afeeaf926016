"""Dashboard jobs: each panel on its own, and all panels from one snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators import contracts as cops
from tenun.operators import dashboard as ops
from tenun.operators import rates as rops
from tenun.plans import DEFAULT_AS_OF
from tenun.plans.contracts import _REGISTER_CTES
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables


def _contracts_with_totals(t: Tables) -> DataFrame:
    head = t.contracts.select("id", "contract_no", "customer_id", "currency", "status", "created_at")
    return cops.with_contract_totals(head, t.contract_lines)


def contract_month_kpi(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Contracts created in ``as_of``'s month with their totals per currency."""
    t = Tables(spark, folder)
    return ops.contract_month_kpi(t.contracts, t.contract_lines, as_of)


CONTRACT_MONTH_KPI_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT count(*)::BIGINT AS contracts,
       coalesce(sum(total) FILTER (WHERE coalesce(lower(trim(currency, __WS__)), '') <> 'idr'), 0)
         ::DECIMAL(38,8) AS usd_total,
       coalesce(sum(total) FILTER (WHERE lower(trim(currency, __WS__)) = 'idr'), 0)::DECIMAL(38,8)
         AS idr_total
FROM register
WHERE created_at >= TIMESTAMP '2026-11-01' AND created_at < TIMESTAMP '2026-12-01'
""")


def invoice_month_kpi(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Invoices created in ``as_of``'s month with their stored totals per currency."""
    return ops.invoice_month_kpi(Tables(spark, folder).invoices, as_of)


INVOICE_MONTH_KPI_SQL = reference_sql("""
SELECT count(*)::BIGINT AS invoices,
       coalesce(sum(total) FILTER (WHERE coalesce(lower(trim(currency, __WS__)), '') <> 'idr'), 0)
         ::DECIMAL(38,8) AS usd_total,
       coalesce(sum(total) FILTER (WHERE lower(trim(currency, __WS__)) = 'idr'), 0)::DECIMAL(38,8)
         AS idr_total
FROM invoices
WHERE created_at >= TIMESTAMP '2026-11-01' AND created_at < TIMESTAMP '2026-12-01'
""")


def outstanding_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Count and stored totals of invoices neither paid nor cancelled."""
    return ops.outstanding_kpi(Tables(spark, folder).invoices)


OUTSTANDING_KPI_SQL = reference_sql("""
SELECT count(*)::BIGINT AS invoices,
       coalesce(sum(total) FILTER (WHERE coalesce(lower(trim(currency, __WS__)), '') <> 'idr'), 0)
         ::DECIMAL(38,8) AS usd_total,
       coalesce(sum(total) FILTER (WHERE lower(trim(currency, __WS__)) = 'idr'), 0)::DECIMAL(38,8)
         AS idr_total
FROM invoices
WHERE coalesce(lower(trim(status, __WS__)), '') NOT IN ('paid', 'cancelled')
""")


def _under_invoiced(t: Tables) -> DataFrame:
    head = t.contracts.select("id", "currency", "status")
    progress = cops.with_invoiced(cops.with_contract_totals(head, t.contract_lines), t.invoice_lines, t.invoices)
    return cops.under_invoiced(progress)


def overview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of customers, products and under-invoiced contracts."""
    t = Tables(spark, folder)
    return ops.overview_counts(t.customers, t.products, _under_invoiced(t))


OVERVIEW_COUNTS_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT (SELECT count(*) FROM customers)::BIGINT AS customers,
       (SELECT count(*) FROM products)::BIGINT AS products,
       (SELECT count(*) FROM register WHERE total_qty_meter > 0
          AND total_qty_invoiced_meter < total_qty_meter
          AND coalesce(lower(trim(status, __WS__)), '') <> 'cancelled')::BIGINT AS under_invoiced
""")


def contract_trend(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                   months: int = 6) -> DataFrame:
    """Contracts per month for the last ``months`` months, zero-filled, with bar sizes."""
    return ops.contract_trend(Tables(spark, folder).contracts, as_of, months)


CONTRACT_TREND_SQL = """
WITH m AS (SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-11-01', INTERVAL 1 MONTH))::DATE
             AS month),
n AS (SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS n FROM contracts
      WHERE created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-12-01' GROUP BY 1),
j AS (SELECT m.month, coalesce(n.n, 0)::BIGINT AS contracts FROM m LEFT JOIN n ON n.month = m.month)
SELECT month, contracts, month = DATE '2026-11-01' AS is_current,
       greatest(6, floor((200 * contracts + greatest(1, max(contracts) OVER ()))
                         / (2 * greatest(1, max(contracts) OVER ()))))::INTEGER AS size
FROM j
""".strip()


def follow_up_counts(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                     days: int = 7) -> DataFrame:
    """Draft contracts, draft invoices, new customers and updated products."""
    t = Tables(spark, folder)
    return ops.follow_up_counts(t.contracts, t.invoices, t.customers, t.products, as_of, days)


FOLLOW_UP_COUNTS_SQL = reference_sql("""
SELECT (SELECT count(*) FROM contracts WHERE lower(trim(status, __WS__)) = 'draft')::BIGINT
         AS draft_contracts,
       (SELECT count(*) FROM invoices WHERE lower(trim(status, __WS__)) = 'draft')::BIGINT
         AS draft_invoices,
       (SELECT count(*) FROM customers WHERE created_at::DATE >= DATE '2026-11-13')::BIGINT
         AS new_customers,
       (SELECT count(*) FROM products WHERE updated_at::DATE >= DATE '2026-11-13')::BIGINT
         AS updated_products
""")


def _feed(t: Tables, with_totals: DataFrame | None = None) -> DataFrame:
    if with_totals is None:
        with_totals = _contracts_with_totals(t)
    contracts = cops.with_customer(with_totals, t.customers)
    invoices = cops.with_customer(
        t.invoices.select("id", "invoice_no", "customer_id", "total", "currency", "status", "created_at"),
        t.customers,
    )
    return ops.activity_feed(contracts, invoices)


def activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """All contracts and invoices as one feed."""
    return _feed(Tables(spark, folder))


_FEED_CTE = """,
feed AS (
  SELECT 'contract' AS type, id, created_at AS date, contract_no AS number, customer_name,
         total::DECIMAL(38,8) AS total, currency, status FROM register
  UNION ALL
  SELECT 'invoice', i.id, i.created_at, i.invoice_no, trim(cu.name, __WS__), i.total::DECIMAL(38,8),
         i.currency, i.status
  FROM invoices i LEFT JOIN customers cu ON cu.id = i.customer_id)
"""

ACTIVITY_FEED_SQL = reference_sql("WITH " + _REGISTER_CTES + _FEED_CTE + "SELECT * FROM feed")


def recent_activity(spark: SparkSession, folder: str, n: int = 7) -> DataFrame:
    """The ``n`` newest contracts and invoices, contracts first on a tie."""
    t = Tables(spark, folder)
    return ops.recent_activity_of(t.contracts, t.invoices, t.contract_lines, t.customers, n)


RECENT_ACTIVITY_SQL = reference_sql("WITH " + _REGISTER_CTES + _FEED_CTE + """
SELECT (row_number() OVER (ORDER BY date DESC, type, id))::INTEGER AS rank, * FROM feed
WHERE date IS NOT NULL ORDER BY date DESC, type, id LIMIT 7
""")


def _panel_parts(t: Tables, as_of: dt.date) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The one-row figures table and the other panels, from one snapshot of the tables.

    The contract progress (totals and invoiced metres per contract) is built
    once and feeds both the overview and the watchlist; names, month totals
    and the activity rows are computed late, for the rows each panel keeps.
    """
    head = t.contracts.select("id", "contract_no", "customer_id", "currency", "status", "date_ship")
    progress = cops.contract_progress(head, t.contract_lines, t.invoice_lines, t.invoices)
    figures = ops.dashboard_figures(
        t.contracts, t.invoices, t.customers, t.products, cops.under_invoiced(progress), as_of
    )
    others = {
        "contract_month_kpi": ops.contract_month_kpi(t.contracts, t.contract_lines, as_of),
        "latest_rate": rops.latest_rate(t.rates),
        "rate_trend": rops.rate_trend(t.rates),
        "shipping_watchlist": cops.shipping_watchlist(progress, as_of, customers=t.customers),
        "recent_activity": ops.recent_activity_of(t.contracts, t.invoices, t.contract_lines, t.customers),
    }
    return figures, others


def dashboard_panels(t: Tables, as_of: dt.date) -> dict[str, DataFrame]:
    """Every dashboard panel from one snapshot of the tables, by panel name."""
    figures, others = _panel_parts(t, as_of)
    panels = {name: ops.figure_panel(figures, name) for name in ops.FIGURE_PANELS}
    panels["contract_trend"] = ops.trend_panel(figures, as_of)
    panels.update(others)
    return panels


def dashboard(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """All dashboard panels in one result: ``(panel, row)`` with each row as JSON.

    Every panel is bounded (one row, six months, eight quotes or a top-k), so
    the union stays small. The figure panels are exploded from one read of the
    figures row, so each table feeding them is scanned once.
    """
    figures, others = _panel_parts(Tables(spark, folder), as_of)
    out = ops.figure_panel_rows(figures, as_of)
    for name, frame in others.items():
        out = out.unionByName(frame.select(F.lit(name).alias("panel"), F.to_json(F.struct(*frame.columns)).alias("row")))
    return out

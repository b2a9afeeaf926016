"""Contract jobs: totals, invoicing progress, the register, the watchlist and line values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators import contracts as ops
from tenun.operators.ordinals import with_ordinal
from tenun.plans import DEFAULT_AS_OF
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables

# Default quality text per customer id, as the contract form pre-fills it.
DEFAULT_QUALITY = {1: "Grade A export", 2: "Sesuai sampel"}


def contract_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract: line count, ordered metres and total in the contract's currency."""
    t = Tables(spark, folder)
    return ops.contract_totals(t.contracts, t.contract_lines)


CONTRACT_TOTALS_SQL = reference_sql("""
WITH agg AS (
  SELECT contract_id, count(*) AS n, sum(qty_meter) AS qty,
         sum(stotal_idr) AS idr, sum(stotal_usd) AS usd
  FROM contract_lines GROUP BY contract_id)
SELECT c.id,
       coalesce(a.n, 0)::BIGINT AS item_count,
       coalesce(a.qty, 0)::DECIMAL(22,2) AS total_qty_meter,
       (CASE WHEN lower(trim(c.currency, __WS__)) = 'idr' THEN coalesce(a.idr, 0)
             ELSE coalesce(a.usd, 0) END)::DECIMAL(38,8) AS total
FROM contracts c LEFT JOIN agg a ON a.contract_id = c.id
""")


def invoiced_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Metres invoiced per contract on existing, non-cancelled invoices."""
    t = Tables(spark, folder)
    return ops.invoiced_quantity(t.invoice_lines, t.invoices)


INVOICED_QUANTITY_SQL = reference_sql("""
SELECT l.contract_id, coalesce(sum(l.qty_meter), 0)::DECIMAL(22,2) AS total_qty_invoiced_meter
FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
WHERE coalesce(lower(trim(i.status, __WS__)), '') <> 'cancelled' AND l.contract_id IS NOT NULL
GROUP BY l.contract_id
""")


def invoice_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract: ordered and invoiced metres, whole percent and progress state."""
    t = Tables(spark, folder)
    return ops.invoice_progress(t.contracts, t.contract_lines, t.invoice_lines, t.invoices)


# Shared building blocks of the register's reference SQL.
_REGISTER_CTES = """
ordered AS (SELECT contract_id, count(*) AS n, sum(qty_meter) AS qty,
                   sum(stotal_idr) AS idr, sum(stotal_usd) AS usd
            FROM contract_lines GROUP BY contract_id),
invoiced AS (SELECT l.contract_id, sum(l.qty_meter) AS qty
             FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
             WHERE coalesce(lower(trim(i.status, __WS__)), '') <> 'cancelled'
             GROUP BY l.contract_id),
pairs AS (SELECT DISTINCT x.invoice_id, x.invoice_no, x.contract_id
          FROM (SELECT id AS invoice_id, coalesce(trim(invoice_no, __WS__), '') AS invoice_no,
                       unnest(contracts) AS contract_id FROM invoices) x
          JOIN contracts c ON c.id = x.contract_id),
refs AS (SELECT contract_id, list(invoice_id ORDER BY invoice_id) AS invoice_ids,
                string_agg(invoice_id::VARCHAR || '::' || invoice_no, '||' ORDER BY invoice_id)
                  AS invoice_numbers
         FROM pairs GROUP BY contract_id),
base AS (SELECT c.id, c.contract_no, c.customer_id, trim(cu.name, __WS__) AS customer_name,
                c.currency, c.status, c.created_at, c.date_ship,
                coalesce(o.n, 0)::BIGINT AS item_count,
                coalesce(o.qty, 0)::DECIMAL(22,2) AS total_qty_meter,
                (CASE WHEN lower(trim(c.currency, __WS__)) = 'idr' THEN coalesce(o.idr, 0)
                      ELSE coalesce(o.usd, 0) END)::DECIMAL(38,8) AS total,
                coalesce(v.qty, 0)::DECIMAL(22,2) AS total_qty_invoiced_meter,
                r.invoice_numbers
         FROM contracts c
         LEFT JOIN customers cu ON cu.id = c.customer_id
         LEFT JOIN ordered o ON o.contract_id = c.id
         LEFT JOIN invoiced v ON v.contract_id = c.id
         LEFT JOIN refs r ON r.contract_id = c.id),
register AS (SELECT *,
                CASE WHEN total_qty_meter <= 0 THEN 0
                     WHEN total_qty_invoiced_meter >= total_qty_meter THEN 100
                     ELSE floor((200 * total_qty_invoiced_meter + total_qty_meter)
                                / (2 * total_qty_meter))::INTEGER END AS pct
             FROM base)
"""

INVOICE_PROGRESS_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT id, total_qty_meter AS ordered, total_qty_invoiced_meter AS invoiced, pct::INTEGER AS pct,
       CASE WHEN total_qty_meter <= 0 THEN 'no_quantity' WHEN pct = 100 THEN 'full'
            WHEN pct > 0 THEN 'partial' ELSE 'none' END AS progress
FROM register
""")


def contract_register(spark: SparkSession, folder: str) -> DataFrame:
    """The contract list with customer, totals, invoiced metres, invoice numbers and progress."""
    t = Tables(spark, folder)
    return ops.contract_summary(
        t.contracts, t.customers, t.contract_lines, t.invoice_lines, t.invoices
    )


CONTRACT_REGISTER_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT id, contract_no, customer_id, customer_name, currency, status, created_at, date_ship,
       item_count, total_qty_meter, total, total_qty_invoiced_meter, invoice_numbers,
       pct::INTEGER AS pct,
       CASE WHEN total_qty_meter <= 0 THEN 'no_quantity' WHEN pct = 100 THEN 'full'
            WHEN pct > 0 THEN 'partial' ELSE 'none' END AS progress
FROM register
""")


def contract_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract: the invoices listing it, as ids and as packed ``id::number`` text."""
    t = Tables(spark, folder)
    return ops.contract_invoices(t.contracts, t.invoices)


CONTRACT_INVOICES_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT contract_id, invoice_ids, invoice_numbers FROM refs
""")


def under_invoiced_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts with ordered metres not yet fully invoiced, cancelled ones excluded."""
    t = Tables(spark, folder)
    head = t.contracts.select("id", "contract_no", "currency", "status")
    progress = ops.with_invoiced(
        ops.with_contract_totals(head, t.contract_lines), t.invoice_lines, t.invoices
    )
    return ops.under_invoiced(progress).select(
        "id", "contract_no", "total_qty_meter", "total_qty_invoiced_meter"
    )


UNDER_INVOICED_CONTRACTS_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT id, contract_no, total_qty_meter, total_qty_invoiced_meter FROM register
WHERE total_qty_meter > 0 AND total_qty_invoiced_meter < total_qty_meter
  AND coalesce(lower(trim(status, __WS__)), '') <> 'cancelled'
""")


def ship_urgency(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per contract: days until the ship date and the urgency band."""
    t = Tables(spark, folder)
    return ops.ship_urgency(t.contracts.select("id", "date_ship"), as_of)


SHIP_URGENCY_SQL = """
SELECT id, date_ship, datediff('day', DATE '2026-11-20', date_ship)::INTEGER AS days_left,
       CASE WHEN date_ship IS NULL THEN NULL
            WHEN date_ship < DATE '2026-11-20' THEN 'overdue'
            WHEN date_ship = DATE '2026-11-20' THEN 'today'
            WHEN datediff('day', DATE '2026-11-20', date_ship) <= 3 THEN 'urgent'
            ELSE 'upcoming' END AS band
FROM contracts
""".strip()


def shipping_watchlist(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF,
                       horizon: int = 14, n: int = 8) -> DataFrame:
    """The ``n`` open, not fully invoiced contracts that ship soonest or are overdue."""
    t = Tables(spark, folder)
    head = t.contracts.select(
        "id", "contract_no", "customer_id", "currency", "status", "date_ship"
    )
    progress = ops.contract_progress(head, t.contract_lines, t.invoice_lines, t.invoices)
    return ops.shipping_watchlist(progress, as_of, horizon, n, t.customers)


SHIPPING_WATCHLIST_SQL = reference_sql("WITH " + _REGISTER_CTES + """,
cand AS (SELECT *, datediff('day', DATE '2026-11-20', date_ship)::INTEGER AS days_left
         FROM register
         WHERE date_ship IS NOT NULL
           AND coalesce(lower(trim(status, __WS__)), '') NOT IN ('done', 'cancelled')
           AND pct < 100
           AND datediff('day', DATE '2026-11-20', date_ship) <= 14)
SELECT (row_number() OVER (ORDER BY days_left, id))::INTEGER AS rank, id, contract_no,
       customer_name, date_ship, days_left,
       CASE WHEN days_left < 0 THEN 'overdue' WHEN days_left = 0 THEN 'today'
            WHEN days_left <= 3 THEN 'urgent' ELSE 'upcoming' END AS band,
       pct::INTEGER AS pct
FROM cand ORDER BY days_left, id LIMIT 8
""")


def contract_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract line: quantity, price and amount in the contract's currency, to cents."""
    t = Tables(spark, folder)
    return ops.contract_line_values(t.contract_lines, t.contracts)


CONTRACT_LINE_VALUES_SQL = reference_sql("""
SELECT l.id, l.contract_id,
  (floor(coalesce(CASE WHEN lower(trim(l.unit, __WS__)) = 'yard' THEN l.qty_yard
                       ELSE l.qty_meter END, 0) * 100 + 0.5) * 0.01)::DECIMAL(12,2) AS qty,
  (floor(coalesce(CASE WHEN lower(trim(c.currency, __WS__)) = 'idr' THEN l.price_idr
                       ELSE l.price_usd END, 0) * 100 + 0.5) * 0.01)::DECIMAL(14,2) AS price,
  (floor(coalesce(CASE WHEN lower(trim(c.currency, __WS__)) = 'idr' THEN l.stotal_idr
                       ELSE l.stotal_usd END, 0) * 100 + 0.5) * 0.01)::DECIMAL(26,2) AS amount
FROM contract_lines l LEFT JOIN contracts c ON c.id = l.contract_id
""")


def dual_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of rupiah contracts restated in the other unit."""
    t = Tables(spark, folder)
    return ops.dual_unit_prices(t.contract_lines, t.contracts, t.products, t.rates)


DUAL_UNIT_PRICES_SQL = reference_sql("""
WITH x AS (
  SELECT l.id, l.contract_id, lower(trim(l.unit, __WS__)) AS u,
         coalesce(r.sell_rate, 0)::DECIMAL(38,4) AS rate,
         coalesce(l.price_idr, 0)::DECIMAL(38,4) AS price,
         coalesce(p.price_m, 0)::DECIMAL(38,4) AS pm, coalesce(p.price_y, 0)::DECIMAL(38,4) AS py,
         coalesce(l.qty_yard, 0)::DECIMAL(38,2) AS qy, coalesce(l.qty_meter, 0)::DECIMAL(38,2) AS qm
  FROM contract_lines l
  JOIN contracts c ON c.id = l.contract_id AND lower(trim(c.currency, __WS__)) = 'idr'
  LEFT JOIN rates r ON r.id = c.rate_id
  LEFT JOIN products p ON p.id = l.product_id),
y AS (
  SELECT *, CASE WHEN u = 'meter' THEN
              CASE WHEN py > 0 THEN floor(py * rate * 100 + 0.5) * 0.01
                   ELSE floor(price * 0.9144 * 100 + 0.5) * 0.01 END
            ELSE
              CASE WHEN pm > 0 THEN floor(pm * rate * 100 + 0.5) * 0.01
                   ELSE floor(price / 0.9144 * 100 + 0.5) * 0.01 END
            END AS op
  FROM x)
SELECT id, contract_id,
  CASE WHEN u = 'meter' THEN 'Yard' ELSE 'Meter' END AS other_unit,
  (CASE WHEN u = 'meter' THEN floor(qy * 100 + 0.5) * 0.01
        ELSE floor((CASE WHEN u = 'yard' THEN qy ELSE qm END) * 0.9144 * 100 + 0.5) * 0.01
   END)::DECIMAL(14,2) AS other_qty,
  op::DECIMAL(24,2) AS other_price,
  (CASE WHEN u = 'meter' THEN floor(op::DECIMAL(24,2) * qy * 100 + 0.5) * 0.01 END)::DECIMAL(34,2)
    AS other_amount
FROM y
""")


def quality_default_fill(spark: SparkSession, folder: str,
                         defaults: dict[int, str] | None = None) -> DataFrame:
    """Contracts' quality text, filled from the customer's default where blank."""
    t = Tables(spark, folder)
    mapping = DEFAULT_QUALITY if defaults is None else defaults
    # Written as literals, so that the planner knows how small the table is and broadcasts it.
    entries = F.array(*[F.struct(F.lit(int(k)).cast("long").alias("customer_id"), F.lit(v).alias("quality")) for k, v in mapping.items()])
    table = spark.range(1).select(F.inline(entries.cast("array<struct<customer_id:bigint,quality:string>>")))
    return ops.quality_default_fill(t.contracts, table)


QUALITY_DEFAULT_FILL_SQL = reference_sql("""
WITH d(customer_id, quality) AS (VALUES (1, 'Grade A export'), (2, 'Sesuai sampel'))
SELECT c.id, c.customer_id, coalesce(nullif(trim(c.quality, __WS__), ''), d.quality) AS quality
FROM contracts c LEFT JOIN d ON d.customer_id = c.customer_id
""")


def line_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Every contract line numbered from 1 within its contract, by line id."""
    t = Tables(spark, folder)
    lines = t.contract_lines.select("id", "contract_id")
    numbered = with_ordinal(lines, ["id"], within=["contract_id"], name="line_no")
    return numbered.select("id", "contract_id", F.col("line_no").cast("int").alias("line_no"))


LINE_ORDINALS_SQL = """
SELECT id, contract_id, (row_number() OVER (PARTITION BY contract_id ORDER BY id))::INTEGER AS line_no
FROM contract_lines
""".strip()


def unpack_invoice_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Contract-to-invoice link rows rebuilt from the register's packed invoice numbers."""
    t = Tables(spark, folder)
    return ops.unpack_invoice_refs(ops.contract_invoices(t.contracts, t.invoices))


UNPACK_INVOICE_REFS_SQL = reference_sql("WITH " + _REGISTER_CTES + """
SELECT contract_id, (row_number() OVER (PARTITION BY contract_id ORDER BY invoice_id))::INTEGER AS position,
       invoice_id, invoice_no
FROM pairs
""")


def status_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display label of every contract and invoice status."""
    t = Tables(spark, folder)
    contracts = t.contracts.select(
        F.lit("contract").alias("kind"), "id",
        ops.status_label(F.col("status"), ops.CONTRACT_STATUSES).alias("label"),
    )
    invoices = t.invoices.select(
        F.lit("invoice").alias("kind"), "id",
        ops.status_label(F.col("status"), ops.INVOICE_STATUSES).alias("label"),
    )
    return contracts.unionByName(invoices)


STATUS_LABELS_SQL = reference_sql("""
SELECT 'contract' AS kind, id,
       CASE WHEN coalesce(trim(status, __WS__), '') = '' THEN '-'
            WHEN lower(trim(status, __WS__)) IN ('draft', 'confirmed', 'done', 'cancelled')
              THEN upper(left(lower(trim(status, __WS__)), 1)) || substr(lower(trim(status, __WS__)), 2)
            ELSE status END AS label
FROM contracts
UNION ALL
SELECT 'invoice', id,
       CASE WHEN coalesce(trim(status, __WS__), '') = '' THEN '-'
            WHEN lower(trim(status, __WS__)) IN ('draft', 'finalized', 'paid', 'cancelled')
              THEN upper(left(lower(trim(status, __WS__)), 1)) || substr(lower(trim(status, __WS__)), 2)
            ELSE status END
FROM invoices
""")

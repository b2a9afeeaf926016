"""Management reports: sales, receivables and machine use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tenun.operators import machines, sales
from tenun.plans import DEFAULT_AS_OF
from tenun.plans.invoices import INVOICE_TOTALS_SQL
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables


def machine_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Busy time of every machine per day, with overlapping process steps counted once."""
    return machines.busy_time(machines.machine_steps(Tables(spark, folder).batches))


MACHINE_USAGE_SQL = reference_sql("""
WITH steps AS (
  SELECT upper(trim(s.mesin, __WS__)) AS machine, s.waktu_mulai AS a, s.waktu_selesai AS b
  FROM (SELECT unnest(riwayat) AS s FROM batches)
  WHERE trim(s.mesin, __WS__) <> '' AND s.waktu_selesai > s.waktu_mulai),
days AS (SELECT *, unnest(generate_series(date_trunc('day', a), date_trunc('day', b), INTERVAL 1 DAY)) AS day FROM steps),
pieces AS (
  SELECT machine, day::DATE AS day, epoch_us(greatest(a, day)) AS a, epoch_us(least(b, day + INTERVAL 1 DAY)) AS b
  FROM days WHERE b > day),
covered AS (
  SELECT *, max(b) OVER (PARTITION BY machine, day ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM pieces)
SELECT machine, day, count(*)::BIGINT AS steps,
       (sum(greatest(0, b - greatest(a, coalesce(reached, a))))::DECIMAL(18,0) * 0.000001::DECIMAL(7,6))::DECIMAL(12,6) AS busy_seconds
FROM covered GROUP BY machine, day
""")


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invoiced metres and amounts per month and currency: in all, by customer and by product."""
    t = Tables(spark, folder)
    return sales.sales_report(t.invoices, t.invoice_lines)


_CURRENCY_SQL = "CASE WHEN lower(trim(i.currency, __WS__)) = 'idr' THEN 'IDR' ELSE 'USD' END"

SALES_REPORT_SQL = reference_sql(f"""
WITH rows AS (
  SELECT date_trunc('month', coalesce(i.invoice_date, i.created_at::DATE))::DATE AS month, {_CURRENCY_SQL} AS currency,
         i.customer_id, l.product_id, i.id, coalesce(l.qty_meter, 0) AS m, coalesce(l.stotal_usd, 0) AS a
  FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
  WHERE coalesce(lower(trim(i.status, __WS__)), '') <> 'cancelled'),
levels AS (
  SELECT month, currency, 'all' AS level, NULL AS ref_id, id, m, a FROM rows
  UNION ALL SELECT month, currency, 'customer', customer_id, id, m, a FROM rows
  UNION ALL SELECT month, currency, 'product', product_id, id, m, a FROM rows)
SELECT month, currency, level, ref_id, count(DISTINCT id)::BIGINT AS invoices, sum(m)::DECIMAL(22,2) AS meters, sum(a)::DECIMAL(38,8) AS amount
FROM levels GROUP BY month, currency, level, ref_id
""")


def receivables_aging(spark: SparkSession, folder: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """What each customer owes per currency, by how long the unpaid invoices are past due."""
    t = Tables(spark, folder)
    return sales.receivables_aging(t.invoices, t.invoice_lines, as_of)


RECEIVABLES_AGING_SQL = reference_sql(f"""
WITH owed AS (
  SELECT i.customer_id, {_CURRENCY_SQL} AS currency, t.total,
         DATE '2026-11-20' - (coalesce(i.invoice_date, i.created_at::DATE) + 14) AS late
  FROM invoices i JOIN ({INVOICE_TOTALS_SQL}) t ON t.invoice_id = i.id
  WHERE coalesce(lower(trim(i.status, __WS__)), '') NOT IN ('paid', 'cancelled'))
SELECT customer_id, currency, count(*)::BIGINT AS invoices, sum(total)::DECIMAL(38,12) AS owed,
       coalesce(sum(total) FILTER (WHERE late <= 0), 0)::DECIMAL(38,12) AS not_due,
       coalesce(sum(total) FILTER (WHERE late BETWEEN 1 AND 30), 0)::DECIMAL(38,12) AS late_30,
       coalesce(sum(total) FILTER (WHERE late BETWEEN 31 AND 60), 0)::DECIMAL(38,12) AS late_60,
       coalesce(sum(total) FILTER (WHERE late > 60), 0)::DECIMAL(38,12) AS late_more
FROM owed GROUP BY customer_id, currency
""")

"""Invoice jobs: links, references, totals, compositions, rate, lines, register, text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.formats import date_text, money_text
from tenun.functions.text import is_value
from tenun.functions.words import with_spelled_amount
from tenun.operators import invoices as ops
from tenun.operators.search import by_id, lines_of
from tenun.plans.output import fresh_path, write_new
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables


def link_invoice_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ordered invoice-to-contract link table and return it."""
    t = Tables(spark, folder)
    links = ops.link_invoice_contracts(t.invoices, t.contracts)
    path = write_new(links, fresh_path(spark, "invoice_contracts"))
    return spark.read.parquet(path)


_LINKS_CTE = """
links AS (
  SELECT invoice_id, contract_id,
         (row_number() OVER (PARTITION BY invoice_id ORDER BY first_pos))::INTEGER AS position
  FROM (SELECT p.invoice_id, p.contract_id, min(p.pos) AS first_pos
        FROM (SELECT id AS invoice_id, unnest(contracts) AS contract_id,
                     unnest(range(1, len(contracts) + 1)) AS pos
              FROM invoices) p
        JOIN contracts c ON c.id = p.contract_id
        GROUP BY p.invoice_id, p.contract_id))
"""

LINK_INVOICE_CONTRACTS_SQL = reference_sql("WITH " + _LINKS_CTE + "SELECT * FROM links")


def invoice_references(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: linked contract count, contract numbers and order numbers in pick order."""
    t = Tables(spark, folder)
    return ops.invoice_references(t.invoices, t.contracts)


_REFERENCES_CTE = _LINKS_CTE + """,
refs AS (
  SELECT i.id AS invoice_id, count(l.contract_id)::BIGINT AS contract_count,
         coalesce(string_agg(coalesce(c.contract_no, ''), ', ' ORDER BY l.position)
                  FILTER (WHERE l.contract_id IS NOT NULL), '') AS contract_nos,
         coalesce(string_agg(trim(c.order_no, __WS__), ', ' ORDER BY l.position)
                  FILTER (WHERE trim(c.order_no, __WS__) <> ''), '') AS order_nos
  FROM invoices i LEFT JOIN links l ON l.invoice_id = i.id
  LEFT JOIN contracts c ON c.id = l.contract_id
  GROUP BY i.id)
"""

INVOICE_REFERENCES_SQL = reference_sql("WITH " + _REFERENCES_CTE + "SELECT * FROM refs")


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: subtotal, VAT (11% when missing) and grand total, unrounded."""
    t = Tables(spark, folder)
    return ops.invoice_totals(t.invoices, t.invoice_lines)


_TOTALS_CTE = """
totals AS (
  SELECT i.id AS invoice_id, coalesce(s.sub, 0)::DECIMAL(38,8) AS subtotal,
         coalesce(i.ppn_percent, 11)::DECIMAL(5,2) AS ppn,
         (coalesce(s.sub, 0)::DECIMAL(30,8) * coalesce(i.ppn_percent, 11)::DECIMAL(5,2)
            * 0.01::DECIMAL(3,2))::DECIMAL(38,12) AS vat
  FROM invoices i
  LEFT JOIN (SELECT invoice_id, sum(stotal_usd) AS sub FROM invoice_lines GROUP BY invoice_id) s
    ON s.invoice_id = i.id)
"""

INVOICE_TOTALS_SQL = reference_sql("WITH " + _TOTALS_CTE + """
SELECT invoice_id, subtotal, ppn, vat, (subtotal + vat)::DECIMAL(38,12) AS total FROM totals
""")


def invoice_compositions(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: distinct fabric compositions of its lines in first-seen order."""
    t = Tables(spark, folder)
    return ops.invoice_compositions(t.invoices, t.invoice_lines, t.products)


INVOICE_COMPOSITIONS_SQL = reference_sql("""
WITH c AS (
  SELECT l.invoice_id, l.id, trim(p.composition, __WS__) AS comp
  FROM invoice_lines l JOIN products p ON p.id = l.product_id),
f AS (SELECT invoice_id, comp, min(id) AS first_id FROM c
      WHERE comp IS NOT NULL AND comp <> '' GROUP BY invoice_id, comp),
j AS (SELECT invoice_id, string_agg(comp, ' / ' ORDER BY first_id) AS compositions
      FROM f GROUP BY invoice_id)
SELECT i.id AS invoice_id, coalesce(j.compositions, '') AS compositions
FROM invoices i LEFT JOIN j ON j.invoice_id = i.id
""")


def invoice_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice: the rate printed on it, from its first line with a rate above zero."""
    t = Tables(spark, folder)
    return ops.invoice_rate(t.invoices, t.invoice_lines)


INVOICE_RATE_SQL = """
SELECT i.id AS invoice_id, r.rate FROM invoices i
LEFT JOIN (SELECT invoice_id, arg_min(item_kurs, id) AS rate FROM invoice_lines
           WHERE item_kurs > 0 GROUP BY invoice_id) r ON r.invoice_id = i.id
""".strip()


def invoice_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice line: printed quantity, unit label, description, price, discount, amount."""
    t = Tables(spark, folder)
    return ops.invoice_line_values(t.invoice_lines, t.products).select(
        "id", "invoice_id", "unit_label", "qty", "description", "price", "diskon", "amount"
    )


INVOICE_LINE_VALUES_SQL = reference_sql("""
WITH x AS (
  SELECT l.*, p.id AS pid, trim(p.fabric_no, __WS__) AS fno, trim(p.fabric_name, __WS__) AS fname,
         trim(p.color, __WS__) AS col
  FROM invoice_lines l LEFT JOIN products p ON p.id = l.product_id),
y AS (
  SELECT *, concat_ws(' ', nullif(fno, ''), nullif(fname, '')) AS head FROM x)
SELECT id, invoice_id,
  CASE WHEN lower(trim(unit, __WS__)) = 'yard' THEN 'YDS' ELSE 'MTRS' END AS unit_label,
  coalesce(CASE WHEN lower(trim(unit, __WS__)) = 'yard' THEN qty_yard ELSE qty_meter END, 0)
    ::DECIMAL(12,2) AS qty,
  CASE WHEN pid IS NULL THEN ''
       WHEN coalesce(col, '') <> '' THEN head || ' - ' || col ELSE head END AS description,
  price_usd AS price, diskon, stotal_usd AS amount
FROM y
""")


def invoice_register(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice list with customer name, stored total and linked contract count."""
    t = Tables(spark, folder)
    return ops.invoice_register(t.invoices, t.customers, t.contracts)


INVOICE_REGISTER_SQL = reference_sql("""
WITH cc AS (
  SELECT x.invoice_id, count(DISTINCT x.contract_id) AS n
  FROM (SELECT id AS invoice_id, unnest(contracts) AS contract_id FROM invoices) x
  JOIN contracts c ON c.id = x.contract_id GROUP BY x.invoice_id)
SELECT i.id, i.invoice_no, i.invoice_date, i.customer_id, trim(cu.name, __WS__) AS customer_name,
       i.currency, i.status, i.total, coalesce(cc.n, 0)::BIGINT AS contract_count
FROM invoices i LEFT JOIN customers cu ON cu.id = i.customer_id
LEFT JOIN cc ON cc.invoice_id = i.id
""")


def outstanding_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices not yet settled: neither paid nor cancelled, draft and null included."""
    t = Tables(spark, folder)
    return ops.outstanding_invoices(t.invoices).select("id", "invoice_no", "status", "currency", "total")


OUTSTANDING_INVOICES_SQL = reference_sql("""
SELECT id, invoice_no, status, currency, total FROM invoices
WHERE coalesce(lower(trim(status, __WS__)), '') NOT IN ('paid', 'cancelled')
""")


def lines_of_documents(spark: SparkSession, folder: str, status: str = "paid") -> DataFrame:
    """All lines of the invoices with the given status (by default the paid ones)."""
    t = Tables(spark, folder)
    parents = t.invoices.filter(is_value("status", status))
    return lines_of(t.invoice_lines, parents, "invoice_id").select(
        "id", "invoice_id", "contract_id", "qty_meter", "stotal_usd"
    )


LINES_OF_DOCUMENTS_SQL = reference_sql("""
SELECT l.id, l.invoice_id, l.contract_id, l.qty_meter, l.stotal_usd FROM invoice_lines l
WHERE l.invoice_id IN (SELECT id FROM invoices WHERE lower(trim(status, __WS__)) = 'paid')
""")


def lookup_by_id(spark: SparkSession, folder: str,
                 ids: Sequence[int] = (1, 2, 3, 0, 1, 2000000000001)) -> DataFrame:
    """Contracts fetched by a list of ids; unknown ids give nothing, repeats give one row."""
    t = Tables(spark, folder)
    return by_id(t.contracts, ids).select("id", "contract_no", "customer_id", "status", "created_at")


LOOKUP_BY_ID_SQL = """
SELECT id, contract_no, customer_id, status, created_at FROM contracts
WHERE id IN (1, 2, 3, 0, 1, 2000000000001)
""".strip()


def spell_invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice's grand total in upper-case Indonesian words."""
    t = Tables(spark, folder)
    totals = ops.invoice_totals(t.invoices, t.invoice_lines)
    heads = t.invoices.select(F.col("id").alias("_iid"), "currency")
    joined = totals.join(heads, totals["invoice_id"] == heads["_iid"], "inner")
    spelled = with_spelled_amount(joined, "total", "currency", "words")
    return spelled.select("invoice_id", F.col("total").cast(DecimalType(38, 12)).alias("total"), "words")


def format_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored invoice totals as list text and printed-invoice text."""
    t = Tables(spark, folder)
    return t.invoices.select(
        "id",
        money_text("total", "currency", "list").alias("list_text"),
        money_text("total", "currency", "invoice").alias("invoice_text"),
    )


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice dates in the list, short, printed and English styles, and the entry stamp."""
    t = Tables(spark, folder)
    return t.invoices.select(
        "id",
        date_text("invoice_date", "list").alias("list_date"),
        date_text("invoice_date", "short").alias("short_date"),
        date_text("invoice_date", "print").alias("print_date"),
        date_text("invoice_date", "english").alias("english_date"),
        date_text("created_at", "stamp").alias("stamp"),
    )


FORMAT_DATES_SQL = """
SELECT id,
  coalesce(strftime(invoice_date, '%d/%m/%Y'), '-') AS list_date,
  coalesce(strftime(invoice_date, '%d') || ' ' ||
           ['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agt','Sep','Okt','Nov','Des'][month(invoice_date)]
           || ' ' || strftime(invoice_date, '%Y'), '-') AS short_date,
  coalesce(day(invoice_date)::VARCHAR || ' ' ||
           ['Januari','Februari','Maret','April','Mei','Juni','Juli','Agustus','September','Oktober',
            'November','Desember'][month(invoice_date)] || ' ' || strftime(invoice_date, '%Y'), '-')
    AS print_date,
  coalesce(strftime(invoice_date, '%B') || ' ' || day(invoice_date)::VARCHAR || ', '
           || strftime(invoice_date, '%Y'), '-') AS english_date,
  coalesce(strftime(created_at, '%d/%m/%Y %H:%M'), '-') AS stamp
FROM invoices
""".strip()

"""The filtered list pages: contracts, invoices, products and sample invoices.

A page is found by its ids alone. Names, totals and linked documents are then
computed for the rows shown and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators import contracts as contract_ops
from tenun.operators import invoices as invoice_ops
from tenun.operators import samples as sample_ops
from tenun.operators import search as ops
from tenun.plans.contracts import CONTRACT_REGISTER_SQL
from tenun.plans.invoices import INVOICE_REGISTER_SQL
from tenun.plans.production import SAMPLE_REGISTER_SQL
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables

NUMBERS = ["total_rows", "pages", "page"]


def _page_sql(rows: str, columns: str, page: int) -> str:
    """SQL for page ``page`` of ``rows``, a query with a unique ``id``, ten rows to a page."""
    return reference_sql(f"""
WITH found AS ({rows}),
numbered AS (SELECT *, row_number() OVER (ORDER BY id DESC) AS row_no, count(*) OVER () AS total_rows FROM found),
paged AS (SELECT *, greatest(1, ceil(total_rows / 10))::BIGINT AS pages FROM numbered)
SELECT row_no, {columns}, total_rows, pages, least({page}, pages)::BIGINT AS page
FROM paged WHERE (row_no - 1) // 10 + 1 = least({page}, pages)
""")


def contract_page(spark: SparkSession, folder: str, q: str = "sc-0", status: str | None = "confirmed", page: int = 3,
                  size: int = 10) -> DataFrame:
    """One page of the contract list by text and status, with totals, invoice numbers and progress."""
    t = Tables(spark, folder)
    heads = ops.with_status(t.contracts.select("id", "contract_no", "customer_id", "status"), status)
    shown = ops.find_page(ops.search_by_text_or_customer(heads, t.customers, ["contract_no"], q), "id", page, size)
    ids = F.array(*map(F.lit, shown.keys)).cast("array<long>")
    details = contract_ops.contract_summary(
        ops.by_id(t.contracts, shown.keys), t.customers, ops.by_id(t.contract_lines, shown.keys, "contract_id"),
        ops.by_id(t.invoice_lines, shown.keys, "contract_id"), t.invoices.withColumn("contracts", F.array_intersect("contracts", ids)),
    )
    return shown.rows(details).select(
        "row_no", "id", "contract_no", "customer_name", "currency", "item_count", "total", "invoice_numbers", "pct", "progress",
        "date_ship", "created_at", "status", *NUMBERS,
    )


CONTRACT_PAGE_SQL = _page_sql(f"""
SELECT * FROM ({CONTRACT_REGISTER_SQL}) r
WHERE (contains(lower(contract_no), 'sc-0') OR contains(lower(customer_name), 'sc-0')) AND lower(trim(status, __WS__)) = 'confirmed'
""", """id, contract_no, customer_name, currency, item_count, total, invoice_numbers, pct, progress,
       date_ship, created_at, status""", 3)


def invoice_page(spark: SparkSession, folder: str, q: str = "inv-0", status: str | None = "paid", page: int = 2,
                 size: int = 10) -> DataFrame:
    """One page of the invoice list by text and status, with customer and number of linked contracts."""
    t = Tables(spark, folder)
    heads = ops.with_status(t.invoices.select("id", "invoice_no", "customer_id", "status"), status)
    shown = ops.find_page(ops.search_by_text_or_customer(heads, t.customers, ["invoice_no"], q), "id", page, size)
    invoices = ops.by_id(t.invoices, shown.keys)
    details = invoice_ops.invoice_register(invoices, t.customers, t.contracts).join(invoices.select("id", "created_at"), "id")
    return shown.rows(details).select(
        "row_no", "id", "invoice_no", "customer_name", "currency", "total", "contract_count", "created_at", "status", *NUMBERS
    )


INVOICE_PAGE_SQL = _page_sql(f"""
SELECT r.*, i.created_at FROM ({INVOICE_REGISTER_SQL}) r JOIN invoices i ON i.id = r.id
WHERE (contains(lower(r.invoice_no), 'inv-0') OR contains(lower(customer_name), 'inv-0')) AND lower(trim(r.status, __WS__)) = 'paid'
""", "id, invoice_no, customer_name, currency, total, contract_count, created_at, status", 2)


def product_page(spark: SparkSession, folder: str, q: str = "fb-0", page: int = 2, size: int = 10) -> DataFrame:
    """One page of the product list by text, with list prices and special conditions."""
    products = Tables(spark, folder).products
    found = ops.search_products(products.select("id", "fabric_no", "customer", "color"), q)
    return ops.find_page(found, "id", page, size).rows(products).select(
        "row_no", "id", "nama", "fabric_no", "customer", "color", "price_m", "price_y", "special_condition", "updated_at", *NUMBERS
    )


PRODUCT_PAGE_SQL = _page_sql("""
SELECT * FROM products
WHERE contains(lower(fabric_no), 'fb-0') OR contains(lower(customer), 'fb-0') OR contains(lower(color), 'fb-0')
""", "id, nama, fabric_no, customer, color, price_m, price_y, special_condition, updated_at", 2)


def sample_page(spark: SparkSession, folder: str, q: str = "is-0", page: int = 2, size: int = 10) -> DataFrame:
    """One page of the sample-invoice list by text, with customer, line count and total."""
    t = Tables(spark, folder)
    heads = t.sample_invoices.select("id", "invoice_sample_no", "customer_id", "reff_no")
    shown = ops.find_page(ops.search_by_text_or_customer(heads, t.customers, ["invoice_sample_no", "reff_no"], q), "id", page, size)
    samples = ops.by_id(t.sample_invoices, shown.keys)
    lines = ops.by_id(t.sample_lines, shown.keys, "invoice_sample_id")
    register = sample_ops.sample_register(samples, lines, t.customers)
    details = register.join(samples.select("id", "delivery_date", "created_at"), "id")
    return shown.rows(details).select(
        "row_no", "id", "invoice_sample_no", "reff_no", "customer_name", "currency", "item_count", "total", "delivery_date",
        "created_at", *NUMBERS,
    )


SAMPLE_PAGE_SQL = _page_sql(f"""
SELECT r.*, s.delivery_date, s.created_at FROM ({SAMPLE_REGISTER_SQL}) r JOIN sample_invoices s ON s.id = r.id
WHERE contains(lower(r.invoice_sample_no), 'is-0') OR contains(lower(r.reff_no), 'is-0') OR contains(lower(customer_name), 'is-0')
""", "id, invoice_sample_no, reff_no, customer_name, currency, item_count, total, delivery_date, created_at", 2)

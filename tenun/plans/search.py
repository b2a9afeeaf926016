"""Search, autocomplete and paging jobs.

The default parameters are those of the packaged run; pass others to search
for something else.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators import search as ops
from tenun.operators.contracts import with_customer
from tenun.operators.rates import rate_history
from tenun.operators.search_index import build_index, search_with_index
from tenun.plans import DEFAULT_AS_OF
from tenun.plans.output import fresh_path, write_new
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables

PRODUCT_TEXTS = ["fabric_no", "customer", "color"]


def search_customers(spark: SparkSession, folder: str, q: str = "KA") -> DataFrame:
    """Customers whose name or address contains ``q``, ignoring case."""
    t = Tables(spark, folder)
    return ops.search_customers(t.customers, q).select("id", "name", "address")


SEARCH_CUSTOMERS_SQL = """
SELECT id, name, address FROM customers
WHERE contains(lower(name), lower('KA')) OR contains(lower(address), lower('KA'))
""".strip()


def search_products(spark: SparkSession, folder: str, q: str = "fb-0000001") -> DataFrame:
    """Products whose fabric number, customer field or colour contains ``q``."""
    t = Tables(spark, folder)
    return ops.search_products(t.products, q).select("id", "fabric_no", "customer", "color")


SEARCH_PRODUCTS_SQL = """
SELECT id, fabric_no, customer, color FROM products
WHERE (fabric_no <> '' AND contains(lower(fabric_no), 'fb-0000001'))
   OR (customer <> '' AND contains(lower(customer), 'fb-0000001'))
   OR (color <> '' AND contains(lower(color), 'fb-0000001'))
""".strip()


def search_contracts(spark: SparkSession, folder: str, q: str = "sc-00000",
                     status: str | None = "confirmed") -> DataFrame:
    """Contracts by number or customer name, optionally with one status."""
    t = Tables(spark, folder)
    heads = ops.with_status(t.contracts.select("id", "contract_no", "customer_id", "status"), status)
    found = ops.search_by_text_or_customer(heads, t.customers, ["contract_no"], q)
    return with_customer(found, t.customers).select("id", "contract_no", "customer_name", "status")


SEARCH_CONTRACTS_SQL = reference_sql("""
SELECT c.id, c.contract_no, trim(cu.name, __WS__) AS customer_name, c.status
FROM contracts c LEFT JOIN customers cu ON cu.id = c.customer_id
WHERE (contains(lower(c.contract_no), 'sc-00000') OR contains(lower(trim(cu.name, __WS__)), 'sc-00000'))
  AND lower(trim(c.status, __WS__)) = 'confirmed'
""")


def search_invoices(spark: SparkSession, folder: str, q: str = "inv-00000001",
                    status: str | None = "paid") -> DataFrame:
    """Invoices by number or customer name, optionally with one status."""
    t = Tables(spark, folder)
    heads = ops.with_status(t.invoices.select("id", "invoice_no", "customer_id", "status"), status)
    found = ops.search_by_text_or_customer(heads, t.customers, ["invoice_no"], q)
    return with_customer(found, t.customers).select("id", "invoice_no", "customer_name", "status")


SEARCH_INVOICES_SQL = reference_sql("""
SELECT i.id, i.invoice_no, trim(cu.name, __WS__) AS customer_name, i.status
FROM invoices i LEFT JOIN customers cu ON cu.id = i.customer_id
WHERE (contains(lower(i.invoice_no), 'inv-00000001')
       OR contains(lower(trim(cu.name, __WS__)), 'inv-00000001'))
  AND lower(trim(i.status, __WS__)) = 'paid'
""")


def search_samples(spark: SparkSession, folder: str, q: str = "smp/1") -> DataFrame:
    """Sample invoices by number, customer name or reference number."""
    t = Tables(spark, folder)
    heads = t.sample_invoices.select("id", "invoice_sample_no", "customer_id", "reff_no")
    found = ops.search_by_text_or_customer(heads, t.customers, ["invoice_sample_no", "reff_no"], q)
    return with_customer(found, t.customers).select("id", "invoice_sample_no", "customer_name", "reff_no")


SEARCH_SAMPLES_SQL = reference_sql("""
SELECT s.id, s.invoice_sample_no, trim(cu.name, __WS__) AS customer_name, s.reff_no
FROM sample_invoices s LEFT JOIN customers cu ON cu.id = s.customer_id
WHERE contains(lower(s.invoice_sample_no), 'smp/1') OR contains(lower(trim(cu.name, __WS__)), 'smp/1')
   OR contains(lower(s.reff_no), 'smp/1')
""")


def search_spare_parts(spark: SparkSession, folder: str, q: str = " sp-0000001 ",
                       group: str | None = "BRG") -> DataFrame:
    """Spare parts by item code or name, optionally within one group code."""
    t = Tables(spark, folder)
    return ops.search_spare_parts(t.spare_parts, q, group).select(
        "id", "kode_barang", "nama_barang", "kode_grup", "grup"
    )


SEARCH_SPARE_PARTS_SQL = reference_sql("""
SELECT id, kode_barang, nama_barang, kode_grup, grup FROM spare_parts
WHERE (contains(lower(kode_barang), 'sp-0000001') OR contains(lower(nama_barang), 'sp-0000001'))
  AND lower(trim(kode_grup, __WS__)) = 'brg'
""")


def spare_group_list(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct spare-part group codes with their names, for a group picker."""
    t = Tables(spark, folder)
    return t.spare_parts.filter(F.col("kode_grup").isNotNull()).select("kode_grup", "grup").distinct()


SPARE_GROUP_LIST_SQL = """
SELECT DISTINCT kode_grup, grup FROM spare_parts WHERE kode_grup IS NOT NULL
""".strip()


def contract_candidates(spark: SparkSession, folder: str, picked: Sequence[int] = (1,),
                        q: str = " SC-0000001", n: int = 20) -> DataFrame:
    """Autocomplete for an invoice: unpicked contracts matching the typed text."""
    t = Tables(spark, folder)
    return ops.contract_candidates(
        t.contracts.select("id", "contract_no", "order_no", "customer_id"), picked, q, n, t.customers
    )


CONTRACT_CANDIDATES_SQL = reference_sql("""
SELECT id, contract_no, order_no, customer_name,
       (row_number() OVER (ORDER BY id DESC))::INTEGER AS rank
FROM (SELECT c.id, c.contract_no, c.order_no, trim(cu.name, __WS__) AS customer_name
      FROM contracts c LEFT JOIN customers cu ON cu.id = c.customer_id
      WHERE c.id NOT IN (1)
        AND (contains(lower(c.contract_no), 'sc-0000001') OR contains(lower(c.order_no), 'sc-0000001')
             OR contains(lower(trim(cu.name, __WS__)), 'sc-0000001')))
ORDER BY id DESC LIMIT 20
""")


def register_page(spark: SparkSession, folder: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the contract register, newest id first, with the page bookkeeping."""
    t = Tables(spark, folder)
    heads = t.contracts.select("id", "contract_no", "customer_id", "status")
    # Cut the page first; names are joined onto its rows only.
    paged = with_customer(ops.page(heads, "id", page, size), t.customers)
    return paged.select(
        "row_no", "id", "contract_no", "customer_name", "status", "total_rows", "pages", "page"
    )


REGISTER_PAGE_SQL = reference_sql("""
WITH n AS (SELECT count(*) AS total FROM contracts),
r AS (SELECT row_number() OVER (ORDER BY c.id DESC) AS row_no, c.id, c.contract_no,
             trim(cu.name, __WS__) AS customer_name, c.status
      FROM contracts c LEFT JOIN customers cu ON cu.id = c.customer_id)
SELECT r.*, n.total AS total_rows, greatest(1, ceil(n.total / 10))::BIGINT AS pages, 1::BIGINT AS page
FROM r, n WHERE r.row_no <= 10
""")


def recent_changes(spark: SparkSession, folder: str, as_of=None, days: int = 7) -> DataFrame:
    """Customers created and products updated on or after ``as_of - days`` (no upper bound)."""
    t = Tables(spark, folder)
    cutoff = (as_of or DEFAULT_AS_OF) - dt.timedelta(days=days)
    customers = t.customers.filter(F.to_date("created_at") >= F.lit(cutoff)).select(
        F.lit("customer").alias("kind"), "id", F.col("created_at").alias("changed_at")
    )
    products = t.products.filter(F.to_date("updated_at") >= F.lit(cutoff)).select(
        F.lit("product").alias("kind"), "id", F.col("updated_at").alias("changed_at")
    )
    return customers.unionByName(products)


RECENT_CHANGES_SQL = """
SELECT 'customer' AS kind, id, created_at AS changed_at FROM customers
WHERE created_at::DATE >= DATE '2026-11-13'
UNION ALL
SELECT 'product', id, updated_at FROM products WHERE updated_at::DATE >= DATE '2026-11-13'
""".strip()


def spare_part_page(spark: SparkSession, folder: str, q: str = "", group: str | None = None,
                    page: int = 1, size: int = 15) -> DataFrame:
    """One page of the warehouse list: matching spare parts with group names, newest id first."""
    t = Tables(spark, folder)
    found = ops.search_spare_parts(t.spare_parts, q, group).select(
        "id", "kode_barang", "nama_barang", "kode_grup", "grup", "quantity"
    )
    paged = ops.page(found, "id", page, size)
    return paged.select(
        "row_no", "id", "kode_barang", "nama_barang", "kode_grup", "grup", "quantity",
        "total_rows", "pages", "page",
    )


SPARE_PART_PAGE_SQL = """
WITH n AS (SELECT count(*) AS total FROM spare_parts),
r AS (SELECT row_number() OVER (ORDER BY id DESC) AS row_no, id, kode_barang, nama_barang, kode_grup,
             grup, quantity FROM spare_parts)
SELECT r.*, n.total AS total_rows, greatest(1, ceil(n.total / 15))::BIGINT AS pages, 1::BIGINT AS page
FROM r, n WHERE r.row_no <= 15
""".strip()


def customer_page(spark: SparkSession, folder: str, q: str = "", page: int = 1,
                  size: int = 10) -> DataFrame:
    """One page of the customer list (optionally searched), newest id first."""
    t = Tables(spark, folder)
    found = ops.search_customers(t.customers, q).select("id", "name", "address", "phone", "email")
    paged = ops.page(found, "id", page, size)
    return paged.select("row_no", "id", "name", "address", "phone", "email", "total_rows", "pages", "page")


CUSTOMER_PAGE_SQL = """
WITH n AS (SELECT count(*) AS total FROM customers),
r AS (SELECT row_number() OVER (ORDER BY id DESC) AS row_no, id, name, address, phone, email
      FROM customers)
SELECT r.*, n.total AS total_rows, greatest(1, ceil(n.total / 10))::BIGINT AS pages, 1::BIGINT AS page
FROM r, n WHERE r.row_no <= 10
""".strip()


def rate_history_page(spark: SparkSession, folder: str, page: int = 1, size: int = 10) -> DataFrame:
    """One page of the quote history, newest first, with spread and the latest flagged."""
    history = rate_history(Tables(spark, folder).rates)
    paged = ops.page(history, "position", page, size, descending=False)
    return paged.select(
        "row_no", "position", "id", "created_at", "sell_rate", "buy_rate", "spread", "is_latest",
        "total_rows", "pages", "page",
    )


RATE_HISTORY_PAGE_SQL = """
WITH n AS (SELECT count(*) AS total FROM rates),
r AS (SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS position, id, created_at,
             sell_rate, buy_rate,
             CASE WHEN sell_rate <> 0 AND buy_rate <> 0 THEN (sell_rate - buy_rate)::DECIMAL(11,2) END
               AS spread
      FROM rates)
SELECT position AS row_no, position, id, created_at, sell_rate, buy_rate, spread, position = 1 AS is_latest,
       n.total AS total_rows, greatest(1, ceil(n.total / 10))::BIGINT AS pages, 1::BIGINT AS page
FROM r, n WHERE position <= 10
""".strip()


def build_product_index(spark: SparkSession, folder: str, target: str | None = None) -> str:
    """Write the search index of all products to ``target``, a new folder, and return where it is."""
    products = Tables(spark, folder).products
    return write_new(build_index(products, PRODUCT_TEXTS), target or fresh_path(spark, "index", "products"))


def indexed_product_search(spark: SparkSession, folder: str, q: str = "fb-0000001", index: str | None = None) -> DataFrame:
    """The products that ``search_products`` finds, by a written index; one is built if none is given."""
    index = index or build_product_index(spark, folder)
    products = Tables(spark, folder).products.select("id", "fabric_no", "customer", "color")
    return search_with_index(products, spark.read.parquet(index), PRODUCT_TEXTS, q)

"""Production, inspection and sample-invoice jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators import production as ops
from tenun.operators import samples as sops
from tenun.operators.ordinals import with_ordinal
from tenun.plans.sqltext import reference_sql
from tenun.sources.tables import Tables


def step_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per production step: finished or in progress."""
    return ops.step_status(Tables(spark, folder).batches)


STEP_STATUS_SQL = """
SELECT id AS batch_id, s.id AS step_id, s.proses_produksi,
       CASE WHEN s.waktu_selesai IS NOT NULL THEN 'done' ELSE 'in_progress' END AS status
FROM (SELECT id, unnest(riwayat) AS s FROM batches)
""".strip()


def piece_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Per inspected piece: raw grade and grade class."""
    return ops.piece_grades(Tables(spark, folder).inspections)


PIECE_GRADES_SQL = reference_sql("""
SELECT DISTINCT id, grade,
  CASE WHEN upper(trim(grade, __WS__)) IN ('A', 'B', 'C') THEN upper(trim(grade, __WS__))
       ELSE 'other' END AS grade_class
FROM inspections
""")


def batch_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: steps, open steps and status."""
    return ops.batch_status(Tables(spark, folder).batches)


BATCH_STATUS_SQL = """
SELECT id AS batch_id, contract_no, coalesce(len(riwayat), 0)::INTEGER AS steps,
       coalesce(len(list_filter(riwayat, lambda s: s.waktu_selesai IS NULL)), 0)::INTEGER AS open_steps,
       CASE WHEN coalesce(len(riwayat), 0) = 0 THEN 'not_started'
            WHEN len(list_filter(riwayat, lambda s: s.waktu_selesai IS NULL)) = 0 THEN 'done'
            ELSE 'in_progress' END AS status
FROM batches
""".strip()


def inspection_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count and length per contract number and lot, and per contract number."""
    return ops.inspection_totals(Tables(spark, folder).inspections)


_PIECES_CTE = """
pieces AS (SELECT DISTINCT id, upper(trim(contract_no, __WS__)) AS contract_no,
                  trim(no_lot, __WS__) AS no_lot, panjang
           FROM inspections WHERE contract_no IS NOT NULL)
"""

INSPECTION_TOTALS_SQL = reference_sql("WITH " + _PIECES_CTE + """
SELECT 'lot' AS level, contract_no, no_lot, count(*)::BIGINT AS pieces,
       coalesce(sum(panjang), 0)::DECIMAL(22,2) AS total_panjang
FROM pieces GROUP BY contract_no, no_lot
UNION ALL
SELECT 'contract', contract_no, NULL, count(*)::BIGINT, coalesce(sum(panjang), 0)::DECIMAL(22,2)
FROM pieces GROUP BY contract_no
""")


def greige_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Greige metres and batch count per contract number."""
    return ops.greige_totals(Tables(spark, folder).batches)


GREIGE_TOTALS_SQL = reference_sql("""
SELECT upper(trim(contract_no, __WS__)) AS contract_no, count(*)::BIGINT AS batches,
       coalesce(sum(panjang_greige), 0)::DECIMAL(22,2) AS greige_meter
FROM batches WHERE contract_no IS NOT NULL GROUP BY 1
""")


def production_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract: ordered, greige and inspected metres and inspected pieces."""
    t = Tables(spark, folder)
    return ops.production_summary(t.contracts, t.contract_lines, t.batches, t.inspections)


PRODUCTION_SUMMARY_SQL = reference_sql("WITH " + _PIECES_CTE + """,
o AS (SELECT contract_id, sum(coalesce(qty_meter, 0)) AS m FROM contract_lines GROUP BY 1),
g AS (SELECT upper(trim(contract_no, __WS__)) AS k, sum(coalesce(panjang_greige, 0)) AS m
      FROM batches WHERE contract_no IS NOT NULL GROUP BY 1),
i AS (SELECT contract_no AS k, count(*) AS n, sum(coalesce(panjang, 0)) AS m FROM pieces GROUP BY 1)
SELECT c.id, c.contract_no, o.m::DECIMAL(22,2) AS ordered_meter, g.m::DECIMAL(22,2) AS greige_meter,
       (CASE WHEN i.m <> 0 THEN i.m END)::DECIMAL(22,2) AS inspected_meter,
       i.n::BIGINT AS inspected_pieces
FROM contracts c
LEFT JOIN o ON o.contract_id = c.id
LEFT JOIN g ON g.k = upper(trim(c.contract_no, __WS__))
LEFT JOIN i ON i.k = upper(trim(c.contract_no, __WS__))
""")


def production_history(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of each contract by number, with their ordered steps and status."""
    t = Tables(spark, folder)
    return ops.production_history(t.contracts, t.batches)


PRODUCTION_HISTORY_SQL = reference_sql("""
SELECT c.id AS contract_id, b.id AS batch_id, b.no_batch, b.kode_kain, b.warna, b.no_wo, b.panjang_greige,
       coalesce(list_transform(list_sort(b.riwayat), lambda s: {
           'step_id': s.id, 'proses_produksi': s.proses_produksi, 'mesin': s.mesin,
           'nama_operator': s.nama_operator, 'waktu_mulai': s.waktu_mulai, 'waktu_selesai': s.waktu_selesai,
           'status': CASE WHEN s.waktu_selesai IS NOT NULL THEN 'done' ELSE 'in_progress' END}), [])
         AS steps
FROM contracts c
JOIN batches b ON upper(trim(b.contract_no, __WS__)) = upper(trim(c.contract_no, __WS__))
""")


def inspection_history(spark: SparkSession, folder: str) -> DataFrame:
    """Inspected pieces of each contract, nested under their lot, with lot totals."""
    t = Tables(spark, folder)
    return ops.inspection_history(t.contracts, t.inspections)


INSPECTION_HISTORY_SQL = reference_sql("""
WITH p AS (SELECT DISTINCT id, upper(trim(contract_no, __WS__)) AS k, trim(no_lot, __WS__) AS no_lot,
                  no_pcs, panjang, grade, tanggal
           FROM inspections WHERE contract_no IS NOT NULL),
lots AS (SELECT k, no_lot, count(*)::BIGINT AS total_pcs,
                coalesce(sum(panjang), 0)::DECIMAL(22,2) AS total_panjang,
                list({'id': id, 'no_pcs': no_pcs, 'panjang': panjang, 'grade': grade, 'tanggal': tanggal}
                     ORDER BY id) AS pieces
         FROM p GROUP BY k, no_lot)
SELECT c.id AS contract_id, lots.no_lot, lots.total_pcs, lots.total_panjang, lots.pieces
FROM contracts c JOIN lots ON lots.k = upper(trim(c.contract_no, __WS__))
""")


def sample_line_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Sample lines repriced at the pinned sell rate (missing rate counts as 1, flagged)."""
    t = Tables(spark, folder)
    return sops.sample_line_prices(t.sample_lines, t.sample_invoices, t.rates)


SAMPLE_LINE_PRICES_SQL = reference_sql("""
WITH x AS (
  SELECT l.id, l.invoice_sample_id, l.qty, l.price_usd,
         s.id IS NOT NULL AND lower(trim(s.currency, __WS__)) = 'idr' AS idr,
         coalesce(r.sell_rate, 0) = 0 AS missing,
         CASE WHEN coalesce(r.sell_rate, 0) = 0 THEN 1 ELSE r.sell_rate END::DECIMAL(10,2) AS rate
  FROM sample_lines l LEFT JOIN sample_invoices s ON s.id = l.invoice_sample_id
  LEFT JOIN rates r ON r.id = s.rate_id),
y AS (SELECT *, (CASE WHEN idr THEN price_usd::DECIMAL(26,6) * rate ELSE price_usd END)::DECIMAL(26,6)
        AS price FROM x)
SELECT id, invoice_sample_id, price, (qty::DECIMAL(38,8) * price)::DECIMAL(38,8) AS stotal,
       coalesce(idr AND missing, false) AS rate_missing
FROM y
""")


def sample_unit_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Printed unit price of each sample line from its stored amount, with the unit label."""
    t = Tables(spark, folder)
    return sops.sample_unit_prices(t.sample_lines, t.sample_invoices).drop("description")


SAMPLE_UNIT_PRICES_SQL = reference_sql("""
SELECT l.id, l.invoice_sample_id,
  CASE WHEN lower(trim(coalesce(l.unit, s.unit), __WS__)) = 'yard' THEN 'YDS' ELSE 'MTRS' END
    AS unit_label,
  l.qty,
  (CASE WHEN l.qty > 0 THEN floor(l.stotal::DECIMAL(38,12) / l.qty * 10000 + 0.5) / 10000 ELSE 0 END)
    ::DECIMAL(26,4) AS unit_price,
  l.stotal AS amount
FROM sample_lines l LEFT JOIN sample_invoices s ON s.id = l.invoice_sample_id
""")


def sample_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample invoice: line count and total of stored amounts."""
    t = Tables(spark, folder)
    return sops.sample_totals(t.sample_invoices, t.sample_lines)


SAMPLE_TOTALS_SQL = """
SELECT s.id AS sample_id, count(l.id)::BIGINT AS item_count,
       coalesce(sum(l.stotal), 0)::DECIMAL(38,8) AS total
FROM sample_invoices s LEFT JOIN sample_lines l ON l.invoice_sample_id = s.id
GROUP BY s.id
""".strip()


def sample_register(spark: SparkSession, folder: str) -> DataFrame:
    """The sample-invoice list with customer name, line count and total."""
    t = Tables(spark, folder)
    return sops.sample_register(t.sample_invoices, t.sample_lines, t.customers)


SAMPLE_REGISTER_SQL = reference_sql("""
SELECT s.id, s.invoice_sample_no, s.reff_no, s.invoice_date, s.customer_id,
       trim(cu.name, __WS__) AS customer_name, s.currency, count(l.id)::BIGINT AS item_count,
       coalesce(sum(l.stotal), 0)::DECIMAL(38,8) AS total
FROM sample_invoices s LEFT JOIN customers cu ON cu.id = s.customer_id
LEFT JOIN sample_lines l ON l.invoice_sample_id = s.id
GROUP BY ALL
""")


def sample_line_ordinals(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample line numbered from 1 within its sample invoice, by line id."""
    lines = Tables(spark, folder).sample_lines.select("id", "invoice_sample_id")
    numbered = with_ordinal(lines, ["id"], within=["invoice_sample_id"], name="line_no")
    return numbered.select("id", "invoice_sample_id", F.col("line_no").cast("int").alias("line_no"))


SAMPLE_LINE_ORDINALS_SQL = """
SELECT id, invoice_sample_id,
       (row_number() OVER (PARTITION BY invoice_sample_id ORDER BY id))::INTEGER AS line_no
FROM sample_lines
""".strip()

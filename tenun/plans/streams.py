"""Streaming jobs run to the end of their input, returning the table they keep.

State and output live under the work folder, keyed by the input path, so
running a job again resumes from its checkpoint and gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenun.plans.sqltext import reference_sql
from tenun.session import input_fingerprint, work_dir
from tenun.sources.tables import table_path
from tenun.streaming import jobs
from tenun.streaming.sinks import read_latest


def _paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str, str]:
    source = table_path(folder, name)
    root = work_dir(spark, "streams", name, input_fingerprint(spark, source))
    return source, f"{root}/table", f"{root}/checkpoint"


def stream_invoice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices ingested as a stream into the typed table."""
    source, target, checkpoint = _paths(spark, folder, "invoices")
    jobs.run_to_end(jobs.invoice_ingest(spark, source, target, checkpoint))
    return jobs.read_typed(spark, target)


def stream_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The day's latest quote per day, kept current from a stream of quotes."""
    source, target, checkpoint = _paths(spark, folder, "rates")
    jobs.run_to_end(jobs.daily_rates(spark, source, target, checkpoint))
    return read_latest(spark, target, ["day"]).select("day", "id", "sell_rate", "buy_rate", "created_at")


STREAM_DAILY_RATES_SQL = """
SELECT day, id, sell_rate, buy_rate, created_at FROM (
  SELECT created_at::DATE AS day, *,
         row_number() OVER (PARTITION BY created_at::DATE ORDER BY created_at DESC, id DESC) AS rn
  FROM rates WHERE created_at IS NOT NULL)
WHERE rn = 1
""".strip()


def stream_inspection_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running piece count and length per contract number from a stream of inspections."""
    source, target, checkpoint = _paths(spark, folder, "inspections")
    jobs.run_to_end(jobs.inspection_totals(spark, source, target, checkpoint))
    return read_latest(spark, target, ["contract_no"]).select("contract_no", "pieces", "total_panjang")


STREAM_INSPECTION_TOTALS_SQL = reference_sql("""
SELECT contract_no, count(*)::BIGINT AS pieces, coalesce(sum(panjang), 0)::DECIMAL(22,2) AS total_panjang
FROM (SELECT DISTINCT id, upper(trim(contract_no, __WS__)) AS contract_no, panjang
      FROM inspections WHERE contract_no IS NOT NULL)
GROUP BY contract_no
""")


def _nullif_trim(c: str) -> str:
    return f"nullif(trim({c}, __WS__), '')"


_INVOICE_TEXT = ["invoice_no", "currency", "status", "lc_no", "vessel", "case_mark",
                 "delivery_note_no", "from_location", "to_location"]
_INVOICE_COLUMNS = ["id", "invoice_no", "customer_id", "currency", "invoice_date", "rate_id", "status",
                    "total", "ppn_percent", "lc_no", "vessel", "case_mark", "delivery_note_no",
                    "from_location", "to_location", "created_at", "contracts"]

STREAM_INVOICE_INGEST_SQL = reference_sql(
    "SELECT "
    + ", ".join(f"{_nullif_trim(c)} AS {c}" if c in _INVOICE_TEXT else c for c in _INVOICE_COLUMNS)
    + " FROM invoices"
)

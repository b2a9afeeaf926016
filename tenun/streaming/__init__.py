"""Structured Streaming versions of the ingest and running totals."""

from tenun.streaming.jobs import daily_rates, inspection_totals, invoice_ingest, run_to_end
from tenun.streaming.sinks import read_export_stream, read_latest, upsert_versions

__all__ = [
    "daily_rates", "inspection_totals", "invoice_ingest", "read_export_stream", "read_latest",
    "run_to_end", "upsert_versions",
]

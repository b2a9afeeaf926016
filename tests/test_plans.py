"""Physical plans: no Python UDFs, no Cartesian products, filters pushed into the scan."""

from __future__ import annotations

import pytest

from tenun.plans import contracts, dashboard, documents, invoices, production, rates, search

PURE_JOBS = [
    contracts.contract_register, contracts.shipping_watchlist, contracts.dual_unit_prices,
    contracts.unpack_invoice_refs, contracts.status_labels,
    rates.daily_rates, rates.rate_on_date, rates.latest_rate, rates.rate_trend, rates.rate_calendar,
    invoices.invoice_references, invoices.invoice_totals, invoices.invoice_compositions,
    invoices.invoice_register, invoices.spell_invoice_totals, invoices.format_amounts,
    invoices.format_dates,
    production.inspection_totals, production.production_summary, production.production_history,
    production.inspection_history, production.sample_line_prices,
    search.search_contracts, search.contract_candidates,
    dashboard.dashboard, dashboard.overview_counts, dashboard.follow_up_counts,
    documents.invoice_documents, documents.contract_documents, documents.sample_documents,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_and_no_cartesian(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for bad in FORBIDDEN:
        assert bad not in text, f"{job.__name__}: {bad}"


def test_month_filter_reaches_the_scan(spark, small_dir):
    text = plan_text(dashboard.invoice_month_kpi(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(contracts.ship_urgency(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,date_ship:date>" in text


# Global numbering (rate history, deep pages) sums one bookkeeping row per range
# partition on a single partition; that table is bounded by the partition count,
# so those jobs are not listed here.
WHOLE_TABLE_JOBS = [
    contracts.contract_register, contracts.line_ordinals, contracts.dual_unit_prices,
    invoices.invoice_references, invoices.invoice_register, production.production_summary,
    production.inspection_history, documents.invoice_documents, documents.contract_documents,
]


@pytest.mark.parametrize("job", WHOLE_TABLE_JOBS, ids=[j.__name__ for j in WHOLE_TABLE_JOBS])
def test_no_single_partition_shuffle_of_whole_tables(spark, small_dir, job):
    # Windows over all rows are allowed only after a top-k; whole-table jobs have none.
    text = plan_text(job(spark, small_dir))
    assert "Exchange SinglePartition" not in text, job.__name__


def test_deduplication_reads_only_needed_columns(spark, small_dir):
    text = plan_text(production.inspection_totals(spark, small_dir))
    assert "ReadSchema: struct<id:bigint,contract_no:string,no_lot:string,panjang:decimal(12,2)>" in text

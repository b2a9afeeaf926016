"""Worked examples of the business rules, computed by hand."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from decimal import Context
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from tables import make
from tenun.functions.words import with_spelled_amount
from tenun.operators import contracts, dashboard, invoices, rates, samples, search
from tenun.operators import documents as document_ops
from tenun.operators.samples import sample_line_prices
from tenun.plans import documents as document_plans
from tenun.plans import quality
from tenun.sources.tables import Tables

AS_OF = dt.date(2026, 8, 5)


def test_sample_repricing_and_printed_unit_price(spark):
    heads = make(spark, "sample_invoices", [
        {"id": 1, "currency": "IDR", "rate_id": 5}, {"id": 2, "currency": "IDR", "rate_id": None},
        {"id": 3, "currency": "USD", "rate_id": 5},
    ])
    quotes = make(spark, "rates", [{"id": 5, "sell_rate": D("15500")}])
    lines = make(spark, "sample_lines", [
        {"id": i, "invoice_sample_id": i, "qty": D("2.5"), "price_usd": D("1.2345")} for i in (1, 2, 3)
    ])
    got = {r.id: (r.stotal, r.rate_missing) for r in samples.sample_line_prices(lines, heads, quotes).collect()}
    assert got == {1: (D("47836.875"), False), 2: (D("3.08625"), True), 3: (D("3.08625"), False)}
    printed = make(spark, "sample_lines", [
        {"id": 1, "invoice_sample_id": 1, "qty": D("2.5"), "stotal": D("47836.875")},
        {"id": 2, "invoice_sample_id": 1, "qty": D("0"), "stotal": D("10")},
    ])
    prices = {r.id: r.unit_price for r in samples.sample_unit_prices(printed, heads).collect()}
    assert prices == {1: D("19134.7500"), 2: D("0.0000")}


def test_other_unit_restatement(spark):
    heads = make(spark, "contracts", [{"id": 1, "currency": "IDR", "rate_id": 5},
                                      {"id": 2, "currency": "IDR", "rate_id": None}])
    quotes = make(spark, "rates", [{"id": 5, "sell_rate": D("15500")}])
    prods = make(spark, "products", [{"id": 1, "price_y": D("1.83")}, {"id": 2}])
    lines = make(spark, "contract_lines", [
        {"id": 1, "contract_id": 1, "product_id": 1, "unit": "Meter", "qty_yard": D("109.36")},
        {"id": 2, "contract_id": 2, "product_id": 1, "unit": "Meter", "qty_yard": D("109.36")},
        {"id": 3, "contract_id": 1, "product_id": 2, "unit": "Meter", "qty_yard": D("109.36"),
         "price_idr": D("31000")},
        {"id": 4, "contract_id": 1, "product_id": 2, "unit": "Yard", "qty_yard": D("100"),
         "price_idr": D("28000")},
    ])
    got = {r.id: (r.other_unit, r.other_qty, r.other_price, r.other_amount)
           for r in contracts.dual_unit_prices(lines, heads, prods, quotes).collect()}
    assert got[1] == ("Yard", D("109.36"), D("28365.00"), D("3101996.40"))
    assert got[2] == ("Yard", D("109.36"), D("0.00"), D("0.00"))
    assert got[3] == ("Yard", D("109.36"), D("28346.40"), D("3099962.30"))
    assert got[4] == ("Meter", D("91.44"), D("30621.17"), None)


def test_nearly_full_contract_is_under_invoiced_but_off_the_watchlist(spark):
    c = make(spark, "contracts", [{"id": 1, "status": "confirmed", "date_ship": AS_OF}])
    lines = make(spark, "contract_lines", [{"id": 1, "contract_id": 1, "qty_meter": D("200")}])
    inv = make(spark, "invoices", [{"id": 1, "status": "paid", "created_at": dt.datetime(2026, 8, 1)}])
    ilines = make(spark, "invoice_lines", [{"id": 1, "invoice_id": 1, "contract_id": 1, "qty_meter": D("199")}])
    progress = contracts.contract_progress(c, lines, ilines, inv)
    assert [(r.pct, r.progress) for r in progress.collect()] == [(100, "full")]
    assert contracts.under_invoiced(progress).count() == 1
    named = contracts.with_customer(progress, make(spark, "customers", []))
    assert contracts.shipping_watchlist(named, AS_OF).count() == 0


def test_trend_sizes_and_outstanding_figures(spark):
    c = make(spark, "contracts", [{"id": i, "created_at": t} for i, t in enumerate([
        dt.datetime(2026, 2, 28), dt.datetime(2026, 3, 1), dt.datetime(2026, 8, 1), dt.datetime(2026, 8, 31, 23)])])
    trend = dashboard.contract_trend(c, AS_OF).orderBy("month").collect()
    assert [(r.contracts, r.size) for r in trend] == [(1, 50), (0, 6), (0, 6), (0, 6), (0, 6), (2, 100)]
    inv = make(spark, "invoices", [
        {"id": 1, "status": "draft", "currency": "USD", "total": D("10"), "created_at": dt.datetime(2026, 1, 1)},
        {"id": 2, "status": None, "currency": None, "total": D("5"), "created_at": dt.datetime(2026, 1, 1)},
        {"id": 3, "status": "finalized", "currency": "IDR", "total": D("1000"), "created_at": dt.datetime(2026, 1, 1)},
        {"id": 4, "status": "paid", "currency": "USD", "total": D("7"), "created_at": dt.datetime(2026, 1, 1)},
        {"id": 5, "status": "cancelled", "currency": "IDR", "total": D("9"), "created_at": dt.datetime(2026, 1, 1)},
    ])
    assert tuple(dashboard.outstanding_kpi(inv).first()) == (3, D("15"), D("1000"))


def test_links_rate_and_packed_references(spark):
    c = make(spark, "contracts", [{"id": 3}, {"id": 7}])
    inv = make(spark, "invoices", [{"id": 1, "contracts": [7, 3, 7, 999], "created_at": dt.datetime(2026, 1, 1)}])
    links = sorted(tuple(r) for r in invoices.link_invoice_contracts(inv, c).collect())
    assert links == [(1, 3, 2), (1, 7, 1)]
    lines = make(spark, "invoice_lines", [
        {"id": 1, "invoice_id": 1, "item_kurs": None}, {"id": 2, "invoice_id": 1, "item_kurs": D("0")},
        {"id": 3, "invoice_id": 1, "item_kurs": D("15500")}, {"id": 4, "invoice_id": 1, "item_kurs": D("15600")},
    ])
    assert invoices.invoice_rate(inv, lines).first().rate == D("15500.00")
    packed = spark.createDataFrame([(1, "1::A||||2"), (2, None)], "contract_id bigint, invoice_numbers string")
    rows = [tuple(r) for r in contracts.unpack_invoice_refs(packed).orderBy("position").collect()]
    assert rows == [(1, 1, 1, "A"), (1, 2, 2, None)]


def test_day_quote_change_and_paging(spark):
    quotes = make(spark, "rates", [
        {"id": 1, "sell_rate": D("15400"), "created_at": dt.datetime(2026, 8, 3, 9)},
        {"id": 2, "sell_rate": D("15500"), "created_at": dt.datetime(2026, 8, 5, 9)},
        {"id": 3, "sell_rate": D("15450"), "created_at": dt.datetime(2026, 8, 5, 15)},
    ])
    daily = {r.day: r.sell_rate for r in rates.daily_rates(quotes).collect()}
    assert daily[dt.date(2026, 8, 5)] == D("15450.00") and dt.date(2026, 8, 4) not in daily
    assert rates.latest_rate(quotes).first().change == D("-50.00")
    page = search.page(spark.range(1, 24), "id", 9, 10, descending=False).collect()
    assert [r.row_no for r in page] == [21, 22, 23] and page[0].page == 3


RESTARTED = """
import sys
from tenun.plans.streams import stream_daily_rates
from tenun.session import build_session, work_dir
spark = build_session("local[2]", extra={"spark.checkpoint.dir": sys.argv[1]})
print("RESULT", work_dir(spark), spark.conf.get("spark.sql.shuffle.partitions"), stream_daily_rates(spark, sys.argv[2]).count())
"""


def test_work_folder_is_the_same_after_a_restart(small_dir, tmp_path):
    results = []
    for _ in range(2):
        command = [sys.executable, "-c", RESTARTED, str(tmp_path / "shared"), small_dir]
        out = subprocess.run(command, capture_output=True, text=True, check=True, cwd=Path(__file__).parents[1])
        results.append(next(x for x in out.stdout.splitlines() if x.startswith("RESULT")))
    assert results[0] == results[1]
    assert len(list((tmp_path / "shared/tenun/streams/rates").iterdir())) == 1


def test_a_contract_of_501_lines_is_one_document(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    one = tables.contracts.limit(1)
    key = one.first().id
    line = tables.contract_lines.limit(1).drop("id", "contract_id")
    lines = line.crossJoin(spark.range(501)).withColumn("contract_id", F.lit(key)).select(*tables.contract_lines.columns)
    terms = document_plans.DEFAULT_TERMS
    found = document_ops.contract_documents(one, lines, tables.customers, tables.products, tables.rates, terms).collect()
    assert [(r.contract_id, len(r.lines)) for r in found] == [(key, 501)]


def test_empty_tables_pass_the_form_checks(spark, odd_dir, tmp_path):
    Tables(spark, odd_dir).customers.limit(0).write.parquet(str(tmp_path / "customers.parquet"))
    assert quality.validate_customers(spark, str(tmp_path)).count() == 0


def test_amount_just_below_half_a_cent_is_spelled(spark):
    rows = spark.sql("select 12.994999999999BD total, 'USD' currency")
    assert with_spelled_amount(rows, "total", "currency").first().words == "DUA BELAS DOLLAR SEMBILAN PULUH SEMBILAN SEN"


def test_sample_amounts_are_exact(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    found = sample_line_prices(tables.sample_lines, tables.sample_invoices, tables.rates)
    rows = found.join(tables.sample_lines.select("id", "qty"), "id").where("price is not null and qty is not null").collect()
    exact = Context(prec=60)
    assert all(r.stotal == exact.multiply(r.qty, r.price) for r in rows)

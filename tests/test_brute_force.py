"""Jobs without reference SQL, checked against plain-Python versions and against their parts."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenun.functions.formats import money_text
from tenun.functions.text import WHITESPACE
from tenun.functions.words import with_spelled_amount
from tenun.plans import contracts, dashboard, documents, invoices, production, quality, rates

UNITS = ["", "SATU", "DUA", "TIGA", "EMPAT", "LIMA", "ENAM", "TUJUH", "DELAPAN", "SEMBILAN"]


def spell(n: int) -> str:
    """Recursive Indonesian number words, written independently of the Spark expression."""
    if n < 10:
        return UNITS[n]
    if n == 10:
        return "SEPULUH"
    if n == 11:
        return "SEBELAS"
    if n < 20:
        return f"{UNITS[n - 10]} BELAS"
    if n < 100:
        return " ".join(w for w in [UNITS[n // 10], "PULUH", spell(n % 10)] if w)
    if n < 200:
        return " ".join(w for w in ["SERATUS", spell(n - 100)] if w)
    if n < 1000:
        return " ".join(w for w in [UNITS[n // 100], "RATUS", spell(n % 100)] if w)
    if n < 2000:
        return " ".join(w for w in ["SERIBU", spell(n - 1000)] if w)
    if n < 10**6:
        return " ".join(w for w in [spell(n // 1000), "RIBU", spell(n % 1000)] if w)
    if n < 10**9:
        return " ".join(w for w in [spell(n // 10**6), "JUTA", spell(n % 10**6)] if w)
    return " ".join(w for w in [spell(n // 10**9), "MILIAR", spell(n % 10**9)] if w)


def words_of(total: Decimal, currency: str | None) -> str | None:
    if total < 0:
        return None
    cents_total = total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    whole = int(cents_total)
    cents = int((cents_total - whole) * 100)
    unit = "DOLLAR" if (currency or "").strip(WHITESPACE).lower() == "usd" else "RUPIAH"
    parts = [spell(whole) if whole else "NOL", unit]
    if cents:
        parts += [spell(cents), "SEN"]
    return " ".join(parts)


@pytest.mark.parametrize("folder_name", ["odd_dir", "small_dir"])
def test_spelled_totals_match_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    currency = {r.id: r.currency for r in spark.read.parquet(f"{folder}/invoices.parquet").collect()}
    for row in invoices.spell_invoice_totals(spark, folder).collect():
        assert row.words == words_of(row.total, currency[row.invoice_id]), row


def money(x: Decimal | None, currency: str | None, style: str) -> str:
    x = Decimal(0) if x is None else x
    idr = (currency or "").strip(WHITESPACE).lower() == "idr"

    def grouped(value: Decimal, places: int) -> str:
        q = value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
        if q == 0:
            q = abs(q)  # a value rounded to zero carries no sign
        return f"{q:,.{places}f}"

    def trimmed4(value: Decimal) -> str:
        text = grouped(value, 4)
        for _ in range(2):
            if text.endswith("0"):
                text = text[:-1]
        return text

    def to_id(text: str) -> str:
        return text.translate(str.maketrans(",.", ".,"))

    if style == "list":
        return "Rp " + to_id(grouped(x, 0)) if idr else "$ " + trimmed4(x)
    return "IDR " + to_id(grouped(x, 2)) if idr else "USD " + trimmed4(x)


def test_money_text_matches_python(spark, odd_dir):
    stored = {r.id: (r.total, r.currency) for r in spark.read.parquet(f"{odd_dir}/invoices.parquet").collect()}
    for row in invoices.format_amounts(spark, odd_dir).collect():
        total, currency = stored[row.id]
        assert row.list_text == money(total, currency, "list"), row
        assert row.invoice_text == money(total, currency, "invoice"), row


def test_invoice_documents_agree_with_their_parts(spark, odd_dir):
    docs = {r.invoice_id: r for r in documents.invoice_documents(spark, odd_dir).collect()}
    totals = {r.invoice_id: r for r in invoices.invoice_totals(spark, odd_dir).collect()}
    refs = {r.invoice_id: r for r in invoices.invoice_references(spark, odd_dir).collect()}
    rate = {r.invoice_id: r.rate for r in invoices.invoice_rate(spark, odd_dir).collect()}
    comp = {r.invoice_id: r.compositions for r in invoices.invoice_compositions(spark, odd_dir).collect()}
    words = {r.invoice_id: r.words for r in invoices.spell_invoice_totals(spark, odd_dir).collect()}
    lines: dict[int, list] = {}
    for r in sorted(invoices.invoice_line_values(spark, odd_dir).collect(), key=lambda r: r.id):
        lines.setdefault(r.invoice_id, []).append(r)
    assert set(docs) == set(totals)
    for key, doc in docs.items():
        assert (doc.subtotal, doc.vat, doc.total) == (totals[key].subtotal, totals[key].vat, totals[key].total)
        assert (doc.contract_count, doc.contract_nos, doc.order_nos) == (
            refs[key].contract_count, refs[key].contract_nos, refs[key].order_nos)
        assert doc.rate == rate[key] and doc.compositions == comp[key] and doc.words == words[key]
        expected = [(i + 1, r.description, r.unit_label, r.qty, r.price, r.diskon, r.amount)
                    for i, r in enumerate(lines.get(key, []))]
        assert [tuple(x) for x in doc.lines] == expected


def test_contract_documents_hold_every_line_once(spark, odd_dir):
    pages = documents.contract_documents(spark, odd_dir).collect()
    values = {r.id: r for r in contracts.contract_line_values(spark, odd_dir).collect()}
    dual = {r.id: (r.other_unit, r.other_qty, r.other_price, r.other_amount)
            for r in contracts.dual_unit_prices(spark, odd_dir).collect()}
    seen = []
    by_contract: dict[int, list] = {}
    for page in pages:
        by_contract.setdefault(page.contract_id, []).append(page)
        seen += [(page.contract_id, line.line_no, line.qty, line.amount,
                  (line.other_unit, line.other_qty, line.other_price, line.other_amount))
                 for line in page.lines]
        assert [r.split(". ", 1)[0] for r in page.remarks] == [str(i + 1) for i in range(len(page.remarks))]
    ordered = sorted(values.values(), key=lambda r: (r.contract_id, r.id))
    expected, counter = [], {}
    for r in ordered:
        counter[r.contract_id] = counter.get(r.contract_id, 0) + 1
        expected.append((r.contract_id, counter[r.contract_id], r.qty, r.amount,
                         dual.get(r.id, (None, None, None, None))))
    known = {r.id for r in spark.read.parquet(f"{odd_dir}/contracts.parquet").select("id").collect()}
    expected = [e for e in expected if e[0] in known]
    assert sorted(seen, key=str) == sorted(expected, key=str)
    contracts_count = spark.read.parquet(f"{odd_dir}/contracts.parquet").count()
    assert len(by_contract) == contracts_count
    assert all(len(p) == 1 for p in by_contract.values())


def test_sample_documents_agree_with_register(spark, odd_dir):
    docs = {r.sample_id: r for r in documents.sample_documents(spark, odd_dir).collect()}
    register = {r.id: r for r in production.sample_register(spark, odd_dir).collect()}
    assert set(docs) == set(register)
    for key, doc in docs.items():
        assert (doc.item_count, doc.total) == (register[key].item_count, register[key].total)
        assert [line.line_no for line in doc.lines] == list(range(1, doc.item_count + 1))


def test_dashboard_panels_equal_their_own_queries(spark, small_dir):
    rows = dashboard.dashboard(spark, small_dir).collect()
    panels: dict[str, list] = {}
    for r in rows:
        panels.setdefault(r.panel, []).append(json.loads(r.row))
    singles = {
        "contract_month_kpi": dashboard.contract_month_kpi, "invoice_month_kpi": dashboard.invoice_month_kpi,
        "outstanding_kpi": dashboard.outstanding_kpi, "overview_counts": dashboard.overview_counts,
        "contract_trend": dashboard.contract_trend, "follow_up_counts": dashboard.follow_up_counts,
        "latest_rate": rates.latest_rate, "rate_trend": rates.rate_trend,
        "shipping_watchlist": contracts.shipping_watchlist, "recent_activity": dashboard.recent_activity,
    }
    assert set(panels) == set(singles)
    for name, job in singles.items():
        expected = [json.loads(r) for r in job(spark, small_dir).toJSON().collect()]
        got = sorted(json.dumps(d, sort_keys=True) for d in panels[name])
        want = sorted(json.dumps(d, sort_keys=True) for d in expected)
        assert got == want, name


def test_ingest_keeps_every_row(spark, odd_dir):
    report = {r.table_name: (r.rows_read, r.rows_written) for r in quality.ingest_exports(spark, odd_dir).collect()}
    assert len(report) == 12 and all(read == written for read, written in report.values())
    inspections = spark.read.parquet(f"{odd_dir}/inspections.parquet").count()
    assert report["inspections"][0] == inspections


@settings(max_examples=4, deadline=None)
@given(st.lists(
    st.tuples(
        st.decimals(min_value=Decimal("-1000"), max_value=Decimal("999999999999999999999"), places=4,
                    allow_nan=False, allow_infinity=False),
        st.sampled_from(["IDR", "USD", " usd", "Idr ", None, "EUR"]),
    ),
    min_size=1, max_size=60,
))
def test_generated_amounts_match_python(spark, rows):
    df = spark.createDataFrame(rows, "t decimal(38,12), c string")
    spelled = with_spelled_amount(df, "t", "c", "w").select(
        "t", "c", "w", money_text("t", "c", "list").alias("l"), money_text("t", "c", "invoice").alias("i")
    ).collect()
    for r in spelled:
        assert r.w == words_of(r.t, r.c), r
        assert r.l == money(r.t, r.c, "list") and r.i == money(r.t, r.c, "invoice"), r

"""Cases worked out by hand, including odd rows: nulls, blanks, stray case and white space."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D


from tables import make, write_tables
from tenun.functions.formats import date_text, money_text
from tenun.functions.words import with_spelled_amount
from tenun.operators import contracts, invoices, production, quality, rates, search
from tenun.plans import contracts as contract_jobs
from tenun.plans import dashboard as dashboard_jobs

AS_OF = dt.date(2026, 11, 20)


def test_progress_rounds_exactly(spark):
    # 57 of 200 is 28.5%, which rounds half up to 29 (binary floating point gives 28).
    c = make(spark, "contracts", [{"id": 1, "currency": "USD"}, {"id": 2, "currency": " idr"},
                                  {"id": 3}, {"id": 4}])
    lines = make(spark, "contract_lines", [
        {"id": 10, "contract_id": 1, "qty_meter": D("200.00")},
        {"id": 11, "contract_id": 2, "qty_meter": D("100.00")},
        {"id": 12, "contract_id": 3, "qty_meter": None},
    ])
    inv = make(spark, "invoices", [{"id": 7, "status": None, "created_at": dt.datetime(2026, 1, 1)},
                                   {"id": 8, "status": " Cancelled", "created_at": dt.datetime(2026, 1, 1)}])
    ilines = make(spark, "invoice_lines", [
        {"id": 1, "invoice_id": 7, "contract_id": 1, "qty_meter": D("57.00")},
        {"id": 2, "invoice_id": 8, "contract_id": 2, "qty_meter": D("100.00")},
        {"id": 3, "invoice_id": 7, "contract_id": 2, "qty_meter": D("99.50")},
        {"id": 4, "invoice_id": 99, "contract_id": 4, "qty_meter": D("5.00")},
    ])
    got = {r.id: (r.pct, r.progress) for r in contracts.invoice_progress(c, lines, ilines, inv).collect()}
    assert got == {1: (29, "partial"), 2: (100, "full"), 3: (0, "no_quantity"), 4: (0, "no_quantity")}


def test_watchlist_order_and_bands(spark):
    c = make(spark, "contracts", [
        {"id": 1, "status": "DONE ", "date_ship": dt.date(2026, 11, 1)},
        {"id": 2, "status": None, "date_ship": dt.date(2026, 11, 20)},
        {"id": 3, "status": "confirmed", "date_ship": dt.date(2026, 11, 22)},
        {"id": 4, "status": "draft", "date_ship": dt.date(2026, 12, 4)},
        {"id": 5, "status": "draft", "date_ship": dt.date(2026, 12, 5)},
        {"id": 6, "status": "draft", "date_ship": None},
        {"id": 7, "status": "draft", "date_ship": dt.date(2020, 1, 1)},
    ])
    empty_lines = make(spark, "contract_lines", [])
    progress = contracts.contract_progress(
        contracts.with_customer(c, make(spark, "customers", [])), empty_lines,
        make(spark, "invoice_lines", []), make(spark, "invoices", []),
    )
    rows = contracts.shipping_watchlist(progress, AS_OF).collect()
    assert [(r.rank, r.id, r.days_left, r.band) for r in rows] == [
        (1, 7, -2515, "overdue"), (2, 2, 0, "today"), (3, 3, 2, "urgent"), (4, 4, 14, "upcoming"),
    ]


def test_invoice_totals_example(spark):
    inv = make(spark, "invoices", [{"id": 1, "ppn_percent": None, "created_at": dt.datetime(2026, 1, 1)},
                                   {"id": 2, "ppn_percent": D("0"), "created_at": dt.datetime(2026, 1, 1)},
                                   {"id": 3, "ppn_percent": D("-1.5"), "created_at": dt.datetime(2026, 1, 1)}])
    lines = make(spark, "invoice_lines", [
        {"id": 1, "invoice_id": 1, "stotal_usd": D("1000"), "diskon": D("50")},
        {"id": 2, "invoice_id": 1, "stotal_usd": D("234.56")},
        {"id": 3, "invoice_id": 2, "stotal_usd": D("10")},
        {"id": 4, "invoice_id": 3, "stotal_usd": D("100")},
    ])
    got = {r.invoice_id: r.total for r in invoices.invoice_totals(inv, lines).collect()}
    assert got == {1: D("1370.3616"), 2: D("10"), 3: D("98.5")}


def test_compositions_first_seen_and_description(spark):
    inv = make(spark, "invoices", [{"id": 1, "created_at": dt.datetime(2026, 1, 1)},
                                   {"id": 2, "created_at": dt.datetime(2026, 1, 1)}])
    prods = make(spark, "products", [
        {"id": 1, "composition": " Rayon", "fabric_no": "FB-1", "fabric_name": "", "color": "Navy"},
        {"id": 2, "composition": None, "fabric_no": None, "fabric_name": None, "color": "Navy"},
        {"id": 3, "composition": "Cotton"},
        {"id": 4, "composition": ""},
    ])
    lines = make(spark, "invoice_lines", [
        {"id": 1, "invoice_id": 1, "product_id": 1}, {"id": 2, "invoice_id": 1, "product_id": 2},
        {"id": 3, "invoice_id": 1, "product_id": 3}, {"id": 4, "invoice_id": 1, "product_id": 1},
        {"id": 5, "invoice_id": 1, "product_id": 4}, {"id": 6, "invoice_id": 1, "product_id": 77},
    ])
    comp = {r.invoice_id: r.compositions for r in invoices.invoice_compositions(inv, lines, prods).collect()}
    assert comp == {1: "Rayon / Cotton", 2: ""}
    desc = {r.id: r.description for r in invoices.invoice_line_values(lines, prods).collect()}
    assert desc[1] == "FB-1 - Navy" and desc[2] == " - Navy" and desc[6] == ""


def test_amount_in_words_examples(spark):
    rows = [(D("101000"), "IDR"), (D("1001000"), "IDR"), (D("1000000000000"), "IDR"),
            (D("21.05"), "USD"), (D("0.999"), " usd"), (D("0"), None), (D("-1"), "IDR"),
            (D("1000000000000000000"), "IDR"), (D("11.11"), "USD"), (D("100"), "EUR")]
    df = spark.createDataFrame(rows, "t decimal(38,12), c string")
    got = [r.w for r in with_spelled_amount(df, "t", "c", "w").collect()]
    assert got == [
        "SERATUS SATU RIBU RUPIAH", "SATU JUTA SERIBU RUPIAH", "SERIBU MILIAR RUPIAH",
        "DUA PULUH SATU DOLLAR LIMA SEN", "SATU DOLLAR", "NOL RUPIAH", None,
        "SATU MILIAR MILIAR RUPIAH", "SEBELAS DOLLAR SEBELAS SEN", "SERATUS RUPIAH",
    ]


def test_money_and_date_text(spark):
    df = spark.createDataFrame(
        [(D("1234.5"), "IDR", dt.date(2026, 8, 5)), (D("1234.5"), "USD", None),
         (D("-0.125"), None, dt.date(2026, 1, 9)), (None, "IDR", None)],
        "x decimal(26,8), c string, d date",
    )
    rows = df.select(
        money_text("x", "c", "list").alias("l"), money_text("x", "c", "invoice").alias("i"),
        date_text("d", "short").alias("s"), date_text("d", "print").alias("p"),
        date_text("d", "english").alias("e"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Rp 1.235", "IDR 1.234,50", "05 Agt 2026", "5 Agustus 2026", "August 5, 2026"),
        ("$ 1,234.50", "USD 1,234.50", "-", "-", "-"),
        ("$ -0.125", "USD -0.125", "09 Jan 2026", "9 Januari 2026", "January 9, 2026"),
        ("Rp 0", "IDR 0,00", "-", "-", "-"),
    ]


def test_daily_rate_ties_and_gaps(spark):
    quotes = make(spark, "rates", [
        {"id": 1, "sell_rate": D("15000"), "created_at": dt.datetime(2026, 1, 5, 9)},
        {"id": 2, "sell_rate": D("15100"), "created_at": dt.datetime(2026, 1, 5, 9)},
        {"id": 3, "sell_rate": D("15200"), "created_at": dt.datetime(2026, 1, 5, 8)},
        {"id": 4, "sell_rate": D("15300"), "created_at": None},
    ])
    docs = spark.createDataFrame([(1, dt.datetime(2026, 1, 5, 23)), (2, dt.datetime(2026, 1, 6, 1))],
                                 "id bigint, created_at timestamp_ntz")
    pinned = {r.id: (r.rate_id, r.sell_rate) for r in rates.rate_on_date(docs, quotes).collect()}
    assert pinned == {1: (2, D("15100.00")), 2: (None, None)}
    latest = rates.latest_rate(quotes).collect()
    assert [(r.id, r.change, r.direction) for r in latest] == [(2, D("100.00"), "up")]
    trend = rates.rate_trend(quotes.filter("id = 1")).collect()
    assert [(r.position, r.scaled) for r in trend] == [(1, 0.0)]


def test_batch_and_grades(spark):
    step = (1, "dye", None, None, dt.datetime(2026, 1, 1), None)
    done = (2, "cut", None, None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2))
    b = make(spark, "batches", [{"id": 1, "riwayat": None}, {"id": 2, "riwayat": []},
                                {"id": 3, "riwayat": [done]}, {"id": 4, "riwayat": [done, step]}])
    got = {r.batch_id: (r.steps, r.open_steps, r.status) for r in production.batch_status(b).collect()}
    assert got == {1: (0, 0, "not_started"), 2: (0, 0, "not_started"), 3: (1, 0, "done"),
                   4: (2, 1, "in_progress")}
    pieces = make(spark, "inspections", [
        {"id": 1, "grade": " b"}, {"id": 1, "grade": " b"}, {"id": 2, "grade": "BS"}, {"id": 3},
    ])
    grades = sorted((r.id, r.grade_class) for r in production.piece_grades(pieces).collect())
    assert grades == [(1, "B"), (2, "other"), (3, "other")]


def test_inspection_rollup_adds_up(spark):
    pieces = make(spark, "inspections", [
        {"id": 1, "contract_no": "sc-1 ", "no_lot": "L1", "panjang": D("10.5")},
        {"id": 1, "contract_no": "sc-1 ", "no_lot": "L1", "panjang": D("10.5")},
        {"id": 2, "contract_no": "SC-1", "no_lot": None, "panjang": None},
        {"id": 3, "contract_no": "SC-1", "no_lot": " L1", "panjang": D("2")},
        {"id": 4, "contract_no": None, "no_lot": "L9", "panjang": D("99")},
    ])
    rows = production.inspection_totals(pieces).collect()
    lots = sorted((r.no_lot or "", r.pieces, r.total_panjang) for r in rows if r.level == "lot")
    whole = [(r.contract_no, r.pieces, r.total_panjang) for r in rows if r.level == "contract"]
    assert lots == [("", 1, D("0.00")), ("L1", 2, D("12.50"))]
    assert whole == [("SC-1", 3, D("12.50"))]


def test_search_is_literal(spark):
    # Made-up customer names for the test.
    cust = make(spark, "customers", [
        {"id": 1, "name": "100% Kain", "address": None}, {"id": 2, "name": "Kain_Jaya", "address": "x"},
        {"id": 3, "name": None, "address": None}, {"id": 4, "name": "KAIN", "address": "ka"},
    ])
    assert sorted(r.id for r in search.search_customers(cust, "%").collect()) == [1]
    assert sorted(r.id for r in search.search_customers(cust, "_").collect()) == [2]
    assert sorted(r.id for r in search.search_customers(cust, "ka").collect()) == [1, 2, 4]
    assert sorted(r.id for r in search.search_customers(cust, "").collect()) == [1, 2, 3, 4]


def test_page_clamps_deep_pages(spark):
    df = spark.range(1, 26).withColumnRenamed("id", "id")
    last = search.page(df, "id", 10**9, 10).collect()
    assert [(r.row_no, r.id, r.pages, r.page) for r in last] == [
        (21, 5, 3, 3), (22, 4, 3, 3), (23, 3, 3, 3), (24, 2, 3, 3), (25, 1, 3, 3)
    ]
    assert search.page(df.limit(0), "id", 1).count() == 0


def test_validation_first_failure_and_split(spark):
    # Made-up lines; the first description is only white space (no-break space, byte-order mark).
    lines = make(spark, "sample_lines", [
        {"id": 1, "invoice_sample_id": 1, "description": " \u00a0 \ufeff", "qty": D("0"), "price_usd": None},
        {"id": 2, "invoice_sample_id": 1, "description": "Kain", "qty": D("0"), "price_usd": None},
        {"id": 3, "invoice_sample_id": 1, "description": "Kain", "qty": D("1"), "price_usd": D("0")},
        {"id": 4, "invoice_sample_id": 1, "description": "Kain", "qty": D("1"), "price_usd": D("2")},
    ])
    checked = quality.validate_sample_lines(lines)
    got = {r.id: r.error for r in checked.collect()}
    assert got == {1: "description_required", 2: "qty_invalid", 3: "price_invalid", 4: None}
    accepted, rejected = quality.split_checked(checked)
    assert accepted.count() + rejected.count() == lines.count()


def test_normalize_defaults_only_where_absent(spark):
    raw = make(spark, "contracts", [{"id": 1, "status": None, "currency": " \t", "note": " a  b "}])
    row = quality.normalize(raw, "contracts").first()
    assert (row.status, row.currency, row.note) == ("draft", None, "a  b")


def test_empty_tables_give_zero_rows(spark):
    folder = write_tables(spark, tempfile.mkdtemp(prefix="tenun-empty-"), {})
    assert dashboard_jobs.contract_month_kpi(spark, folder).collect()[0] == (0, D(0), D(0))
    assert dashboard_jobs.overview_counts(spark, folder).collect()[0] == (0, 0, 0)
    trend = dashboard_jobs.contract_trend(spark, folder).collect()
    assert [r.contracts for r in trend] == [0] * 6 and all(r.size == 6 for r in trend)
    assert contract_jobs.shipping_watchlist(spark, folder).count() == 0
    assert rates.latest_rate(make(spark, "rates", [])).count() == 0


def test_lookups_keep_rows_without_parent(spark):
    quotes = make(spark, "rates", [{"id": 5, "sell_rate": D("15000"), "buy_rate": D("14900")}])
    docs = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "id bigint, rate_id bigint")
    got = {r.id: r.sell_rate for r in rates.with_rate(docs, quotes).collect()}
    assert got == {1: D("15000.00"), 2: None, 3: None}
    prods = make(spark, "products", [{"id": 1, "fabric_no": "FB-1", "price_m": D("2.5")}])
    lines = make(spark, "invoice_lines", [{"id": 1, "invoice_id": 1, "product_id": 1},
                                          {"id": 2, "invoice_id": 1, "product_id": 9}])
    got = {r.id: (r.fabric_no, r.price_m) for r in invoices.with_product(lines, prods).collect()}
    assert got == {1: ("FB-1", D("2.5000")), 2: (None, None)}


def test_spare_group_names(spark):
    parts = make(spark, "spare_parts", [{"id": 1, "kode_grup": " brg"}, {"id": 2, "kode_grup": "XYZ"},
                                        {"id": 3, "kode_grup": None}])
    groups = spark.createDataFrame([("BRG", "Bearing")], "kode_grup string, grup string")
    got = {r.id: r.grup for r in search.with_spare_group(parts, groups).collect()}
    assert got == {1: "Bearing", 2: None, 3: None}


def test_month_figures_do_not_depend_on_the_session_zone(spark, small_dir):
    before = dashboard_jobs.invoice_month_kpi(spark, small_dir).collect()
    trend_before = dashboard_jobs.contract_trend(spark, small_dir).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        after = dashboard_jobs.invoice_month_kpi(spark, small_dir).collect()
        trend_after = dashboard_jobs.contract_trend(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after and trend_before == trend_after


def test_rate_price_quantity_and_weekday_text(spark):
    from tenun.functions.formats import quantity_text, rate_text, sample_price_text

    df = spark.createDataFrame(
        [(D("1234.5"), "IDR", dt.datetime(2026, 8, 5, 9, 7)), (None, "USD", None)],
        "x decimal(26,8), c string, t timestamp_ntz",
    )
    rows = df.select(
        money_text("x", "c", "contract"), rate_text("x"), rate_text("x", "printed_rate"),
        sample_price_text("x"), quantity_text("x"), quantity_text("x", "list"),
        date_text("t", "rate_list"), date_text("t", "rate_edit"), date_text("t", "print_short"),
    ).collect()
    assert tuple(rows[0]) == ("IDR 1.234,50", "Rp 1.234,5", "Rp 1.234,50", "$ 1,234.5000", "1.234,50",
                              "1.234,5", "Rabu , 5 Agt 2026 09:07", "Rabu, 5 Agustus 2026 09:07",
                              "5 Agt 2026")
    assert tuple(rows[1]) == ("$ 0.00", "-", "-", "$ 0.0000", "0,00", "-", "-", "-", "-")


def test_sample_line_unit_defaults_to_its_header(spark):
    heads = make(spark, "sample_invoices", [{"id": 1, "unit": " Yard"}, {"id": 2, "unit": None}])
    lines = make(spark, "sample_lines", [
        {"id": 1, "invoice_sample_id": 1, "unit": None}, {"id": 2, "invoice_sample_id": 2, "unit": None},
        {"id": 3, "invoice_sample_id": 1, "unit": " "}, {"id": 4, "invoice_sample_id": 9, "unit": "meter "},
    ])
    got = {r.id: r.unit for r in quality.normalize_sample_lines(lines, heads).collect()}
    assert got == {1: "Yard", 2: "Meter", 3: None, 4: "meter"}

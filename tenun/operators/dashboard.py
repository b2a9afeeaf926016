"""Dashboard panels: month KPIs, outstanding, overview, contract trend, follow-ups, activity.

Every figure is one aggregate over a filtered table (partial and final
aggregation, no sort). Dollar and rupiah sums are kept apart; a currency other
than IDR, null included, counts as dollars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.numbers import ratio_percent, wall_clock
from tenun.functions.text import is_idr, is_value
from tenun.operators.contracts import with_contract_totals, with_customer
from tenun.operators.invoices import outstanding_invoices

TOTAL = DecimalType(38, 8)


def month_bounds(as_of: dt.date, months_back: int = 0) -> tuple[dt.date, dt.date]:
    """First day of ``as_of``'s month shifted back by ``months_back``, and of the month after it."""
    y, m = as_of.year, as_of.month - months_back
    while m <= 0:
        m += 12
        y -= 1
    start = dt.date(y, m, 1)
    end = dt.date(y + (m == 12), m % 12 + 1, 1)
    return start, end


def _in_month(ts: str, as_of: dt.date):
    start, end = month_bounds(as_of)
    # A range test on the raw timestamp, so Parquet min/max statistics can skip row groups.
    return (F.col(ts) >= wall_clock(start)) & (F.col(ts) < wall_clock(end))


def currency_kpi(df: DataFrame, count_name: str, amount: str = "total") -> DataFrame:
    """One row: count, dollar sum and rupiah sum (0 on empty input)."""
    zero = F.lit(0)
    return df.agg(
        F.count(F.lit(1)).alias(count_name),
        F.coalesce(F.sum(F.when(~is_idr("currency"), F.col(amount))), zero).cast(TOTAL).alias("usd_total"),
        F.coalesce(F.sum(F.when(is_idr("currency"), F.col(amount))), zero).cast(TOTAL).alias("idr_total"),
    )


def contract_month_kpi(contracts: DataFrame, lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts created in ``as_of``'s month, every status counted, with totals per currency.

    The month's contracts are chosen first and only their lines are summed.
    """
    month = contracts.filter(_in_month("created_at", as_of)).select("id", "currency")
    ids = month.select(F.col("id").alias("_mid"))
    month_lines = lines.join(ids, lines["contract_id"] == ids["_mid"], "left_semi")
    return currency_kpi(with_contract_totals(month, month_lines), "contracts")


def invoice_month_kpi(invoices: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoices created (not dated) in ``as_of``'s month, with stored totals per currency."""
    return currency_kpi(invoices.filter(_in_month("created_at", as_of)), "invoices")


def outstanding_kpi(invoices: DataFrame) -> DataFrame:
    """Count and stored totals of invoices neither paid nor cancelled, over all time."""
    return currency_kpi(outstanding_invoices(invoices), "invoices")


def count_rows(parts: list[tuple[str, DataFrame, Column | None]]) -> DataFrame:
    """One row of counts, one column per ``(name, table, condition)``.

    The tables are unioned as narrow 0/1 columns and summed in a single
    aggregate, so the counts need no join between one-row results.
    """
    names = [name for name, _, _ in parts]
    unioned = None
    for name, df, condition in parts:
        flag = F.lit(1) if condition is None else F.when(condition, F.lit(1)).otherwise(F.lit(0))
        narrow = df.select(*[(flag if n == name else F.lit(0)).cast("long").alias(n) for n in names])
        unioned = narrow if unioned is None else unioned.unionByName(narrow)
    return unioned.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


def overview_counts(customers: DataFrame, products: DataFrame, under_invoiced: DataFrame) -> DataFrame:
    """One row: customers, products and under-invoiced contracts."""
    return count_rows([
        ("customers", customers, None),
        ("products", products, None),
        ("under_invoiced", under_invoiced, None),
    ])


def contract_trend(contracts: DataFrame, as_of: dt.date, months: int = 6) -> DataFrame:
    """Contracts per month for ``as_of``'s month and the ``months - 1`` before, zero-filled."""
    spark = contracts.sparkSession
    first, _ = month_bounds(as_of, months - 1)
    current, end = month_bounds(as_of)
    spine = spark.createDataFrame(
        [(month_bounds(as_of, k)[0],) for k in range(months - 1, -1, -1)], "month date"
    )
    counts = (
        contracts.filter(
            (F.col("created_at") >= wall_clock(first)) & (F.col("created_at") < wall_clock(end))
        )
        .groupBy(F.trunc("created_at", "month").alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    joined = spine.join(F.broadcast(counts), spine["month"] == counts["_m"], "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    peak = F.max(F.col("contracts")).over(Window.partitionBy(F.lit(1)))
    size = F.greatest(F.lit(6), ratio_percent(F.col("contracts"), F.greatest(F.lit(1), peak)))
    return (
        joined.select("month", n.alias("contracts"), (F.col("month") == F.lit(current)).alias("is_current"))
        .withColumn("size", size.cast("int"))
    )


def follow_up_counts(contracts: DataFrame, invoices: DataFrame, customers: DataFrame,
                     products: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """One row: draft contracts, draft invoices, new customers and updated products."""
    cutoff = as_of - dt.timedelta(days=days)
    since = wall_clock(cutoff)
    return count_rows([
        ("draft_contracts", contracts, is_value("status", "draft")),
        ("draft_invoices", invoices, is_value("status", "draft")),
        ("new_customers", customers, F.col("created_at") >= since),
        ("updated_products", products, F.col("updated_at") >= since),
    ])


def activity_feed(contracts_with_totals: DataFrame, invoices: DataFrame) -> DataFrame:
    """Contracts and invoices as one feed (both already carrying ``customer_name``)."""
    cols = ["type", "id", "date", "number", "customer_name", "total", "currency", "status"]
    c = contracts_with_totals.select(
        F.lit("contract").alias("type"), "id", F.col("created_at").alias("date"),
        F.col("contract_no").alias("number"), "customer_name",
        F.col("total").cast(TOTAL).alias("total"), "currency", "status",
    )
    i = invoices.select(
        F.lit("invoice").alias("type"), "id", F.col("created_at").alias("date"),
        F.col("invoice_no").alias("number"), "customer_name",
        F.col("total").cast(TOTAL).alias("total"), "currency", "status",
    )
    return c.select(*cols).unionByName(i.select(*cols))


def recent_activity(feed: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` newest dated feed rows; contracts before invoices on a tie, then by id."""
    order = [F.col("date").desc(), F.col("type").asc(), F.col("id").asc()]
    top = feed.filter(F.col("date").isNotNull()).orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *feed.columns)


def recent_activity_of(contracts: DataFrame, invoices: DataFrame, lines: DataFrame,
                       customers: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` newest contracts and invoices, with the feed's columns, computed late.

    The newest ``n`` are chosen from a narrow ``(type, id, date)`` feed first;
    contract totals and customer names are then computed for those rows alone
    (the lines are semi-joined to at most ``n`` contract ids, a set bounded by
    ``n`` and broadcast), instead of for every document.
    """
    order = [F.col("date").desc(), F.col("type").asc(), F.col("id").asc()]
    narrow = contracts.select(F.lit("contract").alias("type"), "id", F.col("created_at").alias("date")).unionByName(
        invoices.select(F.lit("invoice").alias("type"), "id", F.col("created_at").alias("date"))
    )
    top = narrow.filter(F.col("date").isNotNull()).orderBy(*order).limit(n)
    top_contracts = F.broadcast(top.filter(F.col("type") == "contract").select(F.col("id").alias("_tid")))
    top_invoices = F.broadcast(top.filter(F.col("type") == "invoice").select(F.col("id").alias("_tid")))
    chosen_contracts = contracts.join(top_contracts, contracts["id"] == top_contracts["_tid"], "left_semi")
    chosen_lines = lines.join(top_contracts, lines["contract_id"] == top_contracts["_tid"], "left_semi")
    chosen_invoices = invoices.join(top_invoices, invoices["id"] == top_invoices["_tid"], "left_semi")
    c = with_customer(with_contract_totals(
        chosen_contracts.select("id", "contract_no", "customer_id", "currency", "status", "created_at"),
        chosen_lines,
    ), customers)
    i = with_customer(
        chosen_invoices.select("id", "invoice_no", "customer_id", "total", "currency", "status", "created_at"),
        customers,
    )
    return recent_activity(activity_feed(c, i), n)


def side_by_side(parts: list[DataFrame]) -> DataFrame:
    """The columns of several one-row frames as one row, with a union and one aggregate (no join)."""
    fields = {}
    for part in parts:
        for f in part.schema.fields:
            fields[f.name] = f.dataType
    unioned = None
    for part in parts:
        padded = part.select(*[
            F.col(n) if n in part.columns else F.lit(None).cast(t).alias(n) for n, t in fields.items()
        ])
        unioned = padded if unioned is None else unioned.unionByName(padded)
    return unioned.agg(*[F.max(n).alias(n) for n in fields])


# Panels read from the one-row figures table: panel -> (output column, figure column).
FIGURE_PANELS = {
    "invoice_month_kpi": [("invoices", "month_invoices"), ("usd_total", "month_usd"), ("idr_total", "month_idr")],
    "outstanding_kpi": [("invoices", "open_invoices"), ("usd_total", "open_usd"), ("idr_total", "open_idr")],
    "overview_counts": [("customers", "customers"), ("products", "products"), ("under_invoiced", "under_invoiced")],
    "follow_up_counts": [("draft_contracts", "draft_contracts"), ("draft_invoices", "draft_invoices"),
                         ("new_customers", "new_customers"), ("updated_products", "updated_products")],
}


def dashboard_figures(contracts: DataFrame, invoices: DataFrame, customers: DataFrame,
                      products: DataFrame, under: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """One row holding every count and sum the dashboard's figure panels show.

    Each table is read by a single aggregate (the invoice month KPI, the
    outstanding KPI and the draft count come from one pass over the invoices);
    the one-row results are put side by side without a join.
    """
    zero = F.lit(0)
    month = _in_month("created_at", as_of)
    settled = is_value("status", "paid") | is_value("status", "cancelled")
    idr = is_idr("currency")
    since = wall_clock(as_of - dt.timedelta(days=days))

    def money(test):
        return F.coalesce(F.sum(F.when(test, F.col("total"))), zero).cast(TOTAL)

    inv = invoices.agg(
        F.count_if(month).alias("month_invoices"),
        money(month & ~idr).alias("month_usd"), money(month & idr).alias("month_idr"),
        F.count_if(~settled).alias("open_invoices"),
        money(~settled & ~idr).alias("open_usd"), money(~settled & idr).alias("open_idr"),
        F.count_if(is_value("status", "draft")).alias("draft_invoices"),
    )
    trend_counts = []
    for k, (start, end) in enumerate(trend_months(as_of)):
        created = (F.col("created_at") >= wall_clock(start)) & (F.col("created_at") < wall_clock(end))
        trend_counts.append(F.count_if(created).alias(f"trend_{k}"))
    con = contracts.agg(F.count_if(is_value("status", "draft")).alias("draft_contracts"), *trend_counts)
    cus = customers.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("created_at") >= since).alias("new_customers")
    )
    prd = products.agg(
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("updated_at") >= since).alias("updated_products")
    )
    und = under.agg(F.count(F.lit(1)).alias("under_invoiced"))
    return side_by_side([inv, con, cus, prd, und])


TREND_MONTHS = 6


def trend_months(as_of: dt.date, months: int = TREND_MONTHS) -> list[tuple[dt.date, dt.date]]:
    """``(first day, first day of the next month)`` of the trend's months, oldest first."""
    return [month_bounds(as_of, back) for back in range(months - 1, -1, -1)]


def trend_rows(figures: DataFrame, as_of: dt.date) -> list:
    """The trend's six ``(month, contracts, is_current, size)`` structs from the figures row."""
    counts = [F.col(f"trend_{k}") for k in range(TREND_MONTHS)]
    peak = F.greatest(F.lit(1), *counts)
    current = month_bounds(as_of)[0]
    return [
        F.struct(
            F.lit(start).alias("month"), counts[k].cast("long").alias("contracts"),
            F.lit(start == current).alias("is_current"),
            F.greatest(F.lit(6), ratio_percent(counts[k], peak)).cast("int").alias("size"),
        )
        for k, (start, _) in enumerate(trend_months(as_of))
    ]


def trend_panel(figures: DataFrame, as_of: dt.date) -> DataFrame:
    """The contract trend panel (six rows) from the figures row."""
    return figures.select(F.explode(F.array(*trend_rows(figures, as_of))).alias("_t")).select("_t.*")


def figure_panel(figures: DataFrame, panel: str) -> DataFrame:
    """One figure panel as its own one-row frame."""
    return figures.select(*[F.col(src).alias(out) for out, src in FIGURE_PANELS[panel]])


def figure_panel_rows(figures: DataFrame, as_of: dt.date) -> DataFrame:
    """``(panel, row)`` JSON rows of every figure panel and the trend, from a single read of the figures."""
    rows = [
        F.struct(
            F.lit(panel).alias("panel"),
            F.to_json(F.struct(*[F.col(src).alias(out) for out, src in columns])).alias("row"),
        )
        for panel, columns in FIGURE_PANELS.items()
    ]
    rows += [
        F.struct(F.lit("contract_trend").alias("panel"), F.to_json(month).alias("row"))
        for month in trend_rows(figures, as_of)
    ]
    return figures.select(F.explode(F.array(*rows)).alias("_p")).select("_p.panel", "_p.row")

"""Contract-grain operators: totals, invoiced metres, progress, register and watchlist.

A contract has lines, invoice lines and invoices linked to it. Every child is
aggregated to contract grain *before* it is joined, so no join multiplies a
sum, and a hot contract is reduced by the partial (map-side) aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.numbers import dec, ratio_percent, round_half_up
from tenun.functions.text import clean, is_idr, is_value, trimmed

METRES = DecimalType(22, 2)
TOTAL = DecimalType(38, 8)
YARD_IN_METRES = "0.9144"


def with_customer(df: DataFrame, customers: DataFrame, key: str = "customer_id",
                  address: bool = False) -> DataFrame:
    """Left-join the trimmed customer name (and address) onto ``df`` by ``key``."""
    cols = [F.col("id").alias("_customer_key"), trimmed("name").alias("customer_name")]
    if address:
        cols.append(trimmed("address").alias("customer_address"))
    names = customers.select(*cols)
    joined = df.join(names, df[key] == names["_customer_key"], "left")
    return joined.drop("_customer_key")


def line_totals(lines: DataFrame) -> DataFrame:
    """Per contract id: line count, metres, and the sums of both currencies' amounts."""
    return lines.groupBy("contract_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("qty_meter").alias("_qty"),
        F.sum("stotal_idr").alias("_idr"),
        F.sum("stotal_usd").alias("_usd"),
    )


def with_contract_totals(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``item_count``, ``total_qty_meter`` and ``total`` (in the contract's currency)."""
    per = line_totals(lines)
    joined = contracts.join(per, contracts["id"] == per["contract_id"], "left")
    total = F.when(is_idr(contracts["currency"]), F.coalesce(per["_idr"], F.lit(0))).otherwise(
        F.coalesce(per["_usd"], F.lit(0))
    )
    return joined.select(
        *[contracts[c] for c in contracts.columns],
        F.coalesce(per["item_count"], F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(per["_qty"], F.lit(0)).cast(METRES).alias("total_qty_meter"),
        total.cast(TOTAL).alias("total"),
    )


def contract_totals(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per contract: number of lines, ordered metres (yard lines too) and total before VAT."""
    return with_contract_totals(contracts.select("id", "currency"), lines).select(
        "id", "item_count", "total_qty_meter", "total"
    )


def live_invoice_ids(invoices: DataFrame, excluded: tuple[str, ...] = ("cancelled",)) -> DataFrame:
    """Ids of invoices whose status is not excluded; a null status counts as live."""
    dead = None
    for status in excluded:
        test = is_value("status", status)
        dead = test if dead is None else (dead | test)
    return invoices.filter(~dead).select(F.col("id").alias("_invoice_key"))


def invoiced_quantity(invoice_lines: DataFrame, invoices: DataFrame,
                      excluded: tuple[str, ...] = ("cancelled",)) -> DataFrame:
    """Metres invoiced per contract, from lines of existing, non-cancelled invoices."""
    live = live_invoice_ids(invoices, excluded)
    counted = invoice_lines.join(
        live, invoice_lines["invoice_id"] == live["_invoice_key"], "left_semi"
    ).filter(F.col("contract_id").isNotNull())
    return counted.groupBy("contract_id").agg(
        F.coalesce(F.sum("qty_meter"), F.lit(0)).cast(METRES).alias("total_qty_invoiced_meter")
    )


def invoice_pct(ordered, invoiced):
    """Whole percent invoiced: 0 without ordered metres, capped at 100, half up, exact."""
    return (
        F.when(ordered <= F.lit(0), F.lit(0))
        .when(invoiced >= ordered, F.lit(100))
        .otherwise(ratio_percent(invoiced, ordered))
        .cast("int")
    )


def progress_state(ordered, pct):
    return (
        F.when(ordered <= F.lit(0), F.lit("no_quantity"))
        .when(pct == F.lit(100), F.lit("full"))
        .when(pct > F.lit(0), F.lit("partial"))
        .otherwise(F.lit("none"))
    )


def with_invoice_progress(df: DataFrame, ordered: str = "total_qty_meter",
                          invoiced: str = "total_qty_invoiced_meter") -> DataFrame:
    """Add ``pct`` and ``progress`` from ordered and invoiced metres."""
    pct = invoice_pct(F.col(ordered), F.col(invoiced))
    return df.withColumn("pct", pct).withColumn("progress", progress_state(F.col(ordered), F.col("pct")))


def with_invoiced(contracts: DataFrame, invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``total_qty_invoiced_meter`` (0 when nothing is invoiced)."""
    inv = invoiced_quantity(invoice_lines, invoices)
    joined = contracts.join(inv, contracts["id"] == inv["contract_id"], "left")
    return joined.select(
        *[contracts[c] for c in contracts.columns],
        F.coalesce(inv["total_qty_invoiced_meter"], F.lit(0)).cast(METRES).alias(
            "total_qty_invoiced_meter"
        ),
    )


def contract_progress(contracts: DataFrame, lines: DataFrame, invoice_lines: DataFrame,
                      invoices: DataFrame) -> DataFrame:
    """Contracts with totals, invoiced metres, ``pct`` and ``progress``."""
    with_totals = with_contract_totals(contracts, lines)
    return with_invoice_progress(with_invoiced(with_totals, invoice_lines, invoices))


def invoice_progress(contracts: DataFrame, lines: DataFrame, invoice_lines: DataFrame,
                     invoices: DataFrame) -> DataFrame:
    """Per contract: ordered and invoiced metres, whole percent and progress state."""
    progress = contract_progress(contracts.select("id", "currency"), lines, invoice_lines, invoices)
    return progress.select(
        "id",
        F.col("total_qty_meter").alias("ordered"),
        F.col("total_qty_invoiced_meter").alias("invoiced"),
        "pct",
        "progress",
    )


def invoice_lists(invoices: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per contract id listed on an invoice: ascending invoice ids and packed ``id::no`` text.

    ``known`` (contract ids) drops ids of missing contracts; a caller that
    left-joins the result onto the contracts can leave it out.
    """
    pairs = invoices.select(
        F.col("id").alias("invoice_id"),
        F.coalesce(trimmed("invoice_no"), F.lit("")).alias("invoice_no"),
        F.explode(F.array_distinct("contracts")).alias("contract_id"),
    ).filter(F.col("contract_id").isNotNull())
    if known is not None:
        pairs = pairs.join(known.select(F.col("id").alias("contract_id")), "contract_id", "left_semi")
    grouped = pairs.groupBy("contract_id").agg(
        F.sort_array(F.collect_list(F.struct("invoice_id", "invoice_no"))).alias("_inv")
    )
    return grouped.select(
        "contract_id",
        F.transform("_inv", lambda x: x["invoice_id"]).alias("invoice_ids"),
        F.array_join(
            F.transform(
                "_inv",
                lambda x: F.concat(x["invoice_id"].cast("string"), F.lit("::"), x["invoice_no"]),
            ),
            "||",
        ).alias("invoice_numbers"),
    )


def contract_invoices(contracts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per existing contract listed on an invoice: ascending invoice ids and packed ``id::no`` text."""
    return invoice_lists(invoices, contracts)


def contract_summary(contracts: DataFrame, customers: DataFrame, lines: DataFrame,
                     invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """The contract register: header, customer, totals, invoiced metres, invoices, progress."""
    head = contracts.select(
        "id", "contract_no", "customer_id", "currency", "status", "created_at", "date_ship"
    )
    named = with_customer(head, customers)
    progress = contract_progress(named, lines, invoice_lines, invoices)
    refs = invoice_lists(invoices).select(F.col("contract_id").alias("_ref_id"), "invoice_numbers")
    joined = progress.join(refs, progress["id"] == refs["_ref_id"], "left")
    return joined.select(
        "id", "contract_no", "customer_id", "customer_name", "currency", "status",
        "created_at", "date_ship", "item_count", "total_qty_meter", "total",
        "total_qty_invoiced_meter", "invoice_numbers", "pct", "progress",
    )


def under_invoiced(summary: DataFrame) -> DataFrame:
    """Contracts with ordered metres not yet fully invoiced; cancelled ones excluded."""
    return summary.filter(
        (F.col("total_qty_meter") > F.lit(0))
        & (F.col("total_qty_invoiced_meter") < F.col("total_qty_meter"))
        & ~is_value("status", "cancelled")
    )


def ship_urgency(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``days_left`` (ship date minus ``as_of``) and its urgency ``band``."""
    days = F.datediff(F.col("date_ship"), F.lit(as_of))
    band = (
        F.when(F.col("days_left") < 0, F.lit("overdue"))
        .when(F.col("days_left") == 0, F.lit("today"))
        .when(F.col("days_left") <= 3, F.lit("urgent"))
        .when(F.col("days_left") > 3, F.lit("upcoming"))
    )
    return df.withColumn("days_left", days.cast("int")).withColumn("band", band)


def shipping_watchlist(summary: DataFrame, as_of: dt.date, horizon: int = 14, n: int = 8,
                       customers: DataFrame | None = None) -> DataFrame:
    """The ``n`` open, not fully invoiced contracts shipping soonest (overdue included).

    With ``customers``, names are joined onto the ``n`` chosen rows only;
    otherwise ``summary`` must carry ``customer_name``.
    """
    open_ = ~(is_value("status", "done") | is_value("status", "cancelled"))
    candidates = ship_urgency(
        summary.filter(F.col("date_ship").isNotNull() & open_ & (F.col("pct") < 100)), as_of
    ).filter(F.col("days_left") <= horizon)
    top = candidates.orderBy("days_left", "id").limit(n)
    if customers is not None:
        top = with_customer(top, customers)
    rank = F.row_number().over(Window.orderBy("days_left", "id"))
    return top.select(
        rank.cast("int").alias("rank"), "id", "contract_no", "customer_name", "date_ship",
        "days_left", "band", "pct",
    )


def line_value_columns(unit, qty_meter, qty_yard, price_usd, price_idr, stotal_usd, stotal_idr, currency):
    """``(qty, price, amount)`` of a line in its unit and its contract's currency, to cents."""
    idr = is_idr(currency)
    qty = F.when(is_value(unit, "yard"), qty_yard).otherwise(qty_meter)
    price = F.when(idr, price_idr).otherwise(price_usd)
    amount = F.when(idr, stotal_idr).otherwise(stotal_usd)
    return (
        round_half_up(F.coalesce(qty, F.lit(0)), 2, DecimalType(12, 2)),
        round_half_up(F.coalesce(price, F.lit(0)), 2, DecimalType(14, 2)),
        round_half_up(F.coalesce(amount, F.lit(0)), 2, DecimalType(26, 2)),
    )


def dual_unit_columns(unit, qty_meter, qty_yard, price_idr, sell_rate, price_m, price_y):
    """``(other_unit, other_qty, other_price, other_amount)`` of a rupiah line in the other unit.

    The rate is the contract's sell rate (0 when missing); list prices come from
    the product; nulls count as 0.
    """
    zero = F.lit(0)
    rate = F.coalesce(sell_rate, zero)
    price = F.coalesce(price_idr, zero)
    pm = F.coalesce(price_m, zero)
    py = F.coalesce(price_y, zero)
    qy = F.coalesce(qty_yard, zero)
    qm = F.coalesce(qty_meter, zero)
    yard = dec(YARD_IN_METRES, 5, 4)
    meter_line = is_value(unit, "meter")
    q = F.when(is_value(unit, "yard"), qy).otherwise(qm)
    yard_price = F.when(py > zero, round_half_up(py * rate, 2)).otherwise(round_half_up(price * yard, 2))
    meter_price = F.when(pm > zero, round_half_up(pm * rate, 2)).otherwise(round_half_up(price / yard, 2))
    other_price = F.when(meter_line, yard_price).otherwise(meter_price).cast(DecimalType(24, 2))
    return (
        F.when(meter_line, F.lit("Yard")).otherwise(F.lit("Meter")),
        F.when(meter_line, round_half_up(qy, 2)).otherwise(round_half_up(q * yard, 2)).cast(DecimalType(14, 2)),
        other_price,
        F.when(meter_line, round_half_up(other_price * qy, 2)).cast(DecimalType(34, 2)),
    )


def contract_line_values(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per line: quantity in its unit, price and amount in the contract's currency, to cents."""
    heads = contracts.select(F.col("id").alias("_cid"), "currency")
    joined = lines.join(heads, lines["contract_id"] == heads["_cid"], "left")
    qty, price, amount = line_value_columns(
        lines["unit"], lines["qty_meter"], lines["qty_yard"], lines["price_usd"], lines["price_idr"],
        lines["stotal_usd"], lines["stotal_idr"], heads["currency"],
    )
    return joined.select(
        lines["id"], lines["contract_id"], qty.alias("qty"), price.alias("price"), amount.alias("amount")
    )


def dual_unit_prices(lines: DataFrame, contracts: DataFrame, products: DataFrame,
                     rates: DataFrame) -> DataFrame:
    """Lines of rupiah contracts restated in the other unit from list prices and the sell rate."""
    heads = contracts.filter(is_idr("currency")).select(F.col("id").alias("_cid"), "rate_id")
    quotes = rates.select(F.col("id").alias("_rid"), "sell_rate")
    prices = products.select(F.col("id").alias("_pid"), "price_m", "price_y")
    joined = (
        lines.join(heads, lines["contract_id"] == heads["_cid"], "inner")
        .join(quotes, F.col("rate_id") == quotes["_rid"], "left")
        .join(prices, lines["product_id"] == prices["_pid"], "left")
    )
    other_unit, other_qty, other_price, other_amount = dual_unit_columns(
        lines["unit"], lines["qty_meter"], lines["qty_yard"], lines["price_idr"], F.col("sell_rate"),
        F.col("price_m"), F.col("price_y"),
    )
    return joined.select(
        lines["id"], lines["contract_id"], other_unit.alias("other_unit"), other_qty.alias("other_qty"),
        other_price.alias("other_price"), other_amount.alias("other_amount"),
    )


def contract_line_details(lines: DataFrame, contracts: DataFrame, products: DataFrame,
                          rates: DataFrame) -> DataFrame:
    """Every line with its product, its values in the contract's currency and, on rupiah
    contracts, its restatement in the other unit: one join chain, no self-joins."""
    heads = contracts.select(F.col("id").alias("_cid"), F.col("currency").alias("_currency"), "rate_id")
    quotes = rates.select(F.col("id").alias("_rid"), "sell_rate")
    prods = products.select(
        F.col("id").alias("_pid"), "fabric_no", "fabric_name", "color", "price_m", "price_y"
    )
    joined = (
        lines.join(heads, lines["contract_id"] == heads["_cid"], "left")
        .join(quotes, F.col("rate_id") == quotes["_rid"], "left")
        .join(prods, lines["product_id"] == prods["_pid"], "left")
    )
    qty, price, amount = line_value_columns(
        lines["unit"], lines["qty_meter"], lines["qty_yard"], lines["price_usd"], lines["price_idr"],
        lines["stotal_usd"], lines["stotal_idr"], F.col("_currency"),
    )
    dual = dual_unit_columns(
        lines["unit"], lines["qty_meter"], lines["qty_yard"], lines["price_idr"], F.col("sell_rate"),
        F.col("price_m"), F.col("price_y"),
    )
    rupiah = F.col("_cid").isNotNull() & is_idr(F.col("_currency"))
    names = ["other_unit", "other_qty", "other_price", "other_amount"]
    return joined.select(
        lines["id"], lines["contract_id"], trimmed("fabric_no").alias("fabric_no"),
        trimmed("fabric_name").alias("fabric_name"), trimmed("color").alias("color"),
        clean(lines["unit"]).alias("unit"), qty.alias("qty"), price.alias("price"), amount.alias("amount"),
        *[F.when(rupiah, c).alias(n) for c, n in zip(dual, names)],
    )


def quality_default_fill(contracts: DataFrame, defaults: DataFrame) -> DataFrame:
    """Fill a contract's blank quality text from its customer's default; stored text wins.

    ``defaults`` holds ``(customer_id, quality)``, one row per customer.
    """
    d = defaults.select(F.col("customer_id").alias("_dcust"), F.col("quality").alias("_dq"))
    joined = contracts.join(d, contracts["customer_id"] == d["_dcust"], "left")
    return joined.select(
        contracts["id"], contracts["customer_id"],
        F.coalesce(clean(contracts["quality"]), d["_dq"]).alias("quality"),
    )


def unpack_invoice_refs(packed: DataFrame, key: str = "contract_id",
                        column: str = "invoice_numbers") -> DataFrame:
    """Link rows rebuilt from packed ``id::number`` text joined by ``||``.

    Empty pieces are dropped and the rest numbered from 1; the id is the text
    before the first ``::`` and the number the text after it (null without one).
    """
    pieces = F.filter(F.split(F.col(column), r"\|\|"), lambda p: p != F.lit(""))
    exploded = packed.select(key, F.posexplode(pieces).alias("_pos", "_piece"))
    sep = F.instr(F.col("_piece"), "::")
    return exploded.select(
        key,
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.when(sep > 0, F.substring_index(F.col("_piece"), "::", 1)).otherwise(F.col("_piece"))
        .try_cast("long").alias("invoice_id"),
        F.when(sep > 0, F.expr("substr(_piece, instr(_piece, '::') + 2)")).alias("invoice_no"),
    )


# Known statuses of each document kind, as the lists label them.
CONTRACT_STATUSES = ["draft", "confirmed", "done", "cancelled"]
INVOICE_STATUSES = ["draft", "finalized", "paid", "cancelled"]


def status_label(status, known: list[str]):
    """Known status with an initial capital; blank or null as ``-``; others as stored."""
    n = F.lower(trimmed(status))
    return (
        F.when(F.coalesce(trimmed(status), F.lit("")) == "", F.lit("-"))
        .when(n.isin(known), F.initcap(n))
        .otherwise(status)
    )

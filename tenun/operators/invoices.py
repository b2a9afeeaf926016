"""Invoice operators: contract links, references, totals with VAT, compositions, rate, lines.

Invoice-line money is in the invoice's currency despite the ``_usd`` column
names, and ``stotal_usd`` is already net of the discount; neither is converted
or discounted again here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.numbers import dec
from tenun.functions.text import is_value, trimmed
from tenun.operators.contracts import with_customer

SUBTOTAL = DecimalType(38, 8)
VAT = DecimalType(38, 12)
DEFAULT_VAT_PERCENT = "11"


def link_invoice_contracts(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Ordered link rows from each invoice's picked list; repeats and unknown ids dropped.

    ``array_distinct`` keeps each id at its first pick; after unknown ids are
    dropped the survivors are renumbered 1, 2, ... within the invoice.
    """
    picked = invoices.select(
        F.col("id").alias("invoice_id"),
        F.posexplode(F.array_distinct("contracts")).alias("_pick", "contract_id"),
    )
    known = contracts.select(F.col("id").alias("contract_id"))
    kept = picked.join(known, "contract_id", "left_semi")
    position = F.row_number().over(Window.partitionBy("invoice_id").orderBy("_pick"))
    return kept.select("invoice_id", "contract_id", position.cast("int").alias("position"))


def reference_lists(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per invoice with at least one known contract: count, contract and order numbers.

    The picked ids are deduplicated in pick order and joined to the contracts
    once; the inner join drops unknown ids and the array keeps the pick order,
    so no renumbering window is needed.
    """
    picked = invoices.select(
        F.col("id").alias("invoice_id"),
        F.posexplode(F.array_distinct("contracts")).alias("_pick", "contract_id"),
    )
    heads = contracts.select(
        F.col("id").alias("_cid"), "contract_no", trimmed("order_no").alias("order_no")
    )
    detailed = picked.join(heads, picked["contract_id"] == heads["_cid"], "inner")
    grouped = detailed.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(F.struct("_pick", "contract_no", "order_no"))).alias("_refs")
    )
    refs = F.col("_refs")
    return grouped.select(
        "invoice_id",
        F.size(refs).cast("long").alias("contract_count"),
        F.array_join(F.transform(refs, lambda r: F.coalesce(r["contract_no"], F.lit(""))), ", ").alias(
            "contract_nos"
        ),
        F.array_join(
            F.filter(F.transform(refs, lambda r: r["order_no"]), lambda o: o != F.lit("")), ", "
        ).alias("order_nos"),
    )


def with_references(df: DataFrame, lists: DataFrame, key: str = "id") -> DataFrame:
    """Left-join reference lists onto invoices: 0 and empty text where there are none."""
    renamed = lists.withColumnRenamed("invoice_id", "_ref_invoice")
    joined = df.join(renamed, df[key] == renamed["_ref_invoice"], "left")
    return joined.select(
        *[df[c] for c in df.columns],
        F.coalesce(F.col("contract_count"), F.lit(0)).cast("long").alias("contract_count"),
        F.coalesce(F.col("contract_nos"), F.lit("")).alias("contract_nos"),
        F.coalesce(F.col("order_nos"), F.lit("")).alias("order_nos"),
    )


def invoice_references(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per invoice: linked contract count, contract numbers and non-blank order numbers."""
    ids = invoices.select(F.col("id").alias("invoice_id"))
    return with_references(ids, reference_lists(invoices, contracts), "invoice_id")


def vat_columns(subtotal, ppn_percent):
    """``(ppn, vat, total)`` exactly: VAT at the invoice's percent, 11 when missing.

    The subtotal is narrowed to 30 digits before the product so that Spark
    keeps all 12 decimal places instead of trimming scale at 38 digits.
    """
    ppn = F.coalesce(ppn_percent, dec(DEFAULT_VAT_PERCENT, 5, 2)).cast(DecimalType(5, 2))
    base = subtotal.cast(DecimalType(30, 8))
    vat = ((base * ppn).cast(DecimalType(36, 10)) / dec(100, 3, 0)).cast(DecimalType(35, 12))
    total = (base + vat).cast(VAT)
    return ppn, vat.cast(VAT), total


def line_subtotals(invoice_lines: DataFrame) -> DataFrame:
    return invoice_lines.groupBy("invoice_id").agg(F.sum("stotal_usd").alias("_subtotal"))


def invoice_totals(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per invoice: subtotal of line amounts, VAT and grand total, unrounded."""
    sums = line_subtotals(invoice_lines)
    heads = invoices.select("id", "ppn_percent")
    joined = heads.join(sums, heads["id"] == sums["invoice_id"], "left")
    subtotal = F.coalesce(F.col("_subtotal"), F.lit(0)).cast(SUBTOTAL)
    ppn, vat, total = vat_columns(subtotal, F.col("ppn_percent"))
    return joined.select(
        heads["id"].alias("invoice_id"), subtotal.alias("subtotal"), ppn.alias("ppn"),
        vat.alias("vat"), total.alias("total"),
    )


def composition_list(compositions):
    """Distinct non-blank compositions of position-sorted ``(id, composition)`` structs."""
    values = F.transform(compositions, lambda x: x["composition"])
    kept = F.filter(values, lambda v: v.isNotNull() & (v != F.lit("")))
    return F.array_join(F.array_distinct(kept), " / ")


def invoice_compositions(invoices: DataFrame, invoice_lines: DataFrame,
                         products: DataFrame) -> DataFrame:
    """Per invoice: distinct fabric compositions of its lines in first-seen order."""
    comp = products.select(F.col("id").alias("_pid"), trimmed("composition").alias("composition"))
    lines = invoice_lines.select("id", "invoice_id", "product_id")
    joined = lines.join(comp, lines["product_id"] == comp["_pid"], "left")
    grouped = joined.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "composition"))).alias("_c")
    )
    ids = invoices.select(F.col("id").alias("_iid"))
    out = ids.join(grouped, ids["_iid"] == grouped["invoice_id"], "left")
    return out.select(
        F.col("_iid").alias("invoice_id"),
        F.coalesce(composition_list(F.col("_c")), F.lit("")).alias("compositions"),
    )


def invoice_rate(invoices: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Per invoice: ``item_kurs`` of its lowest-id line whose rate is above zero."""
    rated = (
        invoice_lines.filter(F.col("item_kurs") > 0)
        .groupBy("invoice_id")
        .agg(F.min_by("item_kurs", "id").alias("rate"))
    )
    ids = invoices.select(F.col("id").alias("_iid"))
    out = ids.join(rated, ids["_iid"] == rated["invoice_id"], "left")
    return out.select(F.col("_iid").alias("invoice_id"), F.col("rate"))


def unit_label(unit) -> F.Column:
    return F.when(is_value(unit, "yard"), F.lit("YDS")).otherwise(F.lit("MTRS"))


def product_description(fabric_no, fabric_name, color):
    """Non-blank fabric number and name joined by a space, then `` - colour`` when set."""
    no = trimmed(fabric_no)
    name = trimmed(fabric_name)
    col = trimmed(color)
    head = F.concat_ws(" ", F.when(no != "", no), F.when(name != "", name))
    return F.when(F.coalesce(col, F.lit("")) != "", F.concat(head, F.lit(" - "), col)).otherwise(head)


def invoice_line_values(invoice_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per invoice line: printed quantity and unit, description, price, discount and amount."""
    prods = products.select(
        F.col("id").alias("_pid"), "fabric_no", "fabric_name", "color", "composition"
    )
    joined = invoice_lines.join(prods, invoice_lines["product_id"] == prods["_pid"], "left")
    yard = is_value(invoice_lines["unit"], "yard")
    qty = F.coalesce(F.when(yard, invoice_lines["qty_yard"]).otherwise(invoice_lines["qty_meter"]), F.lit(0))
    description = F.when(
        prods["_pid"].isNull(), F.lit("")
    ).otherwise(product_description(prods["fabric_no"], prods["fabric_name"], prods["color"]))
    return joined.select(
        invoice_lines["id"], invoice_lines["invoice_id"],
        unit_label(invoice_lines["unit"]).alias("unit_label"),
        qty.cast(DecimalType(12, 2)).alias("qty"),
        description.alias("description"),
        invoice_lines["price_usd"].alias("price"),
        invoice_lines["diskon"].alias("diskon"),
        invoice_lines["stotal_usd"].alias("amount"),
        invoice_lines["item_kurs"],
        trimmed(prods["composition"]).alias("composition"),
    )


def contract_count(invoices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per invoice id: distinct known contract ids in its list (0 when none)."""
    picked = invoices.select(
        F.col("id").alias("invoice_id"), F.explode(F.array_distinct("contracts")).alias("contract_id")
    )
    known = contracts.select(F.col("id").alias("contract_id"))
    counted = picked.join(known, "contract_id", "left_semi").groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("contract_count")
    )
    return counted


def invoice_register(invoices: DataFrame, customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """The invoice list: header, customer name, stored total and linked contract count."""
    head = invoices.select(
        "id", "invoice_no", "invoice_date", "customer_id", "currency", "status", "total"
    )
    named = with_customer(head, customers)
    counts = contract_count(invoices, contracts)
    joined = named.join(counts, named["id"] == counts["invoice_id"], "left")
    return joined.select(
        "id", "invoice_no", "invoice_date", "customer_id", "customer_name", "currency", "status",
        "total", F.coalesce(F.col("contract_count"), F.lit(0)).cast("long").alias("contract_count"),
    )


def outstanding_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices neither paid nor cancelled; draft and null status included."""
    settled = is_value("status", "paid") | is_value("status", "cancelled")
    return invoices.filter(~settled)


def with_product(lines: DataFrame, products: DataFrame,
                 columns: tuple[str, ...] = ("fabric_no", "fabric_name", "color", "composition",
                                             "price_m", "price_y")) -> DataFrame:
    """Add product fields (fabric number, name, colour, composition, list prices) to lines."""
    prods = products.select(F.col("id").alias("_product_key"), *columns)
    joined = lines.join(prods, lines["product_id"] == prods["_product_key"], "left")
    return joined.drop("_product_key")

"""Printable documents as nested rows: one row per invoice, contract or sample invoice.

Each kind aggregates its lines once (one shuffle on the document key) into a
sorted array of line structs together with every line-level figure the page
prints (subtotal, first positive rate, compositions), then joins that to the
header and its lookups. Headers without lines are kept with an empty array.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.formats import date_text, id_style, us_number
from tenun.functions.text import clean, is_idr, trimmed
from tenun.functions.words import with_spelled_amount
from tenun.operators import contracts as cops
from tenun.operators import invoices as iops
from tenun.operators import samples as sops


def _numbered(lines, make):
    """Sorted line structs renumbered from 1 with ``make(line, line_no)``."""
    return F.transform(lines, lambda x, i: make(x, (i + 1).cast("int")))


def invoice_documents(invoices: DataFrame, invoice_lines: DataFrame, customers: DataFrame,
                      products: DataFrame, contracts: DataFrame) -> DataFrame:
    """One nested document per invoice: header, customer, references, rate, lines, totals, words."""
    values = iops.invoice_line_values(invoice_lines, products)
    per = values.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "id", "description", "unit_label", "qty", "price", "diskon", "amount", "composition"
        ))).alias("_lines"),
        F.sum("amount").alias("_subtotal"),
        F.min(F.when(F.col("item_kurs") > 0, F.struct("id", "item_kurs"))).alias("_rate"),
    ).withColumnRenamed("invoice_id", "_lid")
    head = iops.with_references(
        cops.with_customer(invoices, customers, address=True), iops.reference_lists(invoices, contracts)
    )
    joined = head.join(per, head["id"] == per["_lid"], "left")
    subtotal = F.coalesce(F.col("_subtotal"), F.lit(0)).cast(iops.SUBTOTAL)
    _, vat, total = iops.vat_columns(subtotal, F.col("ppn_percent"))
    lines = F.coalesce(F.col("_lines"), F.array())
    joined = with_spelled_amount(joined.withColumn("_total", total), "_total", "currency", "words")
    return joined.select(
        F.col("id").alias("invoice_id"), "invoice_no",
        F.coalesce(F.col("invoice_date"), F.to_date("created_at")).alias("doc_date"),
        "currency", "status", "customer_name", "customer_address", "lc_no", "vessel", "case_mark",
        "delivery_note_no", "from_location", "to_location",
        "contract_count", "contract_nos", "order_nos",
        F.col("_rate.item_kurs").alias("rate"),
        F.coalesce(iops.composition_list(lines), F.lit("")).alias("compositions"),
        subtotal.alias("subtotal"), vat.alias("vat"), total.alias("total"),
        "words",
        _numbered(lines, lambda x, n: F.struct(
            n.alias("line_no"), x["description"].alias("description"),
            x["unit_label"].alias("unit_label"), x["qty"].alias("qty"), x["price"].alias("price"),
            x["diskon"].alias("diskon"), x["amount"].alias("amount"),
        )).alias("lines"),
    )


def sample_documents(samples: DataFrame, lines: DataFrame, customers: DataFrame,
                     rates: DataFrame) -> DataFrame:
    """One nested document per sample invoice: header, delivery, customer, rate, lines, total."""
    values = sops.sample_unit_prices(lines, samples)
    per = values.groupBy("invoice_sample_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "id", trimmed("description").alias("description"), "unit_label", "qty", "unit_price", "amount"
        ))).alias("_lines"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_total"),
    )
    quotes = rates.select(F.col("id").alias("_qid"), "sell_rate")
    head = cops.with_customer(samples, customers, address=True)
    joined = head.join(per, head["id"] == per["invoice_sample_id"], "left").join(
        quotes, head["rate_id"] == quotes["_qid"], "left"
    )
    lines_arr = F.coalesce(F.col("_lines"), F.array())
    return joined.select(
        F.col("id").alias("sample_id"), "invoice_sample_no", "reff_no", "attn", "invoice_date",
        "currency", "delivery_date", "courier", "receipt_number", "delivery_note_number",
        "customer_name", "customer_address", "sell_rate",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(F.col("_total"), F.lit(0)).cast(DecimalType(38, 8)).alias("total"),
        _numbered(lines_arr, lambda x, n: F.struct(
            n.alias("line_no"), x["description"].alias("description"),
            x["unit_label"].alias("unit_label"), x["qty"].alias("qty"),
            x["unit_price"].alias("unit_price"), x["amount"].alias("amount"),
        )).alias("lines"),
    )


@dataclass
class ContractTerms:
    """Wording of a contract's numbered remarks, supplied by the caller.

    ``rate`` may use ``{rate}`` and ``{date}`` (the contract date); ``currency``
    may use ``{currency}``. The contract's own ``note`` is added last when set.
    """

    opening: list[str] = field(default_factory=list)
    rate: str | None = None
    currency: str | None = None
    closing: list[str] = field(default_factory=list)


def _fill(template: str, **values) -> F.Column:
    """A template with ``{name}`` placeholders filled from columns."""
    parts: list[F.Column] = []
    rest = template
    while "{" in rest:
        before, _, after = rest.partition("{")
        name, _, rest = after.partition("}")
        parts += [F.lit(before), values[name]]
    parts.append(F.lit(rest))
    return F.concat(*parts)


def contract_documents(contracts: DataFrame, lines: DataFrame, customers: DataFrame,
                       products: DataFrame, rates: DataFrame, terms: ContractTerms) -> DataFrame:
    """Printed contracts: one row per contract with its lines in both units, and remarks.

    Lines are grouped once, in id order, before they meet their contract; a
    contract without lines has an empty list.
    """
    detailed = cops.contract_line_details(lines, contracts, products, rates)
    ordered = F.sort_array(F.collect_list(F.struct(
        "id", "fabric_no", "fabric_name", "color", "unit",
        "qty", "price", "amount", "other_unit", "other_qty", "other_price", "other_amount",
    )))
    per_contract = detailed.groupBy("contract_id").agg(
        F.transform(ordered, lambda x, i: F.struct(
            (i + 1).cast("int").alias("line_no"), x["fabric_no"], x["fabric_name"], x["color"], x["unit"],
            x["qty"], x["price"], x["amount"],
            x["other_unit"], x["other_qty"], x["other_price"], x["other_amount"],
        )).alias("_lines"),
        F.sum("amount").alias("_total"), F.count(F.lit(1)).alias("_n"),
    )
    quotes = rates.select(
        F.col("id").alias("_qid"), "sell_rate", F.to_date("created_at").alias("rate_date")
    )
    head = cops.with_customer(contracts, customers, address=True)
    joined = head.join(per_contract, head["id"] == per_contract["contract_id"], "left").join(
        quotes, head["rate_id"] == quotes["_qid"], "left"
    )
    contract_date = date_text(F.col("created_at"), "print")
    currency_name = F.when(is_idr(F.col("currency")), F.lit("IDR")).otherwise(F.lit("USD"))
    rate_text = id_style(us_number(F.col("sell_rate"), 2))
    remarks = [F.lit(x) for x in terms.opening]
    if terms.rate:
        remarks.append(F.when(F.col("sell_rate") > 0, _fill(terms.rate, rate=rate_text, date=contract_date)))
    if terms.currency:
        remarks.append(_fill(terms.currency, currency=currency_name))
    remarks += [F.lit(x) for x in terms.closing]
    remarks.append(clean("note"))
    kept = F.filter(F.array(*remarks), lambda r: r.isNotNull())
    notes = F.filter(
        F.array(clean("quality_note"), clean("note_ship")), lambda r: r.isNotNull()
    )
    n_lines = F.coalesce(F.col("_n"), F.lit(0))
    empty = F.array().cast(per_contract.schema["_lines"].dataType)
    return joined.select(
        F.col("id").alias("contract_id"), "contract_no", F.to_date("created_at").alias("doc_date"),
        "customer_name", "customer_address", "currency", "status", "jenis", "order_no", "date_ship",
        "sell_rate", "rate_date", clean("quality").alias("quality"),
        n_lines.cast("long").alias("line_count"),
        F.coalesce("_lines", empty).alias("lines"),
        F.coalesce(F.col("_total"), F.lit(0)).cast(DecimalType(38, 2)).alias("total"),
        notes.alias("notes"),
        F.transform(kept, lambda r, i: F.concat((i + 1).cast("string"), F.lit(". "), r)).alias("remarks"),
    )

"""Sample-invoice operators: repricing, printed unit prices and totals.

Sample lines are free text priced in USD. A rupiah sample converts at the
sell rate of its pinned quote, where a missing or zero rate counts as 1 (and
is flagged) rather than 0 as on contracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.numbers import dec, round_half_up
from tenun.functions.text import is_idr, is_value
from tenun.operators.contracts import with_customer
from tenun.operators.rates import with_rate


def sample_line_prices(lines: DataFrame, samples: DataFrame, rates: DataFrame) -> DataFrame:
    """Per sample line: price in the sample's currency, amount, and whether the rate was missing."""
    heads = with_rate(samples.select(F.col("id").alias("_sid"), "currency", "rate_id"), rates)
    joined = lines.join(heads, lines["invoice_sample_id"] == heads["_sid"], "left")
    idr = is_idr(F.col("currency")) & heads["_sid"].isNotNull()
    missing = F.col("sell_rate").isNull() | (F.col("sell_rate") == F.lit(0))
    rate = F.when(missing, dec(1, 10, 2)).otherwise(F.col("sell_rate"))
    price = F.when(idr, lines["price_usd"] * rate).otherwise(lines["price_usd"])
    return joined.select(
        lines["id"], lines["invoice_sample_id"], price.cast(DecimalType(26, 6)).alias("price"),
        (lines["qty"] * price).cast(DecimalType(38, 8)).alias("stotal"),
        (idr & missing).alias("rate_missing"),
    )


def sample_unit_prices(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample line: printed unit price from the stored amount, unit label, quantity, amount."""
    heads = samples.select(F.col("id").alias("_sid"), F.col("unit").alias("_head_unit"))
    joined = lines.join(heads, lines["invoice_sample_id"] == heads["_sid"], "left")
    qty = lines["qty"]
    unit = F.coalesce(lines["unit"], heads["_head_unit"])
    positive = F.coalesce(qty > F.lit(0), F.lit(False))
    unit_price = F.when(positive, round_half_up(lines["stotal"] / qty, 4)).otherwise(F.lit(0))
    return joined.select(
        lines["id"], lines["invoice_sample_id"],
        F.when(is_value(unit, "yard"), F.lit("YDS")).otherwise(F.lit("MTRS")).alias("unit_label"),
        qty.alias("qty"),
        unit_price.cast(DecimalType(26, 4)).alias("unit_price"),
        lines["stotal"].alias("amount"),
        lines["description"],
    )


def sample_totals(samples: DataFrame, lines: DataFrame) -> DataFrame:
    """Per sample invoice: line count and sum of stored amounts, without VAT."""
    per = lines.groupBy("invoice_sample_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stotal").alias("_total")
    )
    ids = samples.select(F.col("id").alias("sample_id"))
    joined = ids.join(per, ids["sample_id"] == per["invoice_sample_id"], "left")
    return joined.select(
        "sample_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("item_count"),
        F.coalesce(F.col("_total"), F.lit(0)).cast(DecimalType(38, 8)).alias("total"),
    )


def sample_register(samples: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """The sample-invoice list: header, customer name, line count and total."""
    head = samples.select(
        "id", "invoice_sample_no", "reff_no", "invoice_date", "customer_id", "currency"
    )
    named = with_customer(head, customers)
    totals = sample_totals(samples.select("id"), lines)
    joined = named.join(totals, named["id"] == totals["sample_id"], "left")
    return joined.select(
        "id", "invoice_sample_no", "reff_no", "invoice_date", "customer_id", "customer_name",
        "currency", "item_count", "total",
    )

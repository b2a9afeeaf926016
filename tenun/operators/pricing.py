"""Prices agreed with customers, list prices for fabrics without one, and rate adjustments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenun.functions.numbers import divided
from tenun.functions.text import is_idr, is_value
from tenun.operators.sales import document_currency, invoice_day

#: Columns that a fabric's price per metre is estimated from.
PRICE_HINTS = ("price_y", "sub_final", "after_risk", "price_greige", "dyeing_fee", "additional_fee")


def agreed_prices(contracts: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer, fabric, currency and unit: the price agreed last, and the one of the contract before.

    Lines of one contract are reduced to its last one first; of the contracts
    only the two newest are ordered.
    """
    heads = contracts.filter(~is_value("status", "cancelled") & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("id").alias("contract_id"), "customer_id", F.col("created_at").alias("agreed_at"), document_currency().alias("currency")
    )
    unit = F.when(is_value("unit", "yard"), "Yard").otherwise("Meter")
    priced = lines.filter("product_id IS NOT NULL").select("contract_id", "product_id", F.col("id").alias("_line"), unit.alias("unit"), "price_idr", "price_usd")
    price = F.when(F.col("currency") == "IDR", F.col("price_idr")).otherwise(F.col("price_usd"))
    key = ["customer_id", "product_id", "currency", "unit"]
    agreed = priced.join(heads, "contract_id").withColumn("price", price).filter("price > 0").groupBy(*key, "contract_id", "agreed_at").agg(
        F.max_by("price", "_line").alias("price")
    )
    newest = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("agreed_at"), F.desc("contract_id")))
    last = agreed.withColumn("_place", newest).filter("_place <= 2").groupBy(*key).agg(*[
        F.max(F.when(F.col("_place") == place, F.col(column))).alias(name)
        for place, column, name in [(1, "price", "price"), (1, "contract_id", "contract_id"), (1, "agreed_at", "agreed_at"), (2, "price", "previous_price")]
    ])
    counts = agreed.groupBy(*key).agg(F.count(F.lit(1)).alias("contracts"))
    change = (F.col("price") - F.col("previous_price")).cast("decimal(15,4)")
    return last.join(counts, key).select(*key, "price", "contract_id", "agreed_at", "previous_price", change.alias("change"), "contracts")


def suggest_prices(products: DataFrame, held_out: Column) -> DataFrame:
    """A list price per metre for every fabric that has none or is ``held_out``, learned from the others.

    Prices tend to be a fixed multiple of another price or cost of the fabric.
    The multiple is learned for each of ``PRICE_HINTS``, with how far it misses
    in the median; a fabric takes the one that misses least among those it has,
    or else the median price. Null if there is nothing to learn from.
    """
    price = F.col("price_m").cast("double")
    learned = products.filter((F.col("price_m") > 0) & ~held_out)
    ratios = {c: F.when(F.col(c) > 0, price / F.col(c)) for c in PRICE_HINTS}
    multiple = learned.agg(F.percentile(price, 0.5).alias("price"), *[F.percentile(r, 0.5).alias(c) for c, r in ratios.items()]).first()
    known = [c for c in PRICE_HINTS if multiple[c]]
    miss = learned.agg(F.count(F.lit(1)), *[F.percentile(F.abs(multiple[c] / ratios[c] - 1), 0.5).alias(c) for c in known]).first()
    best = sorted(known, key=lambda c: miss[c])
    guesses = [F.when(F.col(c) > 0, F.col(c).cast("double") * multiple[c]) for c in best]
    guess = F.coalesce(*guesses, F.lit(multiple["price"]).cast("double"))
    rounded = F.greatest(guess.cast("decimal(14,4)"), F.lit("0.0001").cast("decimal(14,4)"))
    wanted = held_out & (F.col("price_m") > 0)
    return products.withColumn("held_out", F.coalesce(wanted, F.lit(False))).filter("held_out OR NOT coalesce(price_m > 0, false)").select(
        "id", "held_out", F.when(guess.isNotNull(), rounded).alias("suggested_price")
    )


def rate_adjustment(invoices: DataFrame, invoice_lines: DataFrame, contracts: DataFrame, rates: DataFrame) -> DataFrame:
    """Per rupiah invoice line of a rupiah contract: what the exchange rate moved between contract and delivery.

    The delivery rate is that of the newest quote up to the delivery day. It is
    carried forward once for every day, a table of one row a day, not for every line.
    """
    quotes = rates.filter("sell_rate > 0")
    heads = invoices.filter(~is_value("status", "cancelled") & is_idr("currency")).select(F.col("id").alias("invoice_id"), invoice_day().alias("delivery_day"))
    pinned = contracts.filter(is_idr("currency")).select(F.col("id").alias("contract_id"), "rate_id")
    contract_rate = quotes.select(F.col("id").alias("rate_id"), F.col("sell_rate").alias("contract_rate"))
    pinned = pinned.join(contract_rate, "rate_id", "left").select("contract_id", "contract_rate")

    newest = quotes.filter("created_at IS NOT NULL").groupBy(F.to_date("created_at").alias("delivery_day")).agg(
        F.max_by("sell_rate", F.struct("created_at", "id")).alias("_rate")
    )
    days = heads.select("delivery_day", F.lit(None).cast("decimal(10,2)").alias("_rate")).distinct().unionByName(newest)
    days = days.groupBy("delivery_day").agg(F.max("_rate").alias("_rate"))
    so_far = Window.orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, 0)
    carried = days.select("delivery_day", F.last("_rate", ignorenulls=True).over(so_far).alias("delivery_rate"))

    rows = invoice_lines.select("id", "invoice_id", "contract_id", "stotal_usd").join(heads, "invoice_id").join(pinned, "contract_id")
    rows = rows.join(carried, "delivery_day", "left")
    # Whole numbers throughout, so that the amount is rounded once: half a cent goes away from zero.
    amount, moved = (F.col("stotal_usd") * 10**8).cast("decimal(26,0)"), ((F.col("delivery_rate") - F.col("contract_rate")) * 100).cast("decimal(10,0)")
    unit = (F.col("contract_rate") * 10**8).cast("decimal(18,0)")
    cents = divided(F.abs(amount * moved) * 2 + unit, unit * 2).cast("decimal(32,0)")
    signed = F.when((amount < 0) != (moved < 0), -cents).otherwise(cents)
    return rows.select(
        "id", "invoice_id", "contract_id", "delivery_day", "contract_rate", "delivery_rate", (signed / 100).cast("decimal(30,2)").alias("adjustment")
    )

"""Data quality: form rules as bulk checks, normalization and orphan references.

Each form stops at its first failed rule, so a check adds an ``error`` column
naming the first failure in rule order; null means accepted. Accepted and
rejected rows are split without dropping any: together they are the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tenun.functions.text import clean, is_blank, number_key


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure test is true, else null."""
    expr = None
    for name, failed in rules:
        test = F.coalesce(failed, F.lit(False))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def _rate_known(df: DataFrame, rates: DataFrame) -> DataFrame:
    ids = rates.select(F.col("id").alias("_rate_key")).distinct()
    joined = df.join(ids, df["rate_id"] == ids["_rate_key"], "left")
    return joined.withColumn("_rate_known", F.col("_rate_key").isNotNull()).drop("_rate_key")


def validate_customers(df: DataFrame) -> DataFrame:
    return df.withColumn("error", first_failure([("name_required", is_blank("name"))]))


def validate_products(df: DataFrame) -> DataFrame:
    return df.withColumn("error", first_failure([
        ("nama_required", is_blank("nama")),
        ("fabric_no_required", is_blank("fabric_no")),
    ]))


def validate_rates(df: DataFrame) -> DataFrame:
    return df.withColumn("error", first_failure([
        ("sell_rate_required", F.col("sell_rate").isNull()),
        ("buy_rate_required", F.col("buy_rate").isNull()),
    ]))


def validate_contracts(df: DataFrame, rates: DataFrame) -> DataFrame:
    checked = _rate_known(df, rates)
    return checked.withColumn("error", first_failure([
        ("contract_no_required", is_blank("contract_no")),
        ("customer_required", F.col("customer_id").isNull()),
        ("jenis_required", is_blank("jenis")),
        ("date_required", F.col("created_at").isNull()),
        ("rate_required", ~F.col("_rate_known")),
        ("customer_invalid", F.col("customer_id") <= 0),
    ])).drop("_rate_known")


def validate_invoices(df: DataFrame, rates: DataFrame) -> DataFrame:
    checked = _rate_known(df, rates)
    return checked.withColumn("error", first_failure([
        ("invoice_no_required", is_blank("invoice_no")),
        ("customer_required", F.col("customer_id").isNull()),
        ("currency_required", is_blank("currency")),
        ("date_required", F.col("invoice_date").isNull()),
        ("contracts_required", F.coalesce(F.size("contracts"), F.lit(0)) <= 0),
        ("rate_required", ~F.col("_rate_known")),
    ])).drop("_rate_known")


def validate_samples(df: DataFrame) -> DataFrame:
    return df.withColumn("error", first_failure([
        ("number_required", is_blank("invoice_sample_no")),
        ("customer_required", F.col("customer_id").isNull()),
        ("date_required", F.col("invoice_date").isNull()),
        ("rate_required", F.col("rate_id").isNull()),
    ]))


def validate_sample_lines(df: DataFrame) -> DataFrame:
    return df.withColumn("error", first_failure([
        ("description_required", is_blank("description")),
        ("qty_invalid", F.col("qty").isNull() | (F.col("qty") <= 0)),
        ("price_invalid", F.col("price_usd").isNull() | (F.col("price_usd") <= 0)),
    ]))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``error``, rejected rows with it)."""
    accepted = checked.filter(F.col("error").isNull()).drop("error")
    rejected = checked.filter(F.col("error").isNotNull())
    return accepted, rejected


# Form pre-fills: applied only where a value is absent (null), never to a
# supplied value that cleaning turned blank.
FORM_DEFAULTS = {
    "contracts": {"status": "draft", "currency": "USD"},
    "invoices": {"status": "draft", "currency": "USD", "total": 0, "ppn_percent": 11},
    "sample_invoices": {"currency": "USD", "unit": "Meter"},
    "sample_lines": {"unit": "Meter"},
}


def clean_value(c: Column, dtype) -> Column:
    """Trim and blank-to-null every text field of a value, nested ones included."""
    if isinstance(dtype, StringType):
        return clean(c)
    if isinstance(dtype, StructType):
        return F.when(c.isNull(), F.lit(None)).otherwise(
            F.struct(*[clean_value(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        )
    if isinstance(dtype, ArrayType) and _has_text(dtype.elementType):
        return F.transform(c, lambda e: clean_value(e, dtype.elementType))
    return c


def _has_text(dtype) -> bool:
    if isinstance(dtype, StringType):
        return True
    if isinstance(dtype, StructType):
        return any(_has_text(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_text(dtype.elementType)
    return False


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Every text column (and nested text field) trimmed, with blank text turned into null."""
    return df.select(*[
        clean_value(F.col(f.name), f.dataType).alias(f.name) if _has_text(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ])


def normalize(raw: DataFrame, entity: str, defaults: dict | None = None) -> DataFrame:
    """Clean text and fill form defaults where a value is absent.

    ``defaults`` adds to or overrides the entity's form pre-fills (for example
    a document date or a quality note supplied by the caller).
    """
    fills = dict(FORM_DEFAULTS.get(entity, {}))
    fills.update(defaults or {})
    fills = {k: v for k, v in fills.items() if v is not None}
    cols = []
    for f in raw.schema.fields:
        c = F.col(f.name)
        value = clean_value(c, f.dataType) if _has_text(f.dataType) else c
        if f.name in fills:
            value = F.when(c.isNull(), F.lit(fills[f.name]).cast(f.dataType)).otherwise(value)
        cols.append(value.alias(f.name))
    return raw.select(*cols)


def orphan_counts(checks: Sequence[tuple]) -> DataFrame:
    """``(check, orphans)`` for every reference with at least one orphan.

    Each check is ``(name, child, child_key, parent_name, parent, parent_key,
    distinct_on)``: a child row is an orphan when its key is not null and no
    parent has it. Checks against the same parent are unioned and answered by
    one left anti join, so each parent key set is scanned and shuffled once.
    ``distinct_on`` names a column whose repeated values are copies of one row.
    """
    by_parent: dict[str, list] = {}
    for check in checks:
        by_parent.setdefault(check[3], []).append(check)
    parts = []
    for items in by_parent.values():
        _, _, _, _, parent, parent_key, _ = items[0]
        keys = parent.select(parent_key.alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
        refs = None
        for name, child, child_key, _, _, _, distinct_on in items:
            rows = child.dropDuplicates([distinct_on]) if distinct_on else child
            one = rows.select(F.lit(name).alias("check"), child_key.alias("_ck")).filter(F.col("_ck").isNotNull())
            refs = one if refs is None else refs.unionByName(one)
        # One row for each check and key is compared, however many rows a hot key has.
        counted = refs.groupBy("check", "_ck").agg(F.count(F.lit(1)).alias("_rows"))
        orphans = counted.join(keys, counted["_ck"] == keys["_pk"], "left_anti")
        parts.append(orphans.groupBy("check").agg(F.sum("_rows").cast("long").alias("orphans")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_checks(t) -> list:
    """The reference checks of the order-to-invoice tables (``t`` is a ``Tables``)."""
    by_id, by_number = F.col("id"), number_key("contract_no")
    return [
        ("contract_lines.contract_id", t.contract_lines, F.col("contract_id"), "contracts", t.contracts, by_id, None),
        ("invoice_lines.invoice_id", t.invoice_lines, F.col("invoice_id"), "invoices", t.invoices, by_id, None),
        ("sample_lines.invoice_sample_id", t.sample_lines, F.col("invoice_sample_id"), "sample_invoices",
         t.sample_invoices, by_id, None),
        ("contracts.customer_id", t.contracts, F.col("customer_id"), "customers", t.customers, by_id, None),
        ("invoices.customer_id", t.invoices, F.col("customer_id"), "customers", t.customers, by_id, None),
        ("sample_invoices.customer_id", t.sample_invoices, F.col("customer_id"), "customers", t.customers,
         by_id, None),
        ("contracts.rate_id", t.contracts, F.col("rate_id"), "rates", t.rates, by_id, None),
        ("invoices.rate_id", t.invoices, F.col("rate_id"), "rates", t.rates, by_id, None),
        ("sample_invoices.rate_id", t.sample_invoices, F.col("rate_id"), "rates", t.rates, by_id, None),
        ("batches.contract_no", t.batches, number_key("contract_no"), "contract numbers", t.contracts,
         by_number, None),
        ("inspections.contract_no", t.inspections, number_key("contract_no"), "contract numbers", t.contracts,
         by_number, "id"),
    ]


def normalize_sample_lines(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Sample lines cleaned like :func:`normalize`; an absent unit takes its header's, else Meter."""
    heads = samples.select(F.col("id").alias("_sid"), clean("unit").alias("_head_unit"))
    flagged = lines.withColumn("_absent_unit", F.col("unit").isNull())
    cleaned = normalize(flagged, "sample_lines", {"unit": None})
    joined = cleaned.join(heads, cleaned["invoice_sample_id"] == heads["_sid"], "left")
    unit = F.when(
        F.col("_absent_unit"),
        F.coalesce(F.col("_head_unit"), F.lit(FORM_DEFAULTS["sample_lines"]["unit"])),
    ).otherwise(F.col("unit"))
    return joined.select(*[unit.alias("unit") if c == "unit" else F.col(c) for c in lines.columns])

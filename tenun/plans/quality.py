"""Data-quality jobs: form checks with quarantine, normalization, orphans, ingest, numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tenun.operators import changes as cops
from tenun.operators import quality as ops
from tenun.operators.typing import with_types
from tenun.plans.output import fresh_path
from tenun.plans.sqltext import reference_sql
from tenun.sources.schemas import INVOICE_FORM_TYPES, SCHEMAS, TABLES
from tenun.sources.tables import Tables


def quarantine(spark: SparkSession, name: str, checked: DataFrame) -> DataFrame:
    """Write accepted rows to ``clean`` and rejected rows (with ``error``) to ``quarantine``.

    One pass writes both, partitioned by outcome; the result is ``(id, error)``
    read back from what was written, so accepted plus rejected is the input.
    """
    root = fresh_path(spark, "quality", name)
    outcome = F.when(F.col("error").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(root)
    # Without rows no file tells the schema.
    written = spark.read.schema(checked.schema).parquet(root)
    return written.select("id", "error")


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers checked against the customer form; failures quarantined."""
    return quarantine(spark, "customers", ops.validate_customers(Tables(spark, folder).customers))


_BLANK = "coalesce(trim({c}, __WS__), '') = ''"


def _blank(c: str) -> str:
    return _BLANK.format(c=c)


VALIDATE_CUSTOMERS_SQL = reference_sql(f"""
SELECT id, CASE WHEN {_blank('name')} THEN 'name_required' END AS error FROM customers
""")


def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products checked against the product form's required fields."""
    return quarantine(spark, "products", ops.validate_products(Tables(spark, folder).products))


VALIDATE_PRODUCTS_SQL = reference_sql(f"""
SELECT id, CASE WHEN {_blank('nama')} THEN 'nama_required'
                WHEN {_blank('fabric_no')} THEN 'fabric_no_required' END AS error
FROM products
""")


def validate_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes checked for the required sell and buy rates."""
    return quarantine(spark, "rates", ops.validate_rates(Tables(spark, folder).rates))


VALIDATE_RATES_SQL = """
SELECT id, CASE WHEN sell_rate IS NULL THEN 'sell_rate_required'
                WHEN buy_rate IS NULL THEN 'buy_rate_required' END AS error
FROM rates
""".strip()


def validate_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Contract headers checked against the contract form, including an existing rate."""
    t = Tables(spark, folder)
    return quarantine(spark, "contracts", ops.validate_contracts(t.contracts, t.rates))


VALIDATE_CONTRACTS_SQL = reference_sql(f"""
SELECT c.id, CASE WHEN {_blank('c.contract_no')} THEN 'contract_no_required'
                  WHEN c.customer_id IS NULL THEN 'customer_required'
                  WHEN {_blank('c.jenis')} THEN 'jenis_required'
                  WHEN c.created_at IS NULL THEN 'date_required'
                  WHEN r.id IS NULL THEN 'rate_required'
                  WHEN c.customer_id <= 0 THEN 'customer_invalid' END AS error
FROM contracts c LEFT JOIN rates r ON r.id = c.rate_id
""")


def validate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice headers checked against the invoice form."""
    t = Tables(spark, folder)
    return quarantine(spark, "invoices", ops.validate_invoices(t.invoices, t.rates))


VALIDATE_INVOICES_SQL = reference_sql(f"""
SELECT i.id, CASE WHEN {_blank('i.invoice_no')} THEN 'invoice_no_required'
                  WHEN i.customer_id IS NULL THEN 'customer_required'
                  WHEN {_blank('i.currency')} THEN 'currency_required'
                  WHEN i.invoice_date IS NULL THEN 'date_required'
                  WHEN coalesce(len(i.contracts), 0) = 0 THEN 'contracts_required'
                  WHEN r.id IS NULL THEN 'rate_required' END AS error
FROM invoices i LEFT JOIN rates r ON r.id = i.rate_id
""")


def validate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Sample-invoice headers checked against the sample form's required fields."""
    return quarantine(spark, "sample_invoices", ops.validate_samples(Tables(spark, folder).sample_invoices))


VALIDATE_SAMPLES_SQL = reference_sql(f"""
SELECT id, CASE WHEN {_blank('invoice_sample_no')} THEN 'number_required'
                WHEN customer_id IS NULL THEN 'customer_required'
                WHEN invoice_date IS NULL THEN 'date_required'
                WHEN rate_id IS NULL THEN 'rate_required' END AS error
FROM sample_invoices
""")


def validate_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sample lines checked for a description and positive quantity and price."""
    return quarantine(spark, "sample_lines", ops.validate_sample_lines(Tables(spark, folder).sample_lines))


VALIDATE_SAMPLE_LINES_SQL = reference_sql(f"""
SELECT id, CASE WHEN {_blank('description')} THEN 'description_required'
                WHEN qty IS NULL OR qty <= 0 THEN 'qty_invalid'
                WHEN price_usd IS NULL OR price_usd <= 0 THEN 'price_invalid' END AS error
FROM sample_lines
""")


def normalize_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Contract records trimmed, blanks turned into null, form defaults where absent."""
    return ops.normalize(Tables(spark, folder).contracts, "contracts")


def _norm_sql(c: str) -> str:
    return f"nullif(trim({c}, __WS__), '')"


NORMALIZE_CONTRACTS_SQL = reference_sql(f"""
SELECT id, {_norm_sql('contract_no')} AS contract_no, customer_id,
       CASE WHEN currency IS NULL THEN 'USD' ELSE {_norm_sql('currency')} END AS currency,
       rate_id, {_norm_sql('jenis')} AS jenis, {_norm_sql('order_no')} AS order_no,
       CASE WHEN status IS NULL THEN 'draft' ELSE {_norm_sql('status')} END AS status,
       created_at, date_ship, {_norm_sql('quality')} AS quality,
       {_norm_sql('quality_note')} AS quality_note, {_norm_sql('note_ship')} AS note_ship,
       {_norm_sql('note')} AS note
FROM contracts
""")


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose parent is missing, counted per reference."""
    return ops.orphan_counts(ops.reference_checks(Tables(spark, folder)))


def _orphan_sql(name: str, child: str, ck: str, parent: str, pk: str, count: str = "count(*)") -> str:
    return (
        f"SELECT '{name}' AS check, {count}::BIGINT AS orphans FROM {child} x "
        f"WHERE {ck} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {pk} = {ck})"
    )


ORPHAN_RECORDS_SQL = reference_sql(
    "SELECT * FROM (\n" + "\nUNION ALL\n".join([
        _orphan_sql("contract_lines.contract_id", "contract_lines", "x.contract_id", "contracts", "p.id"),
        _orphan_sql("invoice_lines.invoice_id", "invoice_lines", "x.invoice_id", "invoices", "p.id"),
        _orphan_sql("sample_lines.invoice_sample_id", "sample_lines", "x.invoice_sample_id",
                    "sample_invoices", "p.id"),
        _orphan_sql("contracts.customer_id", "contracts", "x.customer_id", "customers", "p.id"),
        _orphan_sql("invoices.customer_id", "invoices", "x.customer_id", "customers", "p.id"),
        _orphan_sql("sample_invoices.customer_id", "sample_invoices", "x.customer_id", "customers", "p.id"),
        _orphan_sql("contracts.rate_id", "contracts", "x.rate_id", "rates", "p.id"),
        _orphan_sql("invoices.rate_id", "invoices", "x.rate_id", "rates", "p.id"),
        _orphan_sql("sample_invoices.rate_id", "sample_invoices", "x.rate_id", "rates", "p.id"),
        _orphan_sql("batches.contract_no", "batches", "upper(trim(x.contract_no, __WS__))", "contracts",
                    "upper(trim(p.contract_no, __WS__))"),
        _orphan_sql("inspections.contract_no", "inspections", "upper(trim(x.contract_no, __WS__))",
                    "contracts", "upper(trim(p.contract_no, __WS__))", "count(DISTINCT x.id)"),
    ]) + "\n) WHERE orphans > 0"
)


def number_new_documents(spark: SparkSession, folder: str, prefix: str = "SC-",
                         width: int = 9) -> DataFrame:
    """Contracts without a number get the next numbers of the series, gap-free, by id."""
    return cops.next_numbers(Tables(spark, folder).contracts, "contract_no", prefix, width)


NUMBER_NEW_DOCUMENTS_SQL = reference_sql("""
WITH last AS (
  SELECT coalesce(max(regexp_extract(upper(trim(contract_no, __WS__)), '^SC-([0-9]+)$', 1)::HUGEINT)
                  FILTER (WHERE regexp_matches(upper(trim(contract_no, __WS__)), '^SC-[0-9]+$')), 0)
           AS n
  FROM contracts),
pending AS (SELECT id, row_number() OVER (ORDER BY id) AS k FROM contracts
         WHERE coalesce(trim(contract_no, __WS__), '') = '')
SELECT id, 'SC-' || lpad((last.n + k)::VARCHAR, greatest(9, length((last.n + k)::VARCHAR))::INTEGER, '0')
         AS new_no
FROM pending, last
""")


def ingest_exports(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Load every export with its declared schema, clean its text and write a typed table.

    Returns ``(table_name, rows_read, rows_written)``; no row is dropped or
    merged. Rows read are counted by an observation on the same pass that
    writes the table; rows written are counted from the written files.
    """
    t = Tables(spark, folder, fmt)
    root = fresh_path(spark, "typed")
    report = []
    for name in TABLES:
        seen = Observation(f"read_{name}")
        raw = getattr(t, name).observe(seen, F.count(F.lit(1)).alias("rows"))
        target = f"{root}/{name}"
        ops.clean_text_columns(raw).write.mode("errorifexists").parquet(target)
        report.append((name, int(seen.get["rows"]), spark.read.parquet(target).count()))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")


def read_checked(spark: SparkSession, name: str, path: str, fmt: str = "json") -> DataFrame:
    """An export whose numbers and dates may be sent as text, typed as declared, with ``failed`` for what could not be read.

    Every plain field is read as text first, so ``"7"`` is an id like ``7`` and
    ``"x7"`` is reported. Nested fields are read with their declared types.
    """
    types = {f.name: f.dataType for f in SCHEMAS[name] if not isinstance(f.dataType, ArrayType)}
    as_text = StructType([StructField(f.name, StringType() if f.name in types else f.dataType) for f in SCHEMAS[name]])
    return with_types(spark.read.schema(as_text).format(fmt).load(path), types)


def type_invoice_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Submitted invoice forms, all text, as typed columns with the form's defaults; ``failed`` keeps what could not be read."""
    defaults = {"currency": "USD", "ppn_percent": 11, "invoice_date": F.to_date("submitted_at")}
    typed = with_types(Tables(spark, folder).invoice_forms, INVOICE_FORM_TYPES, defaults)
    return typed.select(
        "id", "invoice_no", "customer_id", "currency", "invoice_date", "rate_day", "ppn_percent", "lc_no", "vessel", "contracts",
        "submitted_at", "failed",
    )


def _typed_sql(name: str, kind: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN TRY_CAST({name} AS {kind}) END"


_FORM_READS = {
    "customer_id": _typed_sql("customer_id", "BIGINT", "-?[0-9]+"),
    "invoice_date": _typed_sql("invoice_date", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "rate_day": _typed_sql("rate_day", "DATE", "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    "ppn_percent": _typed_sql("ppn_percent", "DECIMAL(5,2)", "-?[0-9]+([.][0-9]{1,2}0*)?"),
}

TYPE_INVOICE_FORMS_SQL = reference_sql(f"""
WITH forms AS (
  SELECT id, contracts, submitted_at, currency IS NULL AS no_currency, ppn_percent IS NULL AS no_ppn, invoice_date IS NULL AS no_date,
         {", ".join(f"{_norm_sql(c)} AS {c}" for c in ["invoice_no", "customer_id", "currency", "invoice_date", "rate_day", "ppn_percent", "lc_no", "vessel"])}
  FROM invoice_forms)
SELECT id, invoice_no, {_FORM_READS["customer_id"]} AS customer_id, CASE WHEN no_currency THEN 'USD' ELSE currency END AS currency,
       CASE WHEN no_date THEN submitted_at::DATE ELSE {_FORM_READS["invoice_date"]} END AS invoice_date, {_FORM_READS["rate_day"]} AS rate_day,
       CASE WHEN no_ppn THEN 11 ELSE {_FORM_READS["ppn_percent"]} END::DECIMAL(5,2) AS ppn_percent, lc_no, vessel, contracts, submitted_at,
       list_filter([{", ".join(f"CASE WHEN {c} IS NOT NULL AND {read} IS NULL THEN {{'column': '{c}', 'text': {c}}} END" for c, read in _FORM_READS.items())}],
                   lambda f: f IS NOT NULL) AS failed
FROM forms
""")

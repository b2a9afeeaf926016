"""Declared schemas of the twelve raw exports.

Column names keep the wire names of the ERP forms so that exports load
unchanged. Money and quantities are exact decimals; ``ts`` columns are
``timestamp_ntz`` on the business wall clock.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(12, 2)
PRICE = DecimalType(14, 4)
RATE = DecimalType(10, 2)
AMOUNT = DecimalType(26, 8)
PCT = DecimalType(5, 2)
ID = LongType()
TEXT = StringType()
TS = TimestampNTZType()
DATE = DateType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STEP = _schema(
    ("id", ID), ("proses_produksi", TEXT), ("mesin", TEXT), ("nama_operator", TEXT),
    ("waktu_mulai", TS), ("waktu_selesai", TS),
)

SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("id", ID), ("name", TEXT), ("phone", TEXT), ("email", TEXT), ("address", TEXT),
        ("annotation", TEXT), ("created_at", TS),
    ),
    "products": _schema(
        ("id", ID), ("nama", TEXT), ("fabric_no", TEXT), ("customer_fabric_no", TEXT),
        ("fabric_name", TEXT), ("customer", TEXT), ("color", TEXT), ("composition", TEXT),
        ("price_greige", PRICE), ("additional_fee", PRICE), ("dyeing_fee", PRICE),
        ("after_risk", PRICE), ("sub_final", PRICE), ("price_m", PRICE), ("price_y", PRICE),
        ("shrinkge_standard", PCT), ("shrinkge_actual", PCT), ("after_shrinkge", PRICE),
        ("special_condition", TEXT), ("keterangan", TEXT), ("updated_at", TS),
    ),
    "rates": _schema(("id", ID), ("sell_rate", RATE), ("buy_rate", RATE), ("created_at", TS)),
    "contracts": _schema(
        ("id", ID), ("contract_no", TEXT), ("customer_id", ID), ("currency", TEXT),
        ("rate_id", ID), ("jenis", TEXT), ("order_no", TEXT), ("status", TEXT),
        ("created_at", TS), ("date_ship", DATE), ("quality", TEXT), ("quality_note", TEXT),
        ("note_ship", TEXT), ("note", TEXT),
    ),
    "contract_lines": _schema(
        ("id", ID), ("contract_id", ID), ("product_id", ID), ("unit", TEXT),
        ("qty_meter", QTY), ("qty_yard", QTY), ("price_usd", PRICE), ("price_idr", PRICE),
        ("stotal_usd", AMOUNT), ("stotal_idr", AMOUNT),
    ),
    "invoices": _schema(
        ("id", ID), ("invoice_no", TEXT), ("customer_id", ID), ("currency", TEXT),
        ("invoice_date", DATE), ("rate_id", ID), ("status", TEXT), ("total", AMOUNT),
        ("ppn_percent", PCT), ("lc_no", TEXT), ("vessel", TEXT), ("case_mark", TEXT),
        ("delivery_note_no", TEXT), ("from_location", TEXT), ("to_location", TEXT),
        ("created_at", TS), ("contracts", ArrayType(ID, True)),
    ),
    "invoice_lines": _schema(
        ("id", ID), ("invoice_id", ID), ("contract_id", ID), ("product_id", ID),
        ("packages", TEXT), ("unit", TEXT), ("qty_meter", QTY), ("qty_yard", QTY),
        ("price_usd", PRICE), ("diskon", AMOUNT), ("stotal_usd", AMOUNT), ("item_kurs", RATE),
    ),
    "sample_invoices": _schema(
        ("id", ID), ("invoice_sample_no", TEXT), ("reff_no", TEXT), ("customer_id", ID),
        ("attn", TEXT), ("invoice_date", DATE), ("unit", TEXT), ("currency", TEXT),
        ("rate_id", ID), ("delivery_date", DATE), ("courier", TEXT), ("receipt_number", TEXT),
        ("delivery_note_number", TEXT), ("created_at", TS),
    ),
    "sample_lines": _schema(
        ("id", ID), ("invoice_sample_id", ID), ("description", TEXT), ("qty", QTY),
        ("unit", TEXT), ("price_usd", PRICE), ("stotal", AMOUNT),
    ),
    "batches": _schema(
        ("id", ID), ("contract_no", TEXT), ("no_batch", TEXT), ("kode_kain", TEXT),
        ("warna", TEXT), ("no_wo", TEXT), ("panjang_greige", QTY),
        ("riwayat", ArrayType(STEP, True)),
    ),
    "inspections": _schema(
        ("id", ID), ("contract_no", TEXT), ("no_lot", TEXT), ("no_pcs", TEXT),
        ("panjang", QTY), ("grade", TEXT), ("no_mesin", TEXT), ("inspector", TEXT),
        ("tanggal", DATE),
    ),
    "spare_parts": _schema(
        ("id", ID), ("kode_barang", TEXT), ("nama_barang", TEXT), ("kode_grup", TEXT),
        ("grup", TEXT), ("quantity", QTY),
    ),
}

TABLES = tuple(SCHEMAS)

# Submitted entry forms: not yet documents, and text in every field the user types into.
SCHEMAS["invoice_forms"] = _schema(
    ("id", ID), ("invoice_no", TEXT), ("customer_id", TEXT), ("currency", TEXT), ("invoice_date", TEXT),
    ("rate_day", TEXT), ("ppn_percent", TEXT), ("contracts", ArrayType(ID, True)), ("lc_no", TEXT),
    ("vessel", TEXT), ("submitted_at", TS),
)

# What the text fields of an invoice form stand for.
INVOICE_FORM_TYPES = {
    "invoice_no": TEXT, "customer_id": ID, "currency": TEXT, "invoice_date": DATE, "rate_day": DATE, "ppn_percent": PCT,
    "lc_no": TEXT, "vessel": TEXT,
}

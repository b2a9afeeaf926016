"""Sources and sinks, checked by round trips."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from tenun.plans import documents
from tenun.session import settings_for_scale
from tenun.sources.tables import JSON_TIMESTAMP_FORMAT, Tables, read_table


def test_json_array_export_reads_back(spark, small_dir):
    rates = Tables(spark, small_dir).rates
    rows = [
        {"id": r.id, "sell_rate": str(r.sell_rate) if r.sell_rate is not None else None,
         "buy_rate": str(r.buy_rate) if r.buy_rate is not None else None,
         "created_at": r.created_at.isoformat() if r.created_at else None}
        for r in rates.collect()
    ]
    path = tempfile.mkdtemp(prefix="tenun-json-") + "/rates.json"
    with open(path, "w") as f:
        json.dump(rows, f)
    back = read_table(spark, "rates", path, "json-array")
    assert back.schema == rates.schema
    assert back.exceptAll(rates).count() == 0 and rates.exceptAll(back).count() == 0


def test_json_document_export_round_trip(spark, small_dir):
    target = tempfile.mkdtemp(prefix="tenun-export-") + "/out"
    manifest = {r.kind: r.documents for r in documents.export_documents(spark, small_dir, "json", target).collect()}
    docs = documents.sample_documents(spark, small_dir)
    back = spark.read.schema(docs.schema).json(f"{target}/sample")
    assert manifest["sample"] == docs.count() == back.count()
    assert back.select("sample_id", F.size("lines")).exceptAll(docs.select("sample_id", F.size("lines"))).count() == 0


def test_settings_grow_with_input():
    small = settings_for_scale(10 << 30, 64)
    large = settings_for_scale(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 128
    assert int(large["spark.sql.shuffle.partitions"]) == 409600


def test_json_lines_export_reads_back(spark, small_dir):
    contracts = Tables(spark, small_dir).contracts
    path = tempfile.mkdtemp(prefix="tenun-jsonl-") + "/contracts.json"
    contracts.write.option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT).json(path)
    back = read_table(spark, "contracts", path, "json")
    assert back.schema == contracts.schema
    assert back.exceptAll(contracts).count() == 0 and contracts.exceptAll(back).count() == 0


def test_default_export_folders_are_kept_apart_by_format(spark, small_dir):
    parquet = {r.kind: r.documents for r in documents.export_documents(spark, small_dir, "parquet").collect()}
    as_json = {r.kind: r.documents for r in documents.export_documents(spark, small_dir, "json").collect()}
    assert parquet == as_json

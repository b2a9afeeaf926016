"""Closing groups, suggested prices, the search index and published versions."""

from __future__ import annotations

import random
from decimal import Decimal as D
from statistics import median

import pytest
from pyspark.sql import functions as F

from tables import make
from tenun.operators.pricing import suggest_prices
from tenun.operators.search import search
from tenun.operators.search_index import build_index, search_with_index
from tenun.plans.documents import refresh_documents
from tenun.plans.output import publish_version, published_files
from tenun.session import hadoop_fs
from tenun.sources.tables import Tables


def test_suggested_prices_halve_the_error_of_the_median(spark, medium_dir):
    products = Tables(spark, medium_dir).products
    rows = {r.id: r for r in suggest_prices(products, F.col("id") % 10 == 0).collect()}
    prices = {r.id: float(r.price_m) for r in products.filter("price_m > 0").collect()}
    assert rows.keys() == {r.id for r in products.collect()} - {i for i in prices if i % 10}
    assert all(r.suggested_price > 0 and r.held_out == (i in prices) for i, r in rows.items())
    usual = median(p for i, p in prices.items() if i % 10)
    held_out = [i for i in prices if i % 10 == 0]
    error = median(abs(float(rows[i].suggested_price) / prices[i] - 1) for i in held_out)
    assert error <= median(abs(usual / prices[i] - 1) for i in held_out) / 2


def test_prices_need_something_to_learn_from(spark):
    products = make(spark, "products", [{"id": 1, "price_m": None}, {"id": 10, "price_m": D(5), "price_y": D(4)}])
    held_out = F.col("id") % 10 == 0
    assert {r.id: r.suggested_price for r in suggest_prices(products, held_out).collect()} == {1: None, 10: None}


def test_the_index_finds_what_a_scan_finds(spark):
    texts = ["FB-01 %", "b", "", None, "50% wool", "Ab", "xab", "ba_", "ÀÉ é", "aaaa"]
    df = spark.createDataFrame([(i, t, texts[-i]) for i, t in enumerate(texts)], "id long, name string, color string")
    index = build_index(df, ["name", "color"]).cache()
    for q in ["", "%", "_", "a", "B", "ab", "aaa", "aaaaa", "fb-0", "é", "à", "% w", "nothing"]:
        got = sorted(r.id for r in search_with_index(df, index, ["name", "color"], q).collect())
        assert got == sorted(r.id for r in search(df, ["name", "color"], q).collect()), q


def test_readers_see_the_old_version_until_the_new_one_is_finished(spark, tmp_path):
    target = str(tmp_path / "table")
    assert published_files(spark, target) is None
    first = publish_version(spark, spark.range(3), target, "a")
    assert publish_version(spark, spark.range(99), target, "a") == first
    # A stop while files or the marker are being written leaves these behind.
    spark.range(50).write.parquet(f"{target}/files-stopped")
    fs, path = hadoop_fs(spark, f"{target}/_versions/{2:09d}")
    fs.create(path, False).close()
    assert spark.read.parquet(published_files(spark, target)).count() == 3
    publish_version(spark, spark.range(7), target, "b")
    assert spark.read.parquet(published_files(spark, target)).count() == 7


def test_documents_are_exported_again_only_when_inputs_change(spark, small_dir, odd_dir, tmp_path):
    target = str(tmp_path / "documents")
    first, again, other = (refresh_documents(spark, folder, target).collect() for folder in (small_dir, small_dir, odd_dir))
    assert first == again and {r.files for r in first}.isdisjoint(r.files for r in other)
    assert [r.documents for r in other] == [Tables(spark, odd_dir).__getattr__(n).count() for n in ("invoices", "contracts", "sample_invoices")]

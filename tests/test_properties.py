"""Properties: brute-force equivalence, round trips, partitions of the input, restarts."""

from __future__ import annotations

import tempfile
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenun.operators import contracts, search
from tenun.operators.contracts import invoice_pct
from tenun.operators.ordinals import with_ordinal
from tenun.operators.production import inspection_totals
from tenun.operators.rates import daily_rates
from tenun.plans import documents, quality
from tenun.plans.output import publish_once
from tenun.session import work_dir
from tenun.sources.tables import Tables
from tenun.streaming import jobs as stream_jobs
from tenun.streaming.sinks import read_latest


def test_ordinal_matches_window_on_a_hot_key(spark):
    # One key holds a third of the rows; the numbering must still be exact.
    n = 3000
    df = spark.range(n).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("k")
    )
    got = with_ordinal(df, ["id"], within=["k"], name="pos", partitions=7)
    brute = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("id")))
    assert got.select("id", "k", "pos").exceptAll(brute.select("id", "k", "pos")).count() == 0
    assert got.count() == n


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), max_size=40),
       st.integers(min_value=1, max_value=7), st.integers(min_value=1, max_value=4))
def test_global_ordinal_is_dense(spark, values, size, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id bigint, v bigint")
    got = sorted(r.o for r in with_ordinal(df, [F.col("v").desc(), "id"], name="o", partitions=parts).collect())
    assert got == list(range(1, len(values) + 1))


def test_pages_partition_the_input(spark):
    df = spark.range(1, 38)
    seen = []
    for number in range(1, 5):
        seen += [r.id for r in search.page(df, "id", number, 10).collect()]
    assert sorted(seen) == list(range(1, 38)) and len(seen) == len(set(seen))


def test_unpacked_refs_round_trip(spark, odd_dir):
    t = Tables(spark, odd_dir)
    packed = contracts.contract_invoices(t.contracts, t.invoices)
    unpacked = contracts.unpack_invoice_refs(packed)
    exploded = packed.select("contract_id", F.posexplode("invoice_ids").alias("p", "invoice_id"))
    left = unpacked.select("contract_id", (F.col("position") - 1).alias("p"), "invoice_id")
    assert left.exceptAll(exploded).count() == 0 and exploded.exceptAll(left).count() == 0


def test_totals_survive_repartitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    a = contracts.contract_totals(t.contracts, t.contract_lines)
    b = contracts.contract_totals(t.contracts.repartition(5), t.contract_lines.repartition(11, "id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_export_restart_writes_each_document_once(spark, small_dir):
    target = tempfile.mkdtemp(prefix="tenun-export-") + "/out"
    # A stop after the first kind: only the invoices folder was published.
    publish_once(spark, documents.invoice_documents(spark, small_dir), f"{target}/invoice")
    first = {r.kind: r.documents for r in documents.export_documents(spark, small_dir, target=target).collect()}
    again = {r.kind: r.documents for r in documents.export_documents(spark, small_dir, target=target).collect()}
    t = Tables(spark, small_dir)
    expected = {"invoice": t.invoices.count(), "contract": t.contracts.count(),
                "sample": t.sample_invoices.count()}
    assert first == expected and again == expected
    back = spark.read.parquet(f"{target}/contract")
    assert back.select("contract_id").distinct().count() == expected["contract"]


def test_stream_ingest_resumes_after_a_stop(spark, small_dir):
    source = tempfile.mkdtemp(prefix="tenun-src-")
    invoices = Tables(spark, small_dir).invoices
    parts = invoices.withColumn("_part", F.col("id") % 4)
    root = work_dir(spark, "test-streams", tempfile.mkdtemp(prefix="s").split("/")[-1])
    target, checkpoint = f"{root}/table", f"{root}/checkpoint"
    for part in range(2):
        parts.filter(F.col("_part") == part).drop("_part").write.parquet(f"{source}/p{part}")
    stream_jobs.run_to_end(stream_jobs.invoice_ingest(spark, f"{source}/*", target, checkpoint))
    # The stream stopped; more files arrive and the job is started again.
    for part in range(2, 4):
        parts.filter(F.col("_part") == part).drop("_part").write.parquet(f"{source}/p{part}")
    stream_jobs.run_to_end(stream_jobs.invoice_ingest(spark, f"{source}/*", target, checkpoint))
    out = spark.read.parquet(target)
    assert out.count() == invoices.count()
    assert out.select("id").distinct().count() == invoices.count()


def test_stream_totals_count_far_apart_copies_once(spark, odd_dir):
    source = tempfile.mkdtemp(prefix="tenun-src-")
    pieces = Tables(spark, odd_dir).inspections
    # Copies of the same id land in different files, written one after another.
    pieces.filter(F.col("id") % 2 == 0).write.parquet(f"{source}/a")
    pieces.write.parquet(f"{source}/b")
    root = work_dir(spark, "test-streams", tempfile.mkdtemp(prefix="s").split("/")[-1])
    stream_jobs.run_to_end(
        stream_jobs.inspection_totals(spark, f"{source}/*", f"{root}/table", f"{root}/checkpoint")
    )
    got = read_latest(spark, f"{root}/table", ["contract_no"])
    expected = inspection_totals(pieces).filter("level = 'contract'").select(
        "contract_no", "pieces", "total_panjang"
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_daily_rates_stream_takes_late_quotes_across_a_restart(spark, small_dir):
    source = tempfile.mkdtemp(prefix="tenun-src-")
    quotes = Tables(spark, small_dir).rates
    newest_first = quotes.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    # The newer half arrives first; the older, back-dated half only after a restart.
    cut = newest_first.limit(quotes.count() // 2)
    cut.write.parquet(f"{source}/a")
    quotes.join(cut, "id", "left_anti").write.parquet(f"{source}/b_later")
    root = work_dir(spark, "test-streams", tempfile.mkdtemp(prefix="s").split("/")[-1])
    target, checkpoint = f"{root}/table", f"{root}/checkpoint"
    stream_jobs.run_to_end(stream_jobs.daily_rates(spark, f"{source}/a", target, checkpoint))
    first = read_latest(spark, target, ["day"]).count()
    stream_jobs.run_to_end(stream_jobs.daily_rates(spark, f"{source}/*", target, checkpoint))
    got = read_latest(spark, target, ["day"])
    expected = daily_rates(quotes)
    assert first < expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_stream_table_compacts_and_keeps_the_newest_rows(spark, odd_dir):
    source = tempfile.mkdtemp(prefix="tenun-src-")
    pieces = Tables(spark, odd_dir).inspections
    # Five files, one per micro-batch; every second batch publishes a compacted snapshot.
    for part in range(5):
        pieces.filter(F.col("id") % 5 == part).write.parquet(f"{source}/p{part}")
    root = work_dir(spark, "test-streams", tempfile.mkdtemp(prefix="s").split("/")[-1])
    stream_jobs.run_to_end(stream_jobs.inspection_totals(
        spark, f"{source}/*", f"{root}/table", f"{root}/checkpoint", max_files_per_trigger=1, compact_every=2
    ))
    fs_names = [r.path.split("/")[-2] for r in spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true").load(f"{root}/table").select("path").collect()]
    assert any(n.startswith("snapshot-") for n in fs_names)
    got = read_latest(spark, f"{root}/table", ["contract_no"])
    expected = inspection_totals(pieces).filter("level = 'contract'").select(
        "contract_no", "pieces", "total_panjang"
    )
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 9)), max_size=40),
       st.integers(min_value=1, max_value=5))
def test_ordinal_within_keys_with_nulls(spark, rows, parts):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id bigint, k bigint, v bigint")
    got = with_ordinal(df, ["v", "id"], within=["k"], name="o", partitions=parts)
    brute = df.withColumn("o", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")))
    assert sorted(tuple(r) for r in got.select("id", "o").collect()) == sorted(
        tuple(r) for r in brute.select("id", "o").collect()
    )


def test_lot_totals_add_up_to_contract_totals(spark, odd_dir):
    rows = inspection_totals(Tables(spark, odd_dir).inspections).collect()
    lots: dict[str, list] = {}
    whole = {}
    for r in rows:
        if r.level == "lot":
            lots.setdefault(r.contract_no, []).append(r)
        else:
            whole[r.contract_no] = r
    assert set(lots) == set(whole)
    for key, parts in lots.items():
        assert sum(p.pieces for p in parts) == whole[key].pieces
        assert sum(p.total_panjang for p in parts) == whole[key].total_panjang


def test_quarantine_keeps_every_row(spark, odd_dir):
    lines = spark.read.parquet(f"{odd_dir}/sample_lines.parquet")
    checked = quality.validate_sample_lines(spark, odd_dir)
    assert checked.count() == lines.count()
    assert checked.select("id").distinct().count() == lines.select("id").distinct().count()


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.decimals(min_value=0, max_value=10**9, places=2, allow_nan=False),
                          st.decimals(min_value=0, max_value=10**9, places=2, allow_nan=False)),
                min_size=1, max_size=50))
def test_invoice_percent_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "ordered decimal(22,2), invoiced decimal(22,2)")
    got = [r.pct for r in df.select(invoice_pct(F.col("ordered"), F.col("invoiced")).alias("pct")).collect()]
    for (ordered, invoiced), pct in zip(pairs, got):
        if ordered <= 0:
            assert pct == 0
        else:
            share = Fraction(invoiced) * 100 / Fraction(ordered)
            assert pct == min(100, int(share + Fraction(1, 2)))

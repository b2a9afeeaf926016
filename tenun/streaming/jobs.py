"""Streaming jobs: invoice ingest, the day's latest rate, and running inspection totals.

Each builds a Structured Streaming query over an export and runs it with the
``availableNow`` trigger (all data present at start, in micro-batches, then
stop); the same query with ``processingTime`` keeps a table current. Progress
lives in the checkpoint folder, so a restarted query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenun.functions.text import number_key
from tenun.operators.quality import clean_text_columns
from tenun.streaming.sinks import read_export_stream, upsert_versions

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def invoice_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                   once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the invoices export into a typed table: text trimmed, blank text null.

    The Parquet file sink commits each micro-batch through its own log, so a
    batch replayed after a restart is not written twice.
    """
    stream = read_export_stream(spark, "invoices", source, max_files_per_trigger)
    typed = clean_text_columns(stream)
    writer = typed.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, once)


def daily_rates(spark: SparkSession, source: str, target: str, checkpoint: str,
                once: bool = True, max_files_per_trigger: int | None = None,
                compact_every: int = 16) -> StreamingQuery:
    """Keep one quote per day (the day's latest) current as quotes stream in.

    No watermark: a back-dated quote still updates its day. The state holds
    one row per calendar day, so it is bounded by the span of the series.
    """
    stream = read_export_stream(spark, "rates", source, max_files_per_trigger).filter(
        F.col("created_at").isNotNull()
    )
    best = stream.groupBy(F.to_date("created_at").alias("day")).agg(
        F.max(F.struct("created_at", "id", "sell_rate", "buy_rate")).alias("q")
    )
    flat = best.select(
        "day", F.col("q.id").alias("id"), F.col("q.sell_rate").alias("sell_rate"),
        F.col("q.buy_rate").alias("buy_rate"), F.col("q.created_at").alias("created_at"),
    )
    writer = flat.writeStream.outputMode("update").foreachBatch(
        upsert_versions(target, ["day"], compact_every)
    )
    return _start(writer, checkpoint, once)


def inspection_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                      once: bool = True, max_files_per_trigger: int | None = None,
                      compact_every: int = 16) -> StreamingQuery:
    """Running piece count and length per contract number; each inspection id counts once.

    Double submissions can arrive far apart, so the seen ids are kept without
    a watermark. That state grows with the data; unless the session names a
    state store, the RocksDB store is used so it lives on local disk and in
    the checkpoint rather than on the heap.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = read_export_stream(spark, "inspections", source, max_files_per_trigger)
    pieces = stream.select("id", "contract_no", "panjang").dropDuplicates(["id"])
    totals = (
        pieces.filter(F.col("contract_no").isNotNull())
        .groupBy(number_key("contract_no").alias("contract_no"))
        .agg(
            F.count(F.lit(1)).alias("pieces"),
            F.coalesce(F.sum("panjang"), F.lit(0)).cast("decimal(22,2)").alias("total_panjang"),
        )
    )
    writer = totals.writeStream.outputMode("update").foreachBatch(
        upsert_versions(target, ["contract_no"], compact_every)
    )
    return _start(writer, checkpoint, once)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_typed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target)

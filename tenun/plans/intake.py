"""Invoice intake job: write the new invoices snapshot, the link rows and the quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators.intake import invoice_intake
from tenun.plans.output import fresh_path, write_new
from tenun.sources.tables import Tables


def intake_invoices(spark: SparkSession, folder: str, submissions: DataFrame, now: dt.datetime,
                    submission_key: str = "submission_id") -> DataFrame:
    """Create invoices from ``submissions`` against the tables in ``folder``.

    Writes three folders of one run (``invoices`` snapshot, ``invoice_contracts``
    links of the new invoices, ``rejected`` submissions with their error) and
    returns one row per submission: its new id and number, pinned rate, number
    of linked contracts, or the error that rejected it.
    """
    t = Tables(spark, folder)
    result = invoice_intake(t.invoices, submissions, t.contracts, t.rates, now, submission_key)
    root = fresh_path(spark, "intake")
    write_new(result.invoices, f"{root}/invoices")
    write_new(result.links, f"{root}/invoice_contracts")
    write_new(result.rejected, f"{root}/rejected")
    snapshot = spark.read.parquet(f"{root}/invoices")
    links = spark.read.parquet(f"{root}/invoice_contracts")
    rejected = spark.read.parquet(f"{root}/rejected")
    created = result.accepted.select(submission_key, "invoice_no")
    created = created.join(snapshot.select("id", "invoice_no", "rate_id"), "invoice_no")
    counts = links.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("links"))
    created = created.join(counts, created["id"] == counts["invoice_id"], "left").select(
        submission_key, F.col("id").alias("invoice_id"), "invoice_no", "rate_id",
        F.coalesce(F.col("links"), F.lit(0)).cast("long").alias("links"),
        F.lit(None).cast("string").alias("error"),
    )
    failed = rejected.select(
        submission_key, F.lit(None).cast("long").alias("invoice_id"),
        F.lit(None).cast("string").alias("invoice_no"), F.col("rate_id"),
        F.lit(0).cast("long").alias("links"), "error",
    )
    return created.unionByName(failed)

"""Clean a corpus of documents and pack it into training batches.

Each stage reads what the one before has written, so a stopped run can go on
from the last finished stage's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.llm.language import UNDETERMINED, fit_languages, languages
from tenun.llm.near_duplicates import near_duplicates
from tenun.llm.packing import pack_by_length
from tenun.llm.queries import TOXIC_FROM
from tenun.llm.secrets import evidence_needed, find_secrets, redact
from tenun.llm.toxicity import fit_toxicity, toxicity
from tenun.plans.output import fresh_path, write_new


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: those that are null or have no letter."""
    model = fit_languages(docs)
    found = docs.withColumn("_found", languages(F.col("text"), model))
    return found.where(F.col("_found.lang") != UNDETERMINED).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic, learning from the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.withColumn("_score", toxicity(F.col("text"), model)).where(F.col("_score") < TOXIC_FROM).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates: that with the lowest id, or any if none has an id."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    # Written, so that the numbers stay the same however often they are read.
    rows = spark.read.parquet(write_new(numbered, fresh_path(spark, "corpus", "rows")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("_none"), "doc_id", "_row")).alias("_first")
    classes = near_duplicates(rows, "_row", F.col("text")).join(rows.select("_row", "doc_id"), "_row")
    kept = classes.groupBy("class_id").agg(first).select("_first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    spans = find_secrets(F.col("text"), evidence_needed(docs, F.col("text")))
    cleaned = docs.withColumn("_spans", spans).withColumn("text", redact(F.col("text"), F.col("_spans")))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training batches for a byte-level model: a token per byte, and one that ends the text."""
    return pack_by_length(docs, "doc_id", F.octet_length("text") + 1)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_new(stage(spark, docs, sf_dir), fresh_path(spark, "corpus", name)))
    return docs

"""Jobs over the tables of a text corpus, each reading Parquet files below ``sf_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.llm.fingerprints import as_text, likeness, middle_terms, with_fingerprint
from tenun.llm.item_search import best_documents
from tenun.llm.language import fit_languages, languages
from tenun.llm.near_duplicates import near_duplicates
from tenun.llm.neighbours import nearest
from tenun.llm.numbering import next_lower
from tenun.llm.packing import pack_by_length
from tenun.llm.pieces import decode, encode, load_vocabulary
from tenun.llm.repeats import without_repeats
from tenun.llm.secrets import KINDS, evidence_needed, find_secrets, spans_text
from tenun.llm.sharding import assign_shards
from tenun.llm.toxicity import fit_toxicity, toxicity

#: From this score on a document counts as toxic.
TOXIC_FROM = 0.7


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone, so it stays when the corpus grows."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; labels of fold 1 of 3 are held out to measure it."""
    docs = _table(spark, sf_dir, "documents")
    labels = _table(spark, sf_dir, "labels")
    model = fit_toxicity(docs.where(_fold(3) != 1), labels.where(_fold(3) != 1))
    return docs.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language shares of every document; fold 2 of 4 is held out to measure them."""
    docs = _table(spark, sf_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), languages(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score"), F.col("found.langs")
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document beside those of the next document and of an edited text.

    The edited text ends in the beginning of the next document, which takes the
    place of its last third; documents follow one another by descending id. Of
    several documents with one id, the first in alphabetical order is the next
    one. A document without an id has no next one, so its edited text just ends
    early.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = middle_terms(docs, F.col("text"))
    n_chars = F.char_length("text")
    cut = F.floor(n_chars / 3).cast("int")
    known = docs.where("doc_id is not null")
    cuts = known.groupBy(F.col("doc_id").alias("key")).agg(F.max(cut).alias("cut"))
    wanted = next_lower(cuts.select(F.col("key").alias("doc_id")), "doc_id").join(cuts, F.col("doc_id") == F.col("key"))
    wanted = wanted.select(F.col("next_key").alias("doc_id"), "key", "cut")
    # Only the beginning that the edit takes travels on, with the fingerprint of the whole text.
    following = known.join(wanted, "doc_id").groupBy("doc_id", "key", "cut").agg(F.min("text").alias("text"))
    following = with_fingerprint(following, "text", "next_parts", lexicon).select(
        F.col("key").alias("doc_id"), F.left("text", F.col("cut")).alias("beginning"), "next_parts"
    )
    edited = F.concat(F.left("text", n_chars - cut), F.left(F.coalesce("beginning", F.lit("")), cut))
    # Documents without an id have no part in the join, so they are not shuffled.
    both = known.join(following, "doc_id").unionByName(docs.where("doc_id is null"), allowMissingColumns=True).withColumn("edited", edited)
    both = with_fingerprint(both, "text", "parts", lexicon)
    both = with_fingerprint(both, "edited", "edited_parts", lexicon)
    near_next = F.when(F.col("next_parts").isNull(), 0.0).otherwise(likeness(F.col("parts"), F.col("next_parts")))
    return both.select(
        "doc_id",
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        near_next.alias("near_next"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in one of eight shards, and where it would go with a ninth."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in training batches for a byte-level model: a token per byte, and one that ends the text."""
    docs = _table(spark, sf_dir, "documents")
    return pack_by_length(docs, "doc_id", F.octet_length(F.coalesce("text", F.lit(""))) + 1)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts by format, and where each starts and ends."""
    docs = _table(spark, sf_dir, "documents")
    evidence = evidence_needed(docs, F.col("text"))
    found = docs.select("doc_id", find_secrets(F.col("text"), evidence).alias("found"))
    known = F.filter("found", lambda span: span["order"] < KINDS.index("random"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["order"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(known), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by cosine."""
    found = nearest(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 50 == 0)
    return found.withColumnRenamed("id", "vec_id")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates it is in."""
    return near_duplicates(_table(spark, sf_dir, "documents"), "doc_id", F.col("text"))


def document_pieces(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether they decode to the same text.

    ``model_file`` is a byte-pair model, by default that of the folder TOKENIZER_DIR.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = load_vocabulary(model_file, ranked=True)
    encoded = _table(spark, sf_dir, "documents").select("doc_id", "text", encode(F.col("text"), vocabulary).alias("pieces"))
    same = F.col("text").eqNullSafe(decode(F.col("pieces"), vocabulary))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), same.alias("decodes"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes that stand anywhere else too, as sizes and a hash."""
    found = without_repeats(_table(spark, sf_dir, "documents"), "doc_id", F.col("text"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that resemble each benchmark item most, by shared terms."""
    docs, items = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    return best_documents(docs, "doc_id", F.col("text"), items, "item_id", F.col("text"))

"""Document jobs: printable invoices, contracts and sample invoices, and their bulk export."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.operators import documents as ops
from tenun.plans.output import publish_once, publish_version
from tenun.session import work_dir
from tenun.sources.tables import Tables

# Default remark wording of the packaged contract print.
DEFAULT_TERMS = ops.ContractTerms(
    opening=[
        "Payment terms are as agreed in the purchase order.",
        "Delivered quantity may differ from the ordered quantity within the agreed tolerance.",
        "Quality and grade follow the specification stated above.",
        "Claims must be made in writing within the agreed period after delivery.",
    ],
    rate="Prices are converted at IDR {rate} per USD, the rate of {date}.",
    currency="All prices and amounts are in {currency}.",
    closing=["This contract takes effect when signed by both parties."],
)


def invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One printable nested document per invoice."""
    t = Tables(spark, folder)
    return ops.invoice_documents(t.invoices, t.invoice_lines, t.customers, t.products, t.contracts)


def contract_documents(spark: SparkSession, folder: str,
                       terms: ops.ContractTerms = DEFAULT_TERMS) -> DataFrame:
    """One printable nested document per contract, remarks worded by ``terms``."""
    t = Tables(spark, folder)
    return ops.contract_documents(t.contracts, t.contract_lines, t.customers, t.products, t.rates, terms)


def sample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One printable nested document per sample invoice."""
    t = Tables(spark, folder)
    return ops.sample_documents(t.sample_invoices, t.sample_lines, t.customers, t.rates)


def snapshot_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A name for the exact input files (path, size, modification time) behind ``paths``.

    Spark lists the files; their contents are not read, and only the combined hash reaches the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    entry = F.xxhash64("path", "length", "modificationTime")
    count, mixed, total = files.agg(F.count(F.lit(1)), F.bit_xor(entry), F.sum(entry.cast("decimal(38,0)"))).first()
    return hashlib.sha1(f"{count}|{mixed}|{total}".encode()).hexdigest()[:16]


DOCUMENT_KINDS = {
    "invoice": (invoice_documents, ["invoices", "invoice_lines", "customers", "products", "contracts"]),
    "contract": (contract_documents, ["contracts", "contract_lines", "customers", "products", "rates"]),
    "sample": (sample_documents, ["sample_invoices", "sample_lines", "customers", "rates"]),
}


def _inputs_fingerprint(spark: SparkSession, folder: str) -> str:
    t = Tables(spark, folder)
    inputs = sorted({name for _, names in DOCUMENT_KINDS.values() for name in names})
    return snapshot_fingerprint(spark, [t.path(n) for n in inputs])


def export_documents(spark: SparkSession, folder: str, fmt: str = "parquet",
                     target: str | None = None) -> DataFrame:
    """Export every invoice, contract and sample document, one folder per kind.

    The export of one input snapshot goes to ``<target>/<kind>`` (by default a
    folder under the work folder named after the input files and the format).
    Each kind is written to a staging folder and renamed into place, so a reader never sees
    half a folder; a kind already in place is kept, so a rerun, or a restart
    after a stop part-way, finishes the missing kinds and writes each document
    exactly once. Returns the manifest ``(kind, documents)`` counted from the
    published folders.
    """
    if target is None:
        target = work_dir(spark, "exports", _inputs_fingerprint(spark, folder), fmt)
    manifest = []
    for kind, (job, _) in DOCUMENT_KINDS.items():
        path = f"{target.rstrip('/')}/{kind}"
        docs = job(spark, folder)
        publish_once(spark, docs, path, fmt)
        # Read back with the documents' schema, so text formats are not inferred again.
        manifest.append((kind, spark.read.schema(docs.schema).format(fmt).load(path).count()))
    return spark.createDataFrame(manifest, "kind string, documents bigint")


def refresh_documents(spark: SparkSession, folder: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Keep ``<target>/<kind>`` current on any store: export again if the inputs have changed, else keep what is there.

    Readers find the finished files of a kind with ``published_files``. Returns
    the manifest with the ``files`` of each kind.
    """
    version = f"{_inputs_fingerprint(spark, folder)}-{fmt}"
    manifest = []
    for kind, (job, _) in DOCUMENT_KINDS.items():
        docs = job(spark, folder)
        files = publish_version(spark, docs, f"{target.rstrip('/')}/{kind}", version, fmt)
        manifest.append((kind, files, spark.read.schema(docs.schema).format(fmt).load(files).count()))
    return spark.createDataFrame(manifest, "kind string, files string, documents bigint")

"""Production and inspection operators.

Batches and inspected pieces link to contracts **by number**, compared
trimmed and ignoring case; a number held by several contracts counts for each.
Inspection exports repeat some rows (double submissions with the same id);
they are dropped once, by id, before anything is counted. Every floor table
is reduced to contract-number grain before it meets the contracts, so the hot
contract's rows are combined map-side and never pile up in one join task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.numbers import divided
from tenun.functions.text import number_key, trimmed

METRES = DecimalType(22, 2)


def step_state(finished) -> F.Column:
    return F.when(finished.isNotNull(), F.lit("done")).otherwise(F.lit("in_progress"))


def step_status(batches: DataFrame) -> DataFrame:
    """One row per process step of every batch, finished or in progress."""
    steps = batches.select(F.col("id").alias("batch_id"), F.explode("riwayat").alias("s"))
    return steps.select(
        "batch_id", F.col("s.id").alias("step_id"), F.col("s.proses_produksi").alias("proses_produksi"),
        step_state(F.col("s.waktu_selesai")).alias("status"),
    )


def unique_pieces(inspections: DataFrame) -> DataFrame:
    """Inspection rows with double submissions (same id) counted once."""
    return inspections.dropDuplicates(["id"])


def grade_class(grade) -> F.Column:
    g = F.upper(trimmed(grade))
    return F.when(g.isin("A", "B", "C"), g).otherwise(F.lit("other"))


def piece_grades(inspections: DataFrame) -> DataFrame:
    """Per distinct piece: raw grade and its class A, B, C or other."""
    return unique_pieces(inspections).select("id", "grade", grade_class(F.col("grade")).alias("grade_class"))


def batch_status(batches: DataFrame) -> DataFrame:
    """Per batch: step count, open steps and status (not started, in progress, done)."""
    steps = F.coalesce(F.size("riwayat"), F.lit(0))
    open_steps = F.coalesce(
        F.size(F.filter("riwayat", lambda s: s["waktu_selesai"].isNull())), F.lit(0)
    )
    steps = F.when(F.col("riwayat").isNull(), F.lit(0)).otherwise(steps)
    status = (
        F.when(F.col("steps") == 0, F.lit("not_started"))
        .when(F.col("open_steps") == 0, F.lit("done"))
        .otherwise(F.lit("in_progress"))
    )
    return batches.select(
        F.col("id").alias("batch_id"), "contract_no",
        steps.cast("int").alias("steps"), open_steps.cast("int").alias("open_steps"),
    ).withColumn("status", status)


def inspection_totals(inspections: DataFrame) -> DataFrame:
    """Piece count and length per (contract number, lot) and per contract number, in one result."""
    pieces = unique_pieces(inspections).filter(F.col("contract_no").isNotNull()).select(
        number_key("contract_no").alias("contract_no"), trimmed("no_lot").alias("no_lot"), "panjang"
    )
    rolled = pieces.rollup("contract_no", "no_lot").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("pieces"),
        F.coalesce(F.sum("panjang"), F.lit(0)).cast(METRES).alias("total_panjang"),
    )
    return rolled.filter(F.col("_g") < 3).select(
        F.when(F.col("_g") == 0, F.lit("lot")).otherwise(F.lit("contract")).alias("level"),
        "contract_no", "no_lot", "pieces", "total_panjang",
    )


def greige_totals(batches: DataFrame) -> DataFrame:
    """Per contract number: batch count and greige metres."""
    return (
        batches.filter(F.col("contract_no").isNotNull())
        .groupBy(number_key("contract_no").alias("contract_no"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.coalesce(F.sum("panjang_greige"), F.lit(0)).cast(METRES).alias("greige_meter"),
        )
    )


def _contract_keys(contracts: DataFrame) -> DataFrame:
    return contracts.select(F.col("id").alias("contract_id"), number_key("contract_no").alias("_key"))


def production_summary(contracts: DataFrame, lines: DataFrame, batches: DataFrame,
                       inspections: DataFrame) -> DataFrame:
    """Per contract: ordered, greige and inspected metres and inspected pieces."""
    ordered = lines.groupBy("contract_id").agg(F.sum("qty_meter").alias("_ordered"), F.count(F.lit(1)).alias("_lines"))
    greige = (
        batches.filter(F.col("contract_no").isNotNull())
        .groupBy(number_key("contract_no").alias("_gkey"))
        .agg(F.sum("panjang_greige").alias("_greige"), F.count(F.lit(1)).alias("_batches"))
    )
    inspected = (
        unique_pieces(inspections.select("id", "contract_no", "panjang"))
        .filter(F.col("contract_no").isNotNull())
        .groupBy(number_key("contract_no").alias("_ikey"))
        .agg(F.count(F.lit(1)).alias("_pieces"), F.sum("panjang").alias("_inspected"))
    )
    head = contracts.select("id", "contract_no", number_key("contract_no").alias("_key"))
    joined = (
        head.join(ordered, head["id"] == ordered["contract_id"], "left")
        .join(greige, head["_key"] == greige["_gkey"], "left")
        .join(inspected, head["_key"] == inspected["_ikey"], "left")
    )
    zero = F.lit(0)
    ordered_m = F.when(F.col("_lines").isNotNull(), F.coalesce(F.col("_ordered"), zero))
    greige_m = F.when(F.col("_batches").isNotNull(), F.coalesce(F.col("_greige"), zero))
    inspected_sum = F.coalesce(F.col("_inspected"), zero)
    inspected_m = F.when(F.col("_pieces").isNotNull() & (inspected_sum != zero), inspected_sum)
    return joined.select(
        "id", "contract_no",
        ordered_m.cast(METRES).alias("ordered_meter"),
        greige_m.cast(METRES).alias("greige_meter"),
        inspected_m.cast(METRES).alias("inspected_meter"),
        F.col("_pieces").cast("long").alias("inspected_pieces"),
    )


def production_history(contracts: DataFrame, batches: DataFrame) -> DataFrame:
    """Per contract and batch (by number): batch fields and its steps ordered by step id."""
    keys = _contract_keys(contracts)
    steps = F.transform(
        F.array_sort(
            F.coalesce(F.col("riwayat"), F.array().cast(batches.schema["riwayat"].dataType)),
            lambda a, b: F.when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1)
            .when(a["id"].isNull() & b["id"].isNotNull(), 1)
            .when(a["id"].isNotNull() & b["id"].isNull(), -1)
            .otherwise(0),
        ),
        lambda s: F.struct(
            s["id"].alias("step_id"), s["proses_produksi"].alias("proses_produksi"),
            s["mesin"].alias("mesin"), s["nama_operator"].alias("nama_operator"),
            s["waktu_mulai"].alias("waktu_mulai"), s["waktu_selesai"].alias("waktu_selesai"),
            step_state(s["waktu_selesai"]).alias("status"),
        ),
    )
    b = batches.filter(F.col("contract_no").isNotNull()).select(
        F.col("id").alias("batch_id"), number_key("contract_no").alias("_bkey"), "no_batch",
        "kode_kain", "warna", "no_wo", "panjang_greige", steps.alias("steps"),
    )
    joined = keys.join(b, keys["_key"] == b["_bkey"], "inner")
    return joined.select(
        "contract_id", "batch_id", "no_batch", "kode_kain", "warna", "no_wo", "panjang_greige", "steps"
    )


def inspection_history(contracts: DataFrame, inspections: DataFrame) -> DataFrame:
    """Per contract and lot: its pieces by id, piece count and length.

    Pieces are grouped by (contract number, lot) before the join, so the join
    moves one row per lot rather than one per piece.
    """
    lots = (
        unique_pieces(inspections)
        .filter(F.col("contract_no").isNotNull())
        .groupBy(number_key("contract_no").alias("_ikey"), trimmed("no_lot").alias("no_lot"))
        .agg(
            F.count(F.lit(1)).alias("total_pcs"),
            F.coalesce(F.sum("panjang"), F.lit(0)).cast(METRES).alias("total_panjang"),
            F.sort_array(
                F.collect_list(F.struct("id", "no_pcs", "panjang", "grade", "tanggal"))
            ).alias("pieces"),
        )
    )
    keys = _contract_keys(contracts)
    joined = keys.join(lots, keys["_key"] == lots["_ikey"], "inner")
    return joined.select("contract_id", "no_lot", "total_pcs", "total_panjang", "pieces")


def production_yield(batches: DataFrame, inspections: DataFrame, c_allowance: str = "0.05") -> DataFrame:
    """Per contract number: greige metres, inspected metres by grade, yield, and grade C beyond the allowance.

    Both tables are summed to one row for each number before they meet.
    """
    cloth = batches.groupBy(number_key("contract_no").alias("contract_no")).agg(F.sum("panjang_greige").alias("greige_meter"))
    pieces = unique_pieces(inspections.select("id", "contract_no", "panjang", "grade"))
    grade = grade_class(F.col("grade"))
    classes = {"a_meter": "A", "b_meter": "B", "c_meter": "C", "other_meter": "other"}
    graded = pieces.groupBy(number_key("contract_no").alias("contract_no")).agg(
        F.sum("panjang").alias("inspected_meter"), *[F.sum(F.when(grade == value, F.col("panjang"))).alias(name) for name, value in classes.items()]
    )
    names = ["greige_meter", "inspected_meter", *classes]
    both = cloth.unionByName(graded, allowMissingColumns=True).filter("contract_no IS NOT NULL").groupBy("contract_no").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(METRES).alias(name) for name in names]
    )
    greige, inspected = F.col("greige_meter"), F.col("inspected_meter")
    # In hundredths, so that nothing is rounded before the last step.
    top, bottom = (F.abs(c * 100).cast("decimal(24,0)") for c in (inspected, greige))
    rounded = divided(top * 20000 + bottom, bottom * 2) * F.signum(inspected).cast("int") * F.signum(greige).cast("int")
    excess = F.greatest(F.col("c_meter") - greige * F.lit(Decimal(c_allowance)), F.lit(0))
    return both.withColumns({
        "yield_pct": F.when(greige != 0, (rounded.cast("decimal(28,0)") / 100).cast("decimal(28,2)")), "c_excess": excess.cast("decimal(26,4)")
    })

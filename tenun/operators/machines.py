"""How long machines were busy, from the logged process steps.

Steps on one machine may overlap (two batches on the same dyeing machine, or a
step closed late), so their durations must not be added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenun.functions.text import number_key

#: Seconds from midnight, exact to the microsecond.
SECONDS = "decimal(12,6)"


def seconds_of_day(at: Column) -> Column:
    """Wall-clock seconds since midnight, whatever the session's time zone."""
    whole = F.hour(at) * 3600 + F.minute(at) * 60
    return (whole + F.date_part(F.lit("SECOND"), at)).cast(SECONDS)


def machine_steps(batches: DataFrame) -> DataFrame:
    """Finished steps with a machine and a positive duration: ``machine``, ``started``, ``ended``."""
    step = F.col("step")
    steps = batches.select(F.explode("riwayat").alias("step")).select(
        number_key(step["mesin"]).alias("machine"), step["waktu_mulai"].alias("started"), step["waktu_selesai"].alias("ended")
    )
    return steps.filter((F.col("machine") != "") & (F.col("ended") > F.col("started")))


def busy_time(runs: DataFrame, machine: str = "machine", started: str = "started", ended: str = "ended") -> DataFrame:
    """Per machine and calendar day: the runs that touched it and the seconds that at least one was going on.

    Runs are cut at midnight. Ordered by start, each piece adds only what lies
    after every earlier end, so time covered twice counts once. Pieces with the
    same start are merged before they are ordered: a busy machine sends one
    row for each start, and whole days of long runs become a single row.
    """
    day = F.explode(F.sequence(F.to_date(started), F.to_date(ended), F.expr("INTERVAL 1 DAY")))
    cut = runs.select(machine, started, ended, day.alias("day"))
    pieces = cut.select(
        machine,
        "day",
        F.when(F.to_date(started) == F.col("day"), seconds_of_day(F.col(started))).otherwise(F.lit(0)).cast(SECONDS).alias("_from"),
        F.when(F.to_date(ended) == F.col("day"), seconds_of_day(F.col(ended))).otherwise(F.lit(86400)).cast(SECONDS).alias("_to"),
    ).filter("_to > _from")  # a run that ends at midnight does not touch the next day
    merged = pieces.groupBy(machine, "day", "_from").agg(F.max("_to").alias("_to"), F.count(F.lit(1)).alias("_runs"))
    earlier = Window.partitionBy(machine, "day").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("_from", F.coalesce(F.max("_to").over(earlier), F.col("_from")))
    added = merged.withColumn("_new", F.greatest(F.col("_to") - covered, F.lit(0)))
    return added.groupBy(machine, "day").agg(
        F.sum("_runs").cast("long").alias("steps"), F.sum("_new").cast(SECONDS).alias("busy_seconds")
    )

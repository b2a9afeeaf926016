"""Licences of files: what their header says, or else the nearest licence file above them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.plans.output import fresh_path, write_new

#: Names of files whose licence holds for their folder and all below it.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
#: A line of any other file counts as part of its licence header if it has one of these words.
HEADER_LINE = r"(?i)licen[sc]e|copyright|spdx|public domain"
#: Wordings by which the licences are recognised.
TEMPLATES = (
    ("MIT", "Released under the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License"),
    ("BSD-2-Clause", "Licensed under the 2-Clause BSD License"),
    ("ISC", "Released under the ISC License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0 Universal"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)


def _terms(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), r"[^\p{L}\p{N}]+"), "")


def match_lines(lines: DataFrame, least: float) -> DataFrame:
    """The licence of each ``line_id`` whose ``line`` has a TF-IDF cosine of ``least`` or more with a template.

    Rows of one id have the same line. Terms travel with the id, not with the line.
    """
    rows = ", ".join(f"({i}, '{name}', '{wording}')" for i, (name, wording) in enumerate(TEMPLATES))
    templates = lines.sparkSession.sql(f"select * from values {rows} as t(template, license, line)")
    total = lines.select("line_id").distinct().count() + len(TEMPLATES)

    def counted(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.explode(_terms(F.col("line"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("uses"))

    in_lines, in_templates = counted(lines.dropDuplicates(["line_id"]), "line_id"), counted(templates, "template")
    spread = in_lines.select("term").unionByName(in_templates.select("term")).groupBy("term").agg(F.count("*").alias("_in"))
    weight = F.col("uses") * (1 + F.log((1 + F.lit(total)) / (1 + F.col("_in"))))
    in_templates = in_templates.join(spread, "term").select("template", "term", weight.alias("_theirs"))
    norms = in_templates.groupBy("template").agg(F.sqrt(F.sum(F.col("_theirs") ** 2)).alias("_norm"))
    # As many rows as the templates above have terms.
    theirs = F.broadcast(in_templates.join(norms, "template").select("template", "term", (F.col("_theirs") / F.col("_norm")).alias("_theirs")))
    ours = in_lines.join(spread, "term").select("line_id", "term", weight.alias("_ours"))
    lengths = ours.groupBy("line_id").agg(F.sqrt(F.sum(F.col("_ours") ** 2)).alias("_length"))
    cosines = ours.join(theirs, "term").groupBy("line_id", "template").agg(F.sum(F.col("_ours") * F.col("_theirs")).alias("_dot"))
    cosine = F.least(F.col("_dot") / F.col("_length"), F.lit(1.0))
    return (
        cosines.join(lengths, "line_id")
        .withColumn("score", F.round(cosine, 6))
        .where(F.col("score") >= least)
        .join(F.broadcast(templates.select("template", "license")), "template")
        .groupBy("line_id")
        .agg(F.max(F.struct("score", (-F.col("template")).alias("_first"), "license")).alias("_best"))
        .select("line_id", "_best.license", "_best.score")
    )


def find_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """The licence of every row of ``files`` (unique ``path`` with / between folders, ``text``).

    Returns ``path``, ``license``, ``score`` (cosine with the wording it was
    recognised by) and ``stated_in``: the path itself, or the licence file of
    the nearest folder above that has one. All but ``path`` are null if there
    is neither, or if ``path`` is null. Of several licences in one file, or of
    several licence files in one folder, the best match counts; on a tie the
    first in the order of ``TEMPLATES``, then the last path.
    """
    spark = files.sparkSession
    name = F.element_at(F.split("path", "/"), -1)
    own = files.select("path", F.explode(F.split("text", r"\R")).alias("line"), name.rlike(LICENSE_FILE).alias("_file"))
    own = own.where(F.col("_file") | F.col("line").rlike(HEADER_LINE)).withColumn("line_id", F.xxhash64("line"))
    # Few lines are left of all texts; they are written once, as several steps read them.
    own = spark.read.parquet(write_new(own, fresh_path(spark, "license_lines")))
    order = {license: -i for i, (license, _) in reversed(list(enumerate(TEMPLATES)))}
    first = F.coalesce(*[F.when(F.col("license") == k, F.lit(v)) for k, v in order.items()])
    stated = (
        own.join(match_lines(own, least), "line_id")
        .groupBy("path", "_file")
        .agg(F.max(F.struct("score", first.alias("_first"), "license")).alias("_own"))
    )

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    in_folders = (
        stated.where("_file")
        .groupBy(folder.alias("_above"))
        .agg(F.max_by(F.struct("_own.license", "_own.score", F.col("path").alias("stated_in")), F.struct("_own.score", "_own._first", F.col("path"))).alias("_given"))
    )
    # Folders, not files, look for their ancestors: there are far fewer.
    folders = files.where("path is not null").select(folder.alias("_folder")).distinct()
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        folders.select("_folder", F.explode(F.array_distinct(above)).alias("_above"))
        .join(in_folders, "_above")
        .groupBy("_folder")
        .agg(F.max_by("_given", F.length("_above")).alias("_given"))
    )
    found = (
        files.select("path", folder.alias("_folder"))
        .join(stated.select("path", "_own"), "path", "left")
        .join(inherited, "_folder", "left")
    )
    said = F.col("_own").isNotNull()
    return found.select(
        "path",
        F.when(said, F.col("_own.license")).otherwise(F.col("_given.license")).alias("license"),
        F.when(said, F.col("_own.score")).otherwise(F.col("_given.score")).alias("score"),
        F.when(said, F.col("path")).otherwise(F.col("_given.stated_in")).alias("stated_in"),
    )

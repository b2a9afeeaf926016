"""Amounts in upper-case Indonesian words, as printed on invoices.

The number is cut into groups of three digits; each group is looked up in a
1,000-entry literal array built below from the spelling rule, so the whole
job stays a native Spark expression. Scales are RIBU (10^3), JUTA (10^6) and
MILIAR (10^9); a count of MILIAR of a thousand or more is itself spelled,
giving "... MILIAR MILIAR" for 10^18 and above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.functions.numbers import round_half_up
from tenun.functions.text import is_value

# Indonesian words for the digits 1 to 9 (index 0 is unused).
UNITS = ["", "SATU", "DUA", "TIGA", "EMPAT", "LIMA", "ENAM", "TUJUH", "DELAPAN", "SEMBILAN"]


def spell_below_thousand(n: int) -> str:
    """Words for 0 <= n < 1000 ('' for 0): SEPULUH, SEBELAS, x BELAS, x PULUH, SERATUS, x RATUS."""
    words: list[str] = []
    hundreds, rest = divmod(n, 100)
    if hundreds == 1:
        words.append("SERATUS")
    elif hundreds > 1:
        words += [UNITS[hundreds], "RATUS"]
    if rest == 10:
        words.append("SEPULUH")
    elif rest == 11:
        words.append("SEBELAS")
    elif 12 <= rest <= 19:
        words += [UNITS[rest - 10], "BELAS"]
    elif rest >= 20:
        tens, units = divmod(rest, 10)
        words += [UNITS[tens], "PULUH"]
        if units:
            words.append(UNITS[units])
    elif rest > 0:
        words.append(UNITS[rest])
    return " ".join(words)


BELOW_THOUSAND = [spell_below_thousand(n) for n in range(1000)]


def _table() -> Column:
    # One string literal split into the array: Spark folds it to a constant,
    # and building it costs one call instead of a thousand literals.
    return F.split(F.lit("|".join(BELOW_THOUSAND)), "[|]")


def _group(n: Column) -> Column:
    """Words of a group 1..999, null for 0."""
    return F.when(n > 0, F.element_at(_table(), (n + 1).cast("int")))


def _words_below_billion(millions: Column, thousands: Column, units: Column) -> Column:
    return F.concat_ws(
        " ",
        F.when(millions > 0, F.concat(_group(millions), F.lit(" JUTA"))),
        F.when(thousands == 1, F.lit("SERIBU")).when(
            thousands > 1, F.concat(_group(thousands), F.lit(" RIBU"))
        ),
        _group(units),
    )


# Whole parts up to 27 digits: three 9-digit groups of three 3-digit parts.
DIGITS = 27


def with_spelled_amount(df: DataFrame, total: str, currency: str, name: str = "words") -> DataFrame:
    """Add ``name``: the amount in words with DOLLAR (for USD) or RUPIAH and the cents as SEN.

    The total is rounded half up to cents; a negative total gives null. The
    rounded amount is split through its plain decimal text into 3-digit parts
    (left-padded to 27 digits), which is exact and avoids 38-digit decimal
    arithmetic per row.
    """
    amount = F.col(total)
    text = F.round(amount, 2).cast("decimal(38,2)").cast("string")
    staged = df.withColumn("_sp_text", F.when(amount >= 0, text))
    whole = F.substring_index(F.col("_sp_text"), ".", 1)
    staged = staged.select(
        "*",
        F.lpad(whole, DIGITS, "0").alias("_sp_digits"),
        F.substring_index(F.col("_sp_text"), ".", -1).cast("int").alias("_sp_cents"),
        (whole == F.lit("0")).alias("_sp_zero"),
    )
    parts = [
        F.substring(F.col("_sp_digits"), 3 * k + 1, 3).cast("int").alias(f"_sp_p{k}")
        for k in range(DIGITS // 3)
    ]
    staged = staged.select("*", *parts)

    def p(k: int) -> Column:
        return F.col(f"_sp_p{k}")

    g2 = (p(0) + p(1) + p(2)) > 0
    g1 = (p(3) + p(4) + p(5)) > 0
    g0 = (p(6) + p(7) + p(8)) > 0
    spelled = F.concat_ws(
        " ",
        F.when(g2, _words_below_billion(p(0), p(1), p(2))),
        F.when(g2, F.lit("MILIAR")),
        F.when(g1, _words_below_billion(p(3), p(4), p(5))),
        F.when(g2 | g1, F.lit("MILIAR")),
        F.when(g0, _words_below_billion(p(6), p(7), p(8))),
    )
    spelled = F.when(F.col("_sp_zero"), F.lit("NOL")).otherwise(spelled)
    unit = F.when(is_value(currency, "usd"), F.lit("DOLLAR")).otherwise(F.lit("RUPIAH"))
    cents = F.col("_sp_cents")
    words = F.concat_ws(" ", spelled, unit, F.when(cents > 0, F.concat(_group(cents), F.lit(" SEN"))))
    scratch = [c for c in staged.columns if c.startswith("_sp_")]
    return staged.withColumn(name, F.when(F.col("_sp_text").isNotNull(), words)).drop(*scratch)

"""Exact decimal helpers.

Spark's ``round`` on decimals goes half away from zero and keeps exact
digits; "half up" in the business rules means the printed pages' rounding,
``floor(x + 0.5)`` at the given number of places.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tenun.functions.text import as_col


def dec(value: str | int, precision: int = 38, scale: int = 0) -> Column:
    """A decimal literal of a fixed type, so arithmetic stays exact."""
    return F.lit(Decimal(str(value))).cast(DecimalType(precision, scale))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(as_col(c), F.lit(0))


def round_half_up(c: str | Column, places: int, out: DecimalType | None = None) -> Column:
    """``floor(x * 10^places + 0.5) / 10^places`` computed on exact decimals."""
    x = as_col(c)
    factor = dec(10**places, places + 1, 0)
    half = dec("0.5", 2, 1)
    rounded = F.floor(x * factor + half) / factor
    if out is not None:
        rounded = rounded.cast(out)
    return rounded


def divided(a: Column, b: Column) -> Column:
    """How often the whole number ``b``, above 0, goes into ``a``, 0 or more; exact for decimals of any size."""
    return (a - F.pmod(a, b)) / b


def ratio_percent(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half up to a whole number, exactly.

    Uses integer arithmetic on the decimals: ``floor((200p + w) / (2w))`` via
    ``a - pmod(a, b)``, so no division result is ever rounded first. ``whole``
    must be positive.
    """
    p = as_col(part)
    w = as_col(whole)
    a = p * F.lit(200) + w
    b = w * F.lit(2)
    return ((a - F.pmod(a, b)) / b).cast("long")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a date or naive datetime, independent of any time zone.

    ``F.lit(datetime)`` makes a zone-aware timestamp from the Python process's
    zone; compared with the wall-clock columns it would shift by the offset
    between that zone and the session's.
    """
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")

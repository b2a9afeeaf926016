"""Typed columns from text, with what could not be read kept beside them.

A form or a loosely written export sends numbers and dates as text. Reading
them with a declared type turns ``"x7"`` into null without a trace; here the
text that does not fit its column ends up in ``failed``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType

from tenun.functions.text import clean

FAILED = "array<struct<column:string,text:string>>"


def written_as(kind: DataType) -> str:
    """The pattern of texts that stand for a value of a type; a value must also exist and fit."""
    if isinstance(kind, IntegralType):
        return "^-?[0-9]+$"
    if isinstance(kind, DecimalType):
        # Digits beyond the scale are read only if nothing has to be rounded.
        return rf"^-?[0-9]+(\.[0-9]{{1,{kind.scale}}}0*)?$" if kind.scale else r"^-?[0-9]+(\.0+)?$"
    if isinstance(kind, DateType):
        return "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    if isinstance(kind, TimestampNTZType):
        return r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
    raise ValueError(f"no text form is known for {kind.simpleString()}")


def read_text(text: Column, kind: DataType) -> Column:
    """The value that trimmed ``text`` stands for, or null."""
    if isinstance(kind, StringType):
        return text
    return F.when(text.rlike(written_as(kind)), text.try_cast(kind))


def with_types(df: DataFrame, types: Mapping[str, DataType], defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Turn the text columns of ``types`` into typed ones and add ``failed``.

    Text loses surrounding white space; blank text becomes null. A null column
    takes its default, a value or a column, if there is one. Text that cannot be
    read gives null and an entry in ``failed``: the column's name and the
    trimmed text, in the order of the columns. Other columns stay.
    """
    defaults = defaults or {}
    columns, failures = [], []
    for name in df.columns:
        if name not in types:
            columns.append(F.col(name))
            continue
        text, kind = clean(name), types[name]
        value = read_text(text, kind)
        if not isinstance(kind, StringType):
            failures.append(F.when(text.isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column"), text.alias("text"))))
        if name in defaults:
            default = defaults[name]
            default = default if isinstance(default, Column) else F.lit(default)
            value = F.when(F.col(name).isNull(), default.cast(kind)).otherwise(value)
        columns.append(value.alias(name))
    failed = F.array_compact(F.array(*failures)) if failures else F.array()
    return df.select(*columns, failed.cast(FAILED).alias("failed"))

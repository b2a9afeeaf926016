"""Column expressions shared by the operators."""

from tenun.functions.numbers import dec, ratio_percent, round_half_up, zero_if_null
from tenun.functions.text import (
    WHITESPACE,
    any_contains,
    clean,
    contains_text,
    is_blank,
    is_idr,
    is_value,
    norm,
    number_key,
    trimmed,
)

__all__ = [
    "WHITESPACE", "any_contains", "clean", "contains_text", "dec", "is_blank", "is_idr",
    "is_value", "norm", "number_key", "ratio_percent", "round_half_up", "trimmed",
    "zero_if_null",
]

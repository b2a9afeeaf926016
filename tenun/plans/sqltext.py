"""Helpers for the reference SQL that sits beside the jobs."""

from __future__ import annotations

from tenun.functions.text import WHITESPACE

# The white-space set of tenun.functions.text as an SQL string literal.
WS_LITERAL = "'" + WHITESPACE + "'"


def reference_sql(text: str) -> str:
    """Expand ``__WS__`` to the white-space literal, for ``trim(x, __WS__)``."""
    return text.replace("__WS__", WS_LITERAL).strip()

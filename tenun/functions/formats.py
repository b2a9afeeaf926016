"""Display text for money, quantities and dates, as the lists and printed documents show them.

Rupiah and quantities group thousands with '.' and use ',' for decimals;
dollars group with ',' and use '.'. Amounts are rounded half away from zero
before formatting, because ``format_number`` alone rounds half to even.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenun.functions.text import as_col, is_idr

# Indonesian short month names, January to December.
MONTHS_SHORT_ID = ["Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agt", "Sep", "Okt", "Nov", "Des"]
# Indonesian month names, January to December.
MONTHS_LONG_ID = [
    "Januari", "Februari", "Maret", "April", "Mei", "Juni", "Juli", "Agustus", "September",
    "Oktober", "November", "Desember",
]
# Indonesian weekday names, Sunday to Saturday.
WEEKDAYS_ID = ["Minggu", "Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu"]
# English month names, January to December.
MONTHS_EN = [
    "January", "February", "March", "April", "May", "June", "July", "August", "September",
    "October", "November", "December",
]


def us_number(x: Column, decimals: int) -> Column:
    """``1,234.50``: rounded half away from zero, then grouped."""
    return F.format_number(F.round(x, decimals), decimals)


def us_number_range(x: Column, min_decimals: int, max_decimals: int) -> Column:
    """Grouped with up to ``max_decimals`` places, trailing zeros dropped down to ``min_decimals``."""
    text = us_number(x, max_decimals)
    extra = max_decimals - min_decimals
    if extra <= 0:
        return text
    return F.regexp_replace(text, "0{1,%d}$" % extra, "")


def id_style(text: Column) -> Column:
    """Swap the separators of US-style text to the Indonesian style."""
    return F.translate(text, ",.", ".,")


def money_text(amount: Column | str, currency: Column | str, style: str) -> Column:
    """Money text in one of the document styles; a null amount counts as 0.

    * ``list``: IDR ``Rp 1.235``; other ``$ 1,234.50`` (2 to 4 decimals).
    * ``invoice``: IDR ``IDR 1.234,50``; other ``USD 1,234.50`` (2 to 4 decimals).
    * ``dashboard``: IDR ``Rp 1.235``; other ``$ 1,234.50``.
    * ``sample``: IDR ``IDR 1.235``; other ``USD 1,234.50`` (2 to 4 decimals).
    * ``contract``: IDR ``IDR 1.234,50``; other ``$ 1,234.50``.
    """
    x = F.coalesce(as_col(amount), F.lit(0))
    idr = is_idr(currency)
    styles = {
        "list": (("Rp ", 0, 0), ("$ ", 2, 4)),
        "invoice": (("IDR ", 2, 2), ("USD ", 2, 4)),
        "dashboard": (("Rp ", 0, 0), ("$ ", 2, 2)),
        "sample": (("IDR ", 0, 0), ("USD ", 2, 4)),
        "contract": (("IDR ", 2, 2), ("$ ", 2, 2)),
    }
    if style not in styles:
        raise ValueError(f"unknown money style {style!r}")
    (rp_prefix, rp_min, rp_max), (other_prefix, other_min, other_max) = styles[style]
    rp = F.concat(F.lit(rp_prefix), id_style(us_number_range(x, rp_min, rp_max)))
    other = F.concat(F.lit(other_prefix), us_number_range(x, other_min, other_max))
    return F.when(idr, rp).otherwise(other)


def rate_text(rate: Column | str, style: str = "rate") -> Column:
    """Exchange rates and product prices in rupiah style; null shows as ``-``.

    ``rate``: ``Rp 15.475`` with up to 3 decimals; ``printed_rate``: ``Rp 15.475,00``.
    """
    x = as_col(rate)
    if style == "rate":
        text = id_style(us_number_range(x, 0, 3))
    elif style == "printed_rate":
        text = id_style(us_number(x, 2))
    else:
        raise ValueError(f"unknown rate style {style!r}")
    text = F.regexp_replace(text, ",$", "")
    return F.when(x.isNull(), F.lit("-")).otherwise(F.concat(F.lit("Rp "), text))


def sample_price_text(price: Column | str) -> Column:
    """Sample unit prices: ``$ 1,234.5000`` (4 decimals); null counts as 0."""
    return F.concat(F.lit("$ "), us_number(F.coalesce(as_col(price), F.lit(0)), 4))


def quantity_text(qty: Column | str, style: str = "printed") -> Column:
    """Quantities in the Indonesian style.

    ``printed``: exactly 2 decimals, null counts as 0 (``1.234,50``);
    ``list``: up to 2 decimals, null shows as ``-`` (``1.234,5``).
    """
    x = as_col(qty)
    if style == "printed":
        return id_style(us_number(F.coalesce(x, F.lit(0)), 2))
    if style == "list":
        text = F.regexp_replace(id_style(us_number_range(x, 0, 2)), ",$", "")
        return F.when(x.isNull(), F.lit("-")).otherwise(text)
    raise ValueError(f"unknown quantity style {style!r}")


def _month_name(names: list[str], d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def _or_dash(d: Column, text: Column) -> Column:
    return F.when(d.isNull(), F.lit("-")).otherwise(text)


def date_text(d: Column | str, style: str) -> Column:
    """Date text; null gives ``-``.

    Styles: ``list`` 05/08/2026, ``short`` 05 Agt 2026, ``print`` 5 Agustus 2026,
    ``print_short`` 5 Agt 2026, ``english`` August 5, 2026, ``stamp`` 05/08/2026 09:07,
    ``rate_list`` Rabu , 5 Agt 2026 09:07 (a space before the comma, as the rate
    list prints it) and ``rate_edit`` Rabu, 5 Agustus 2026 09:07.
    """
    d = as_col(d)
    day = F.dayofmonth(d).cast("string")
    year = F.date_format(d, "yyyy")
    if style == "list":
        text = F.date_format(d, "dd/MM/yyyy")
    elif style == "short":
        text = F.concat_ws(" ", F.date_format(d, "dd"), _month_name(MONTHS_SHORT_ID, d), year)
    elif style == "print":
        text = F.concat_ws(" ", day, _month_name(MONTHS_LONG_ID, d), year)
    elif style == "print_short":
        text = F.concat_ws(" ", day, _month_name(MONTHS_SHORT_ID, d), year)
    elif style == "english":
        text = F.concat(_month_name(MONTHS_EN, d), F.lit(" "), day, F.lit(", "), year)
    elif style == "stamp":
        text = F.date_format(d, "dd/MM/yyyy HH:mm")
    elif style in ("rate_list", "rate_edit"):
        weekday = F.element_at(F.array(*[F.lit(n) for n in WEEKDAYS_ID]), F.dayofweek(d))
        months = MONTHS_SHORT_ID if style == "rate_list" else MONTHS_LONG_ID
        comma = " , " if style == "rate_list" else ", "
        text = F.concat(
            weekday, F.lit(comma), day, F.lit(" "), _month_name(months, d), F.lit(" "), year,
            F.lit(" "), F.date_format(d, "HH:mm"),
        )
    else:
        raise ValueError(f"unknown date style {style!r}")
    return _or_dash(d, text)

"""Search, autocomplete, key lookups and paging.

Search is a literal, case-insensitive substring test OR-ed over columns
(``%`` and ``_`` are ordinary characters); a null column never matches and
an empty query keeps every row unless stated otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenun.functions.text import WHITESPACE, any_contains, contains_text, is_value, norm, trimmed
from tenun.operators.contracts import with_customer

#: Rows that one task may sort to find a page among them.
SORTED_ROWS = 100_000
#: Ranges of keys that are counted at once.
KEY_RANGES = 1000


def search(df: DataFrame, columns: Sequence[str], q: str) -> DataFrame:
    return df.filter(any_contains(list(columns), q))


def search_customers(customers: DataFrame, q: str) -> DataFrame:
    return search(customers, ["name", "address"], q)


def search_products(products: DataFrame, q: str) -> DataFrame:
    """Fabric number, customer field or colour; blank columns never match, even for ``''``."""
    test = None
    for c in ("fabric_no", "customer", "color"):
        one = F.coalesce((F.col(c) != F.lit("")) & contains_text(c, q), F.lit(False))
        test = one if test is None else (test | one)
    return products.filter(test)


def with_status(df: DataFrame, status: str | None) -> DataFrame:
    return df if status is None else df.filter(is_value("status", status))


def search_spare_parts(parts: DataFrame, q: str, group: str | None = None) -> DataFrame:
    """Item code or name containing the trimmed query, optionally within one group code."""
    text = q.strip(WHITESPACE)
    found = search(parts, ["kode_barang", "nama_barang"], text)
    if group is not None:
        found = found.filter(F.coalesce(norm("kode_grup") == F.lower(trimmed(F.lit(group))), F.lit(False)))
    return found


def contract_candidates(contracts: DataFrame, picked: Sequence[int], q: str, n: int = 20,
                        customers: DataFrame | None = None) -> DataFrame:
    """Autocomplete: up to ``n`` unpicked contracts matching the trimmed text, newest id first.

    With ``customers``, a contract also matches on its customer's name; the
    names are joined onto the ``n`` candidates only, after the top-k.
    """
    text = q.strip(WHITESPACE)
    if customers is None:
        found = contracts.filter(any_contains(["contract_no", "order_no", "customer_name"], text))
    else:
        found = search_by_text_or_customer(contracts, customers, ["contract_no", "order_no"], text)
    if not text:
        found = found.limit(0)
    if picked:
        found = found.filter(~F.col("id").isin(sorted({int(i) for i in picked})))
    top = found.orderBy(F.col("id").desc()).limit(n)
    if customers is not None:
        top = with_customer(top, customers)
    rank = F.row_number().over(Window.orderBy(F.col("id").desc()))
    return top.select("id", "contract_no", "order_no", "customer_name", rank.cast("int").alias("rank"))


def by_id(df: DataFrame, ids: Sequence[int] | DataFrame, key: str = "id") -> DataFrame:
    """Rows whose key is in ``ids`` (a list, or a one-column table of keys)."""
    if isinstance(ids, DataFrame):
        keys = ids.select(ids.columns[0]).withColumnRenamed(ids.columns[0], "_k")
        return df.join(keys, df[key] == keys["_k"], "left_semi")
    return df.filter(F.col(key).isin(sorted({int(i) for i in ids})))


def lines_of(lines: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Lines whose ``key`` is the id of one of ``parents``."""
    ids = parents.select(F.col("id").alias("_parent"))
    return lines.join(ids, lines[key] == ids["_parent"], "left_semi")


@dataclass(frozen=True)
class Page:
    """The keys on one page of a list, in order, and where the page stands in it."""

    keys: list[int]
    first: int
    total_rows: int
    pages: int
    number: int

    def rows(self, df: DataFrame, key: str = "id") -> DataFrame:
        """The rows of ``df`` on this page, with ``row_no``, ``total_rows``, ``pages`` and ``page``."""
        if not self.keys:
            shown, place = df.limit(0), F.lit(0)
        else:
            shown, place = df.filter(F.col(key).isin(self.keys)), F.array_position(F.array(*map(F.lit, self.keys)), F.col(key))
        numbers = {"row_no": place + self.first, "total_rows": F.lit(self.total_rows), "pages": F.lit(self.pages), "page": F.lit(self.number)}
        return shown.withColumns({name: value.cast("long") for name, value in numbers.items()})


def find_page(df: DataFrame, key: str, number: int, size: int = 10, descending: bool = True) -> Page:
    """Find one page of ``df`` ordered by ``key``, a whole number that no two rows share.

    The page number is clamped to the pages there are. The key that the page
    starts with is sought by counting rows per range of keys, then within the
    range that holds it, until few enough are left to sort. The page is the top
    of what follows, so the last page costs no more than the second.
    """
    total, low, high = df.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    pages = max(1, -(-total // size))
    served = min(max(1, int(number)), pages)
    order = F.col(key).desc() if descending else F.col(key).asc()
    keys, rows, skip = df.select(key), total, (served - 1) * size
    following = keys
    if skip:
        while rows > SORTED_ROWS:
            step = -(-(high - low + 1) // KEY_RANGES)
            place = F.floor((F.lit(high) - F.col(key) if descending else F.col(key) - F.lit(low)) / step)
            inside = keys.filter(F.col(key).between(low, high))
            for at, rows in sorted(inside.groupBy(place).agg(F.count(F.lit(1))).collect()):
                if rows > skip:
                    break
                skip -= rows
            start, end = at * step, (at + 1) * step - 1
            low, high = (max(low, high - end), high - start) if descending else (low + start, min(high, low + end))
        first = keys.filter(F.col(key).between(low, high)).orderBy(order).offset(skip).first()[0]
        following = keys.filter(F.col(key) <= first if descending else F.col(key) >= first)
    shown = [row[0] for row in following.orderBy(order).limit(size).collect()]
    return Page(shown, (served - 1) * size, total, pages, served)


def page(df: DataFrame, key: str, number: int, size: int = 10, descending: bool = True) -> DataFrame:
    """The rows of one page of ``df`` by ``key``, in order; see :func:`find_page`."""
    return find_page(df, key, number, size, descending).rows(df, key).orderBy("row_no")


def with_spare_group(parts: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Spare parts with their group name, which may be missing.

    ``groups`` holds ``(kode_grup, grup)``; without it the name exported on
    the part rows is used. Group codes match trimmed and ignoring case.
    """
    if groups is None:
        return parts
    g = groups.select(norm("kode_grup").alias("_group_key"), F.col("grup").alias("_group_name")).dropDuplicates(
        ["_group_key"]
    )
    joined = parts.drop("grup").join(g, norm(parts["kode_grup"]) == g["_group_key"], "left")
    cols = [c if c != "grup" else "_group_name" for c in parts.columns]
    return joined.select(*[F.col(c).alias("grup") if c == "_group_name" else F.col(c) for c in cols])


def matching_customer_ids(customers: DataFrame, q: str) -> DataFrame:
    """Ids of customers whose trimmed name contains ``q`` (ignoring case)."""
    return customers.filter(F.coalesce(contains_text(trimmed("name"), q), F.lit(False))).select(
        F.col("id").alias("_matched_customer")
    )


def search_by_text_or_customer(docs: DataFrame, customers: DataFrame, columns: Sequence[str], q: str,
                               key: str = "customer_id") -> DataFrame:
    """Documents whose ``columns`` or customer name contain ``q``, before any name is joined.

    The customer side is reduced to the ids whose name matches, so the join
    that decides the match touches only those customers; names are joined
    afterwards, onto the matching documents alone.
    """
    matched = matching_customer_ids(customers, q)
    flagged = docs.join(matched, docs[key] == matched["_matched_customer"], "left")
    test = any_contains(list(columns), q) | matched["_matched_customer"].isNotNull()
    return flagged.filter(test).drop("_matched_customer")

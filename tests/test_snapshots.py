"""Change sets that replay, figures that follow them, merged customers, typed text and deep pages."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal as D

import pytest
from tenun.operators import search
from tenun.operators.typing import with_types
from tenun.plans.quality import read_checked
from tenun.sources.schemas import SCHEMAS


def _contracts(draw: random.Random, ids: range) -> dict[int, dict]:
    return {
        i: {
            "id": i, "status": draw.choice(["draft", " Done", "", None]), "currency": draw.choice(["IDR", "usd", None]),
            "note": draw.choice(["a", "A", "a ", None]), "created_at": draw.choice([None, dt.datetime(2026, draw.randint(1, 3), 2)]),
        }
        for i in ids
    }


def _rows(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("kind,text,value", [
    ("customer_id", " -007﻿", -7), ("customer_id", "x7", None), ("customer_id", "12.0", None), ("customer_id", "9" * 19, None),
    ("ppn_percent", "11.500", D("11.5")), ("ppn_percent", "11.505", None), ("ppn_percent", "1234", None), ("ppn_percent", "11,5", None),
    ("rate_day", "2026-02-28", dt.date(2026, 2, 28)), ("rate_day", "2026-02-30", None), ("rate_day", "2026-2-3", None),
])
def test_text_that_does_not_fit_is_kept(spark, kind, text, value):
    types = {"customer_id": SCHEMAS["invoices"]["id"].dataType, "ppn_percent": SCHEMAS["invoices"]["ppn_percent"].dataType,
             "rate_day": SCHEMAS["invoices"]["invoice_date"].dataType}
    df = spark.createDataFrame([(text, "kept"), (None, "kept"), (" ", "kept")], f"{kind} string, other string")
    rows = with_types(df, {kind: types[kind]}, {kind: value}).collect()
    failed = [] if value is not None else [(kind, text.strip("﻿ "))]
    assert [(r[kind], [tuple(f) for f in r.failed]) for r in rows] == [(value, failed), (value, []), (None, [])]


def test_numbers_sent_as_text_are_read_from_json(spark, tmp_path):
    rows = [{"id": "7", "contract_no": " SC-1", "created_at": "2026-05-01T10:00:00.5"}, {"id": 8, "rate_id": "x7", "date_ship": "soon"}]
    path = tmp_path / "contracts.json"
    path.write_text("\n".join(map(json.dumps, rows)))
    first, second = read_checked(spark, "contracts", str(path), "json").orderBy("id").collect()
    assert (first.id, first.contract_no, first.created_at, first.failed) == (7, "SC-1", dt.datetime(2026, 5, 1, 10, 0, 0, 500_000), [])
    assert (second.id, second.rate_id, [tuple(f) for f in second.failed]) == (8, None, [("rate_id", "x7"), ("date_ship", "soon")])


@pytest.mark.parametrize("descending", [True, False])
def test_every_page_is_found_by_counting_ranges(spark, monkeypatch, descending):
    # Few rows may be sorted and few ranges counted, so that ranges are divided several times.
    monkeypatch.setattr(search, "SORTED_ROWS", 5)
    monkeypatch.setattr(search, "KEY_RANGES", 3)
    ids = sorted({random.Random(4).choice([10, 1000, 10**12]) + i * i for i in range(40)} | {-5}, reverse=descending)
    df = spark.createDataFrame([(i,) for i in ids], "id long").coalesce(1).cache()
    for number in (1, 2, 4, 6, 99):
        found = search.find_page(df, "id", number, 7, descending)
        served = min(number, 6)
        assert (found.keys, found.total_rows, found.pages, found.number) == (ids[(served - 1) * 7 : served * 7], 41, 6, served)

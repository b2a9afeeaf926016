"""Machine use against a second-by-second timeline, and reports worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from tables import make
from tenun.operators.machines import busy_time, machine_steps

START = dt.datetime(2026, 3, 30)


@pytest.mark.parametrize("seed", range(3))
def test_busy_time_is_that_of_a_timeline(spark, seed):
    draw = random.Random(seed)
    runs = []
    for _ in range(300):
        started = START + dt.timedelta(minutes=draw.randint(0, 5000))
        runs.append((draw.choice("AB"), started, started + dt.timedelta(minutes=draw.choice([1, 7, 90, 1440, 3000]))))
    runs += [runs[0], ("A", START, START + dt.timedelta(days=1))]
    busy, steps = defaultdict(set), defaultdict(set)
    for number, (machine, at, ended) in enumerate(runs):
        while at < ended:
            busy[machine, at.date()].add(at)
            steps[machine, at.date()].add(number)
            at += dt.timedelta(minutes=1)
    got = busy_time(spark.createDataFrame(runs, "machine string, started timestamp_ntz, ended timestamp_ntz")).collect()
    want = {key: (len(steps[key]), D(60 * len(minutes))) for key, minutes in busy.items()}
    assert {(r.machine, r.day): (r.steps, r.busy_seconds) for r in got} == want


def test_steps_without_machine_or_duration_are_left_out(spark):
    def step(machine, started, ended):
        return (1, "dyeing", machine, None, started, ended)

    half = START + dt.timedelta(microseconds=500_000)
    batches = make(spark, "batches", [
        {"id": 1, "riwayat": [step(" m1\t", START, half), step("M1", None, half), step("M1", half, None), step("M1", half, START)]},
        {"id": 2, "riwayat": [step(None, START, half), step(" ", START, half), step("M1", half, half)]},
        {"id": 3, "riwayat": None}, {"id": 4, "riwayat": []},
    ])
    assert [tuple(r) for r in busy_time(machine_steps(batches)).collect()] == [("M1", START.date(), 1, D("0.5"))]


def _invoices(spark):
    day = dt.date(2026, 10, 5)
    heads = [
        {"id": 1, "customer_id": 7, "currency": " idr", "status": "paid", "invoice_date": day, "ppn_percent": D(0)},
        {"id": 2, "customer_id": 7, "currency": None, "status": None, "created_at": dt.datetime(2026, 10, 31, 23), "ppn_percent": D(10)},
        {"id": 3, "customer_id": None, "currency": "USD", "status": "draft", "invoice_date": day, "ppn_percent": None},
        {"id": 4, "customer_id": 7, "currency": "USD", "status": "Cancelled ", "invoice_date": day},
        {"id": 5, "customer_id": 7, "currency": "USD", "status": "finalized", "invoice_date": dt.date(2026, 11, 7)},
    ]
    lines = [
        {"id": 1, "invoice_id": 1, "product_id": 1, "qty_meter": D("10.50"), "stotal_usd": D("100")},
        {"id": 2, "invoice_id": 2, "product_id": 1, "qty_meter": D("1"), "stotal_usd": D("0.00000001")},
        {"id": 3, "invoice_id": 2, "product_id": 1, "qty_meter": None, "stotal_usd": D("2")},
        {"id": 4, "invoice_id": 2, "product_id": None, "qty_meter": D("3"), "stotal_usd": None},
        {"id": 5, "invoice_id": 3, "product_id": 1, "qty_meter": D("4"), "stotal_usd": D("5")},
        {"id": 6, "invoice_id": 4, "product_id": 1, "qty_meter": D("99"), "stotal_usd": D("99")},
        {"id": 7, "invoice_id": 88, "product_id": 1, "qty_meter": D("99"), "stotal_usd": D("99")},
    ]
    return make(spark, "invoices", heads), make(spark, "invoice_lines", lines)

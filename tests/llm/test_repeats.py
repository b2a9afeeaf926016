"""Repeated passages against a plain count of all passages, and suffix arrays against plain sorting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenun.llm import repeats
from tenun.llm.repeats import without_repeats
from tenun.llm.suffixes import share_prefixes, suffix_array, words_at


def plain(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    found = []
    for t in data:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        edges = [i for i in range(len(t) + 1) if (i and covered[i - 1]) != (i < len(t) and covered[i])]
        found.append((len(t), list(zip(edges[::2], edges[1::2])), bytes(b for b, c in zip(t, covered) if not c)))
    return found


def sample(seed: int) -> list[str | None]:
    """Made-up texts: new words, shared passages at any place, copies, loops and odd values."""
    draw = random.Random(seed)
    passages = ["".join(draw.choices("abcdé 漢", k=draw.randint(20, 200))) for _ in range(6)]
    texts: list[str | None] = [None, "", "a", "x" * 300, "xy" * 170, "x" * 39, "x" * 40, "é" * 20]
    for _ in range(40):
        parts = ["".join(draw.choices("abcdé 漢", k=draw.randint(0, 80))) for _ in range(3)]
        texts.append(parts[0] + draw.choice(passages)[draw.randint(0, 9) :] + parts[1] + draw.choice([*passages, ""]) + parts[2])
    return texts + texts[-3:] + [passages[0] * 3]


@pytest.mark.parametrize("seed", range(4))
def test_suffixes_are_sorted_and_share_what_they_should(seed):
    draw = np.random.default_rng(seed)
    text = np.concatenate([draw.integers(0, 3, 900), np.zeros(200), draw.integers(0, 3, 50)]).astype(np.uint8)
    text = np.concatenate([text, text[100:700]])
    data, words = text.tobytes(), words_at(text)
    order = suffix_array(words).tolist()
    assert order == sorted(range(len(data)), key=lambda i: data[i:])
    for length in (8, 13, 40):
        shared = share_prefixes(words, np.array(order), length, lane=37)
        pairs = [(data[a : a + length], data[b : b + length]) for a, b in zip(order, order[1:])]
        assert shared.tolist() == [False, *[a == b and len(a) == length for a, b in pairs]]


@pytest.mark.parametrize("length,shard", [(40, 1 << 20), (40, 700), (97, 1500), (8, 500)])
def test_exactly_the_repeated_passages_go(spark, monkeypatch, length, shard):
    # Small shards and ranges, so that texts span pieces and copies lie in different shards.
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 3000)
    texts = sample(length + shard)
    rows = [(i if i != 9 else None, t, "kept") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, shard string").repartition(3)
    got = {r.id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in without_repeats(df, "doc_id", F.col("text"), length).collect()}
    want = plain(texts, length)
    assert len(got) == len(texts)
    for i, row in enumerate(want):
        assert got[i if i != 9 else None] == row, i


def test_no_rows_give_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(df, "doc_id", F.col("text")).count() == 0

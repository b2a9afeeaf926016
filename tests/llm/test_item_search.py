"""The best documents for items, against a plain search with regular expressions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenun.llm import item_search
from tenun.llm.item_search import best_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text: str | None) -> list[str]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return TERM.findall((text or "").translate(lower))


def plain(docs: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(doc, Counter(split(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items.items():
        scored = []
        for doc, count in counts:
            m = 75 + 25 * count.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m))
                for t in split(text)
            )
            scored += [(-score, doc is None, doc)] if score else []
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        rows += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(scored[:k], 1)]
    return sorted(rows, key=str)


def test_terms_do_not_depend_on_where_a_long_text_is_cut(monkeypatch):
    text = "Ab1 É-ÀB_x\x00c\x7f漢字?? " * 50 + "z" * 99 + " end"
    whole = [t.decode() for part in terms(text.encode()) for t in part]
    assert whole == split(text)
    monkeypatch.setattr(item_search, "TEXT_BYTES", 7)
    assert [t.decode() for part in terms(text.encode()) for t in part] == whole


@pytest.mark.parametrize("index_bytes", [1 << 20, 60])
def test_ranks_and_scores_are_those_of_a_plain_search(spark, monkeypatch, index_bytes):
    # A small index takes several walks over the documents.
    monkeypatch.setattr(item_search, "INDEX_BYTES", index_bytes)
    draw = random.Random(index_bytes)
    words = [*"abcdefgh", "É", "é", "ÀB", "x1", "Zz", "漢字"]
    docs = [(i, " ".join(draw.choices(words, range(1, 15), k=draw.randint(1, 60)))) for i in range(90)]
    docs += [(100, None), (101, ""), (102, "?! .."), (103, "a " * 5000), (104, docs[3][1]), (None, docs[3][1]), (5, docs[5][1])]
    items = {i: " ".join(draw.choices([*words, "new"], k=draw.randint(1, 9))) for i in range(8)}
    items |= {20: "nowhere", 21: "", None: "a É É"}
    rows = [*items.items(), (22, None), (0, items[0])]
    got = best_documents(
        spark.createDataFrame([(d, t, "kept") for d, t in docs], "doc_id long, text string, score string").repartition(4),
        "doc_id", F.col("text"), spark.createDataFrame(rows, "item_id int, text string"), "item_id", F.col("text"), 7,
    )
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted([tuple(r) for r in got.collect()], key=str) == plain(docs, items, 7)


@pytest.mark.parametrize("docs,items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find_gives_no_rows(spark, docs, items):
    docs, items = spark.createDataFrame(docs, "d long, t string"), spark.createDataFrame(items, "i long, t string")
    assert best_documents(docs, "d", F.col("t"), items, "i", F.col("t")).count() == 0

"""The tree of shared turns, against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tenun.llm import prefix_trie as module
from tenun.llm.prefix_trie import numbered_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    found = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(found[child][0] for child in children[node]) or 1
        saved = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0) + sum(found[c][1] for c in children[node])
        found[node] = (leaves, saved)
        if node:
            children[node[:-1]].append(node)
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        sizes = (len(convs), len(children[node]), *found[node])
        rows.append((min(convs), len(node), parent, *sizes, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


@pytest.mark.parametrize("block", [1 << 12, 5])
def test_the_tree_is_that_of_a_plain_walk(spark, monkeypatch, block):
    # Small blocks leave many links between them; made-up turns with few texts share long beginnings.
    monkeypatch.setattr(module, "BLOCK_NODES", block)
    monkeypatch.setattr(module, "RUN_TURNS", block)
    monkeypatch.setattr(module, "ID_RANGE", block)
    draw = random.Random(block)
    rows = [
        (conv * 3 - 20, turn if turn != 1 else None, draw.choice(["user", None, ""]), draw.choice(["a", "bé漢", None, ""]), "kept")
        for conv in range(60) for turn in range(1, draw.randint(2, 9))
    ]
    rows += [(500, i, "user", "a", "kept") for i in range(40)] + [rows[5], rows[5], (None, 1, "user", "lost", "kept")]
    draw.shuffle(rows)
    ordered = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            ordered[conv].append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {conv: [t[2:] for t in sorted(turns)] for conv, turns in ordered.items()} | {1000: [], -50: []}
    silent = spark.createDataFrame([(1000,), (-50,), (500,)], "conv_id long")
    got = prefix_trie(numbered_turns(spark.createDataFrame(rows, TURNS)), silent)
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:2]) == plain(conversations)


def test_no_conversations_give_no_tree(spark):
    assert prefix_trie(numbered_turns(spark.createDataFrame([], TURNS))).count() == 0

"""Conversations that begin alike, as a tree of shared turns.

A node stands for a beginning that one or more conversations share. Each node
is entered and left once on a tour around the tree. The tour is a linked list
of arcs; ranked from its end, the sums at a node's two arcs differ by what its
subtree holds, however deep or wide the tree is.

A node is known by the lowest of its conversations and its depth. Numbered in
that order, most arcs lead to one nearby, so each block of nodes first shortens
its own part of the list; only links between blocks are ranked by jumps that
double in length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenun.operators.ordinals import with_ordinal
from tenun.plans.output import fresh_path, write_new

#: Nodes whose arcs are followed in one task.
BLOCK_NODES = 1 << 12
#: Turns of one conversation that are summed in one task.
RUN_TURNS = 1 << 10
#: Ids of conversations that may be joined into one text, as a range of their values.
ID_RANGE = 1 << 12

_NODE = ["depth", "_a", "_b"]


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` from a table, so that it is computed once and stays the same."""
    return df.sparkSession.read.parquet(write_new(df, fresh_path(df.sparkSession, "corpus", name)))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of ``conv_id``, ``turn``, ``role`` and ``text`` as ``conv_id``, ``depth``, ``said`` and ``chars``.

    ``depth`` counts a conversation's turns from 1 on, by ``turn`` with null
    first, then role and text. A null role or text is empty. ``said`` tells
    turns of different role or text apart, and ``chars`` is the length of the
    text. Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    ordered = with_ordinal(turns, [F.asc_nulls_first("turn"), "role", "text"], ["conv_id"], "depth")
    said = F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text").cast("binary"))
    return ordered.select("conv_id", "depth", said.alias("said"), F.char_length("text").cast("long").alias("chars"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Add ``_a`` and ``_b``, equal for equal beginnings up to a turn, and ``_up_a`` and ``_up_b`` for the turn before."""
    turns = turns.select(
        "conv_id", "depth", "chars", F.xxhash64("depth", "said").alias("_x"), F.xxhash64("said", "depth").alias("_y"),
        F.floor(F.col("depth") / RUN_TURNS).alias("_run"),
    )
    # A conversation is summed run by run, however long it is.
    so_far = Window.partitionBy("conv_id", "_run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = turns.groupBy("conv_id", "_run").agg(F.bit_xor("_x").alias("_run_x"), F.bit_xor("_y").alias("_run_y"))
    runs = runs.select(
        "conv_id", "_run", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("_run_x", "_run_y")]
    )
    summed = turns.withColumns({"_a": F.bit_xor("_x").over(so_far), "_b": F.bit_xor("_y").over(so_far)}).join(runs, ["conv_id", "_run"])
    a, b = F.col("_a").bitwiseXOR(F.col("_run_x")), F.col("_b").bitwiseXOR(F.col("_run_y"))
    return summed.select(
        "conv_id", "depth", "chars", a.alias("_a"), b.alias("_b"),
        a.bitwiseXOR(F.col("_x")).alias("_up_a"), b.bitwiseXOR(F.col("_y")).alias("_up_b"),
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, whose parts come one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, _, ids in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if key != node:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*_NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], [*_NODE, "ends_sha256"])


def _ends(last: DataFrame) -> DataFrame:
    """For each node where conversations end, a hash of their ids.

    Ids near one another are joined first. The hash itself must take a node's
    ids in order, in one task, which holds one part of them at a time.
    """
    part = F.floor(F.col("conv_id") / ID_RANGE)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = last.groupBy(*_NODE, part.alias("_part")).agg(ids.alias("ids"))
    parts = parts.repartition(*_NODE).sortWithinPartitions(*_NODE, "_part")
    return parts.mapInArrow(_hash_lists, "depth long, _a long, _b long, ends_sha256 string")


def _chains(arcs: pa.Table) -> Iterator[tuple[int, list[int]]]:
    """The parts of the tour within one block: where each leads, and the rows of its arcs in order."""
    following = arcs.column("next").to_pylist()
    row = {arc: i for i, arc in enumerate(arcs.column("arc").to_pylist())}
    led_to = {row[arc] for arc in following if arc in row}
    for first in row.values():
        if first not in led_to:
            chain = [first]
            while (after := row.get(following[chain[-1]])) is not None:
                chain.append(after)
            yield following[chain[-1]], chain


def _shorten(arcs: pa.Table) -> pa.Table:
    """One link for each part of the tour within a block, with the sums along it."""
    leaves, saved, names = (arcs.column(c).to_pylist() for c in ("leaves", "saved", "arc"))
    links = [(names[c[0]], after, sum(leaves[i] for i in c), sum(saved[i] for i in c)) for after, c in _chains(arcs)]
    return pa.table([pa.array(c, pa.int64()) for c in zip(*links)], ["arc", "next", "leaves", "saved"])


def _spread(arcs: pa.Table) -> pa.Table:
    """The sums from each arc to the end of the tour, given those of the first arc of each part."""
    leaves, saved, ranks = (arcs.column(c).to_pylist() for c in ("leaves", "saved", "rank"))
    sums: list[tuple[int, int]] = [(0, 0)] * len(ranks)
    for _, chain in _chains(arcs):
        left, tokens = ranks[chain[0]]["leaves"], ranks[chain[0]]["saved"]
        for i in chain:
            sums[i] = (left, tokens)
            left, tokens = left - leaves[i], tokens - saved[i]
    return pa.table([arcs.column("arc"), *(pa.array(c, pa.int64()) for c in zip(*sums))], ["arc", "leaves", "saved"])


def _tour_sums(arcs: DataFrame) -> DataFrame:
    """``arc`` and the sums of ``leaves`` and ``saved`` from it to the end of the list that ``next`` links."""
    block = F.floor(F.col("arc") / (2 * BLOCK_NODES))
    arcs = _written(arcs, "arcs")
    links = _written(arcs.groupBy(block).applyInArrow(_shorten, "arc long, next long, leaves long, saved long"), "links")
    # Every turn doubles the number of links that each one jumps over.
    while links.where("next is not null").limit(1).count():
        ahead = links.select(F.col("arc").alias("next"), F.col("next").alias("_next"), F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        links = _written(
            links.join(ahead, "next", "left").select(
                "arc", F.col("_next").alias("next"),
                *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")],
            ),
            "links",
        )
    ranked = arcs.join(links.select("arc", F.struct("leaves", "saved").alias("rank")), "arc", "left")
    return ranked.groupBy(block).applyInArrow(_spread, "arc long, leaves long, saved long")


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of a tour around the tree: node n is entered by arc 2n and left by arc 2n + 1.

    Behind the arc into a node comes its first child, behind the arc out of it
    its next sibling. Children are numbered, so that no group of siblings,
    however large, meets in one task.
    """
    children = with_ordinal(
        nodes.where("depth > 0").select("number", "parent_conv_id", "depth", "conv_id"), ["conv_id"], ["parent_conv_id", "depth"], "_place"
    )
    children = _written(children.select("number", F.col("parent_conv_id").alias("_of"), (F.col("depth") - 1).alias("_above"), "_place"), "children")
    following = children.select(F.col("number").alias("_next"), "_of", "_above", (F.col("_place") - 1).alias("_place"))
    siblings = children.join(following, ["_of", "_above", "_place"], "left")
    firsts = children.where("_place = 1").select(F.col("_of").alias("conv_id"), F.col("_above").alias("depth"), F.col("number").alias("_child"))
    families = nodes.join(firsts, ["conv_id", "depth"], "left")
    enter = families.select(
        (F.col("number") * 2).alias("arc"),
        F.coalesce(F.col("_child") * 2, F.col("number") * 2 + 1).alias("next"),
        F.col("_child").isNull().cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
    )
    # Only the last of the siblings leads back to the parent.
    parents = nodes.select(F.col("conv_id").alias("_of"), F.col("depth").alias("_above"), F.col("number").alias("_parent"))
    last = siblings.where("_next is null").join(parents, ["_of", "_above"]).select("number", (F.col("_parent") * 2 + 1).alias("next"))
    leave = siblings.where("_next is not null").select("number", (F.col("_next") * 2).alias("next")).unionByName(last)
    leave = leave.unionByName(nodes.where("depth = 0").select("number", F.lit(None).cast("long").alias("next")))
    nothing = F.lit(0).cast("long")
    return enter.unionByName(leave.select((F.col("number") * 2 + 1).alias("arc"), "next", nothing.alias("leaves"), nothing.alias("saved")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each beginning that conversations share, from the empty one on.

    ``turns`` holds ``conv_id``, a whole number, ``depth`` (1, 2, ... within a
    conversation), ``said`` and ``chars``, as ``numbered_turns`` returns them.
    ``conversations`` may name in ``conv_id`` further conversations that have
    no turns. Returns ``conv_id`` (the lowest of the conversations that begin
    so) and ``depth``, which name the node, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes of the subtree without children),
    ``saved_tokens`` (characters that the subtree's conversations need not
    repeat) and ``ends_sha256`` of the ids of the conversations that end there.

    Turns repeated in a conversation are turns like any other. Null texts are
    for the caller to replace; no conversations give no rows. Other columns are
    not looked at.
    """
    beginnings = _written(_beginnings(turns), "beginnings")
    empty = [F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "_a", "_b")] + [
        F.lit(None).cast("long").alias(c) for c in ("_up_a", "_up_b")
    ]
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    rows = beginnings.unionByName(ids.distinct().select("conv_id", *empty))
    members = rows.groupBy(*_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.first(c).alias(c) for c in ("chars", "_up_a", "_up_b")],
    )
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("_last")).select("conv_id", "_last.*")
    nodes = _written(members.join(_ends(last), _NODE, "left"), "nodes")

    # Only one row for each parent is sought, not one for each child.
    named = nodes.select((F.col("depth") + 1).alias("depth"), F.col("_a").alias("_up_a"), F.col("_b").alias("_up_b"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("depth > 0").groupBy("depth", "_up_a", "_up_b").agg(F.count(F.lit(1)).alias("n_children"))
    counts = children.select((F.col("depth") - 1).alias("depth"), F.col("_up_a").alias("_a"), F.col("_up_b").alias("_b"), "n_children")
    tree = nodes.join(named, ["depth", "_up_a", "_up_b"], "left").join(counts, _NODE, "left").drop("_a", "_b", "_up_a", "_up_b")
    tree = _written(with_ordinal(tree, ["conv_id", "depth"], name="number"), "tree")

    sums = _tour_sums(_tour(tree))
    subtree = sums.groupBy(F.floor(F.col("arc") / 2).alias("number")).agg(
        # What lies between the two arcs of a node: the sum at the first less the sum at the second.
        *[F.sum(F.when(F.col("arc") % 2 == 0, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaves", "saved")]
    )
    return tree.join(subtree, "number").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )

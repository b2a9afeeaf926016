"""Groups of near-duplicate texts by ProbMinHash.

A text is the set of its five-word shingles. One that repeats weighs twice as much
as one that doesn't, however often it does, so that a passage repeated at length
can't hide the rest. Each shingle arrives at random registers as a Poisson
process whose rate is its weight; a register keeps its first arrival. Two texts
share it with a probability that is never below their weighted Jaccard
similarity. Texts that agree in a whole band of registers are compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.llm.components import components
from tenun.llm.wordbytes import SpanHash, find_words, mix, slices
from tenun.plans.output import fresh_path, write_new

SHINGLE_WORDS = 5
#: A pair of similarity 0.8 agrees in no band once in some 40,000 times.
BANDS, BAND_REGISTERS = 20, 4
REGISTERS = BANDS * BAND_REGISTERS
#: The bands by which most copies are linked before the others are looked at.
FIRST_BANDS = 4
#: About as many elements of texts are compared with as many others in one task.
TILE = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of each text's distinct shingles, in that order.

    A text of fewer words is one shingle; one without words is its own bytes.
    """
    words = find_words(data, offsets)
    hashed = SpanHash(data)
    word = hashed(words.start, words.end)
    counts = np.bincount(words.text, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    whole = np.flatnonzero(counts >= SHINGLE_WORDS)
    sizes = counts[whole] - SHINGLE_WORDS + 1
    start = np.repeat(first[whole] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    value = np.zeros(len(start), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        value = mix(value + word[start + i] + _STEP)
    text = np.repeat(whole, sizes)

    short = np.flatnonzero(counts < SHINGLE_WORDS)
    alone = np.where(counts[short] == 0, hashed(offsets[short], offsets[short + 1]), np.uint64(0))
    for i in range(SHINGLE_WORDS - 1):
        more = counts[short] > i
        alone[more] = mix(alone[more] + word[first[short[more]] + i] + _STEP)
    text, value = np.concatenate([text, short]), np.concatenate([value, alone])

    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1])))
    return text[new], value[new], np.diff(np.append(new, len(text)))


def first_arrivals(text: np.ndarray, value: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The shingle that arrives first at each register, one row per text.

    Arrivals are drawn up to a time by which a text's registers are likely full,
    and for twice as long where they aren't; later ones can't change a register.
    """
    earliest = np.full(texts * REGISTERS, np.inf)
    arrived = np.zeros(texts * REGISTERS, dtype=np.uint64)
    total = np.maximum(np.bincount(text, weights=weight, minlength=texts), 1e-300)
    until = REGISTERS * (np.log(REGISTERS) + 3) / total
    state = mix(value + _STEP)
    time = _exponential(state) / weight
    waiting = (text, value, weight, state, time)
    while len(waiting[0]):
        later = []
        cells, times, values = [], [], []
        while len(waiting[0]):
            due = waiting[4] <= until[waiting[0]]
            later.append([x[~due] for x in waiting])
            text, value, weight, state, time = (x[due] for x in waiting)
            state = mix(state + _STEP)
            cells.append(text * REGISTERS + (state % np.uint64(REGISTERS)).astype(np.int64))
            times.append(time)
            values.append(value)
            state = mix(state + _STEP)
            waiting = (text, value, weight, state, time + _exponential(state) / weight)
        cell, time, value = np.concatenate(cells), np.concatenate(times), np.concatenate(values)
        # Of several arrivals written to one cell the last stays, so the earliest goes last.
        order = np.argsort(-time, kind="stable")
        order = order[time[order] < earliest[cell[order]]]
        earliest[cell[order]], arrived[cell[order]] = time[order], value[order]
        unfilled = np.isinf(earliest).reshape(texts, REGISTERS).any(axis=1)
        until[unfilled] *= 2
        waiting = tuple(np.concatenate(x) for x in zip(*later, strict=True))
        waiting = tuple(x[unfilled[waiting[0]]] for x in waiting)
    return arrived.reshape(texts, REGISTERS)


def _exponential(state: np.ndarray) -> np.ndarray:
    return -np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)


def weighted(value: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of shingles, and for each of its units the shingle's index and an element.

    Two texts' plain sets of elements are as similar as their weighted shingles.
    """
    weight = np.minimum(count, 2)
    index = np.repeat(np.arange(len(value)), weight)
    unit = np.arange(len(index)) - np.repeat(np.cumsum(weight) - weight, weight)
    element = np.where(unit == 0, value[index], mix(value[index] + unit.astype(np.uint64) * _STEP))
    return weight, index, (element & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _sketch(batches):
    """Per text: a hash of all its shingles and counts, its bands, and its elements with their number."""
    for batch in batches:
        content, bands, kept = [], [], []
        for _, data, offsets in slices(batch["text"]):
            texts = len(offsets) - 1
            text, value, count = shingles(data, offsets)
            weight, index, element = weighted(value, count)
            arrived = first_arrivals(text, value, weight.astype(np.float64), texts).reshape(texts, BANDS, BAND_REGISTERS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (texts, BANDS))
            for i in range(BAND_REGISTERS):
                band = mix(band + arrived[:, :, i] + _STEP)
            bands.append(band.astype(np.int64).ravel())
            cuts = np.searchsorted(text, np.arange(texts))
            content.append(np.add.reduceat(mix(value + mix(count.astype(np.uint64))), cuts).astype(np.int64))
            cuts = np.searchsorted(text[index], np.arange(texts + 1))
            kept += [np.unique(element[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        if content:
            ends = np.arange(len(batch) + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"],
                    batch["id"],
                    pa.array(np.concatenate(content)),
                    pa.ListArray.from_arrays(pa.array(ends * BANDS, pa.int32()), pa.array(np.concatenate(bands))),
                    pa.array([len(own) for own in kept], pa.int64()),
                    pa.array([own.tobytes() for own in kept], pa.binary()),
                ],
                ["key", "id", "content", "bands", "size", "elements"],
            )


def spanning_links(sets: list[np.ndarray], classes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that tie together all sets which similar pairs and ``classes`` connect.

    A set that has been reached is not compared with other reached ones, so a
    group of copies takes few comparisons.
    """
    sizes = np.array([len(own) for own in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    ends = np.cumsum(sizes)
    marked = np.zeros(len(code), dtype=bool)
    waiting = np.ones(len(sets), dtype=bool)
    open_owner, open_code = owner, code
    links = []
    while waiting.any():
        reached = np.flatnonzero(classes == classes[np.argmax(waiting)])
        queue = []
        while len(reached) or queue:
            if len(reached):
                waiting[reached] = False
                queue.extend(reached.tolist())
                still = waiting[open_owner]
                open_owner, open_code = open_owner[still], open_code[still]
            if not len(open_owner):
                return links
            one = queue.pop()
            own = code[ends[one] - sizes[one] : ends[one]]
            marked[own] = True
            both = np.bincount(open_owner[marked[open_code]], minlength=len(sets))
            marked[own] = False
            similar = np.flatnonzero(waiting & (both / (sizes + sizes[one] - both) >= similarity))
            links += [(one, other) for other in similar.tolist()]
            reached = np.flatnonzero(waiting & np.isin(classes, classes[similar])) if len(similar) else similar
    return links


def near_duplicates(docs: DataFrame, key: str, text: Column, similarity: float = 0.8) -> DataFrame:
    """``key`` and ``class_id``, the lowest key of all texts linked to it, for every row.

    Texts are linked if their weighted shingles have a Jaccard similarity of
    ``similarity`` or more; case and punctuation don't count. Links chain. Null
    is an empty text, and empty texts are copies of each other. ``key`` is an
    integer that may repeat or be null; ``class_id`` is null if no linked row has
    a key.
    """
    spark = docs.sparkSession

    def saved(df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_new(df, fresh_path(spark, "near_duplicates")))

    # Rows are told apart by numbers of their own, which are written with the sketches.
    rows = docs.select(
        F.col(key).cast("long").alias("key"), F.monotonically_increasing_id().alias("id"), F.lower(F.coalesce(text, F.lit(""))).alias("text")
    )
    sketches = saved(rows.mapInArrow(_sketch, "key long, id long, content long, bands array<long>, size long, elements binary"))
    # From here on copies count once, as the one with the lowest number.
    alike = [F.min("id").alias("id"), F.min("key").alias("key"), F.first("size").alias("size"), F.first("bands").alias("bands")]
    texts = saved(sketches.groupBy("content").agg(*alike))
    entries = texts.select("id", "size", F.posexplode("bands").alias("number", "band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("_texts")).where("_texts > 1").select("band")
    # Sizes of similar texts are on the same step of this width or on neighbouring ones.
    step = F.floor(F.log("size") / (-math.log(min(similarity, 0.99)) * 1.0001))
    entries = entries.join(shared, "band").select("id", "size", "number", "band", F.explode(F.array(step, step + 1)).alias("step"))
    entries = saved(entries.select("id", "size", "number", F.xxhash64("band", "step").alias("group")))
    # Never broadcast: both sides grow with the corpus.
    elements = saved(sketches.select("id", "elements").join(entries.select("id").distinct().hint("merge"), "id", "left_semi"))

    first = entries.where(F.col("number") < FIRST_BANDS).withColumn("class", F.col("id"))
    found = saved(_links(_tiles(first), elements, similarity))
    classes = saved(components(found)).withColumnRenamed("node", "id")
    # What is linked by now need not be compared again, which keeps large groups of copies small.
    named = entries.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    found = found.unionByName(saved(_links(_crossed_tiles(saved(named)), elements, similarity)))
    classes = saved(components(found)).withColumnRenamed("node", "id")

    merged = texts.select("content", "id", "key").join(classes, "id", "left")
    merged = merged.select("content", "key", F.coalesce("component", "id").alias("class"))
    lowest = merged.groupBy("class").agg(F.min("key").alias("class_id"))
    merged = merged.join(lowest, "class").select("content", "class_id")
    return sketches.select(F.col("key").alias(key), "content").join(merged, "content").select(key, "class_id")


def _groups(entries: DataFrame) -> DataFrame:
    """Groups of several classes, with the sizes of the largest class and of the rest; equal groups once."""
    total, texts, mark = F.sum("size").alias("total"), F.count("*").alias("texts"), F.bit_xor(F.xxhash64("id")).alias("mark")
    classes = entries.groupBy("group", "class").agg(total, texts, mark)
    groups = classes.groupBy("group").agg(
        F.count("*").alias("classes"),
        F.sum("total").alias("total"),
        F.sum("texts").alias("texts"),
        F.bit_xor("mark").alias("mark"),
        F.max(F.struct("total", "texts", "class")).alias("main"),
    )
    once = groups.where("classes > 1").groupBy("mark", "total", "texts").agg(F.min(F.struct("group", "main")).alias("kept"))
    return once.select("kept.group", F.col("kept.main.class").alias("main"), *[
        F.greatest(F.lit(1), F.least(number, F.ceil(size / TILE))).cast("int").alias(name)
        for name, number, size in (
            ("tiles", F.col("texts"), F.col("total")),
            ("main_tiles", F.col("kept.main.texts"), F.col("kept.main.total")),
            ("other_tiles", F.col("texts") - F.col("kept.main.texts"), F.col("total") - F.col("kept.main.total")),
        )
    ])


def _tiles(entries: DataFrame) -> DataFrame:
    """The texts of each group dealt into tiles, each to be compared in itself."""
    dealt = entries.join(_groups(entries), "group")
    return dealt.select("id", "class", "group", F.pmod(F.xxhash64("id", "group"), "tiles").alias("low"), F.lit(0).alias("high"))


def _crossed_tiles(entries: DataFrame) -> DataFrame:
    """Pairs of tiles in which each text meets all those of its group, but for pairs within the largest class."""
    dealt = entries.join(_groups(entries), "group")
    deal = F.xxhash64("id", "group")
    is_main = F.col("class") == F.col("main")
    tile = F.when(is_main, F.col("other_tiles") + F.pmod(deal, "main_tiles")).otherwise(F.pmod(deal, "other_tiles"))
    last = F.when(is_main, F.col("other_tiles")).otherwise(F.col("other_tiles") + F.col("main_tiles")) - 1
    dealt = dealt.select("id", "class", "group", tile.alias("tile"), F.explode(F.sequence(F.lit(0), last)).alias("other")).where("tile != other")
    return dealt.select("id", "class", "group", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"))


def _links(tiles: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between similar texts of a tile that are not tied together otherwise."""

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        sets = [np.frombuffer(own.as_buffer(), np.uint32) for own in tile["elements"]]
        pairs = np.array(spanning_links(sets, tile["class"].to_numpy(), similarity), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return tiles.join(elements.hint("merge"), "id").groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")

"""The best documents for each of many short items, in one walk over the documents.

Usual search looks up a query in an index of all documents. Here the items are
few and the documents many, so the items' terms are indexed instead and sent to
every task. Documents stream through that index; each task keeps a heap of the
best documents for each item, and the heaps are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, LongType, StructType

#: Item text indexed at once; more items take further walks over the documents.
INDEX_BYTES = 4 << 20
#: Text split into terms at once.
TEXT_BYTES = 1 << 20

# Terms are runs of ASCII letters, digits and any other characters outside ASCII; only A to Z are lower-cased.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c >= 0x80 else 0x20 for c in range(256)).lower()


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a bounded part at a time."""
    start = 0
    while start < len(text):
        end = start + TEXT_BYTES
        # Up to the next byte that no term holds.
        while end < len(text) and _TERM_BYTES[text[end]] != 0x20:
            end += 1
        yield text[start:end].translate(_TERM_BYTES).split()
        start = end


class ItemIndex:
    """An inverted index over items: which items hold a term, and how often."""

    def __init__(self, items: dict[object, Counter]):
        self.ids = list(items)
        self.numbers: dict[bytes, int] = {}
        held: list[list[tuple[int, int]]] = []
        for place, counts in enumerate(items.values()):
            for term, times in counts.items():
                number = self.numbers.setdefault(term, len(held))
                if number == len(held):
                    held.append([])
                held[number].append((place, times))
        self.first = np.cumsum([0, *map(len, held)])
        flat = np.array([pair for pairs in held for pair in pairs], dtype=np.int64).reshape(-1, 2)
        self.items, self.times = flat[:, 0], flat[:, 1]

    def count(self, text: bytes) -> tuple[int, Counter]:
        """The number of terms of a text, and how often each indexed one occurs, by its number."""
        total, found = 0, Counter()
        for part in terms(text):
            total += len(part)
            found.update(map(self.numbers.get, part))
        found.pop(None, None)
        return total, found

    def score(self, found: Counter, value: np.ndarray) -> np.ndarray:
        """Each item's sum of ``value``, given for the terms of ``found``, once for every time it holds the term."""
        number = np.fromiter(found, dtype=np.int64, count=len(found))
        first, sizes = self.first[number], self.first[number + 1] - self.first[number]
        at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        np.add.at(scores, self.items[at], self.times[at] * np.repeat(value, sizes))
        return scores


def _texts(column: pa.Array) -> Iterator[bytes]:
    for text in column:
        yield text.as_buffer().to_pybytes() if text.is_valid else b""


def _counts(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each indexed term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(index.value.numbers) + 2, dtype=np.int64)
        for batch in batches:
            for text in _texts(batch.column("text")):
                total, found = index.value.count(text)
                held[np.fromiter(found, dtype=np.int64, count=len(found))] += 1
                held[-2:] += (total > 0, total)
        number = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(held[number])], ["number", "held"])

    # One row for each term of the index, whose size is bounded.
    rows = docs.select("text").mapInArrow(count, "number long, held long").groupBy("number").agg(F.sum("held")).collect()
    held = np.zeros(len(index.value.numbers) + 2, dtype=np.int64)
    for number, count_of_docs in rows:
        held[number] = count_of_docs
    return int(held[-2]), int(held[-1]), held[:-2]


def _keep_best(index, documents: int, all_terms: int, held: np.ndarray, k: int, item_type: pa.DataType):
    """Batches of documents to the ``k`` best of them for each item."""
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    no_id = 1 << 63  # behind all others

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.value.ids]
        least = np.ones(len(heaps), dtype=np.int64)  # the lowest score that can still enter a heap
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), _texts(batch.column("text"))):
                total, found = index.value.count(text)
                if not found:
                    continue
                length = 75 + 25 * total * documents // all_terms
                times = np.fromiter(found.values(), dtype=np.int64, count=len(found))
                number = np.fromiter(found, dtype=np.int64, count=len(found))
                value = weight[number] * (1_000_000_000 * times // (1000 * times + 12 * length))
                scores = index.value.score(found, value)
                for place in np.flatnonzero(scores >= least).tolist():
                    entry, heap = (int(scores[place]), -(no_id if doc is None else doc)), heaps[place]
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == k:
                        least[place] = heap[0][0]
        rows = [(item, None if -doc == no_id else -doc, score) for item, heap in zip(index.value.ids, heaps) for score, doc in heap]
        items, docs, scores = zip(*rows) if rows else ((), (), ())
        task = [TaskContext.get().partitionId()] * len(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, item_type), pa.array(docs, pa.int64()), pa.array(scores, pa.int64()), pa.array(task, pa.int64())],
            ["item_id", "doc_id", "score", "task"],
        )

    return best


def best_documents(docs: DataFrame, doc_id: str, text: Column, items: DataFrame, item_id: str, item_text: Column, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for each item, as ``item_id``, ``rank`` from 1 on, ``doc_id`` and ``score``.

    A rare term weighs more, a term that a document repeats counts ever less
    each time, and long documents count less. Terms that an item repeats count
    again. All is computed in whole numbers, so that results do not depend on
    the order of the rows. Equal scores are ranked by ascending ``doc_id``, a
    whole number, with null last. Only documents with a score above 0 are ranked.

    Null and empty texts have no terms; an item without any gives no rows.
    Repeated documents are ranked each for itself. Repeated rows of an item
    count once, and different texts under one ``item_id``, null included, form
    one item. Texts of any length are read a part at a time. Other columns are
    not looked at. Without documents or items there are no rows.
    """
    spark, kind = docs.sparkSession, items.schema[item_id].dataType
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text.cast("string").alias("text"))
    items = items.select(F.col(item_id).alias("id"), F.coalesce(item_text.cast("string"), F.lit("")).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // INDEX_BYTES)
    schema = StructType().add("item_id", kind).add("doc_id", LongType()).add("score", LongType()).add("task", LongType())
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        chosen: dict[object, Counter] = {}
        # A part holds about INDEX_BYTES of text, whatever the number of items.
        for item, content in items.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toLocalIterator():
            counts = chosen.setdefault(item, Counter())
            for some in terms(content.encode()):
                counts.update(some)
        index = spark.sparkContext.broadcast(ItemIndex(chosen))
        documents, all_terms, held = _counts(docs, index)
        if all_terms:
            best = _keep_best(index, documents, all_terms, held, k, to_arrow_type(kind))
            found = found.unionByName(docs.mapInArrow(best, schema))

    def merged(heaps: DataFrame, *group: str | Column) -> DataFrame:
        order = Window.partitionBy("item_id", *group).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # Heaps of many tasks are merged in groups first.
    groups = merged(found, F.floor(F.col("task") / 256)).drop("rank")
    return merged(groups).select("item_id", F.col("rank").cast(IntegerType()).alias("rank"), "doc_id", "score")

"""Passages that occur more than once in a corpus, found to the byte and cut out.

Texts are packed into shards of bounded size. Two equal passages choose the
same seed, a short string inside them, wherever they stand, so only stretches of
passages whose seed occurs twice can repeat. Where a stretch has an equal copy
elsewhere, all its passages repeat; what is left lies around the places where
copies begin to differ. Each shard sorts these by a suffix array; the prefixes
that neighbours share tell which passages are equal. One of each kind is
published as a fingerprint. The sorted fingerprints of all shards meet range by
range, where binary search tells which shards share them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tenun.llm.suffixes import share_prefixes, suffix_array, words_at
from tenun.plans.output import fresh_path, write_new

#: Bytes of text handled at once; a shard holds as many, or one longer text.
SHARD_BYTES = 1 << 20
#: Text whose fingerprints meet in one task: at most one fingerprint for each byte.
RANGE_BYTES = 4 << 20
#: 96 bits: among 10^12 different passages two fingerprints agree with a chance of 1 in 10^5.
FINGERPRINT = 12

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count, base)))


def _hashes(text: np.ndarray, width: int) -> np.ndarray:
    """A hash, above 0, of each run of ``width`` bytes."""
    sums = np.append(np.uint64(0), np.cumsum((text + np.uint64(1)) * _powers(_BASE, len(text) - 1)))
    value = (sums[width:] - sums[:-width]) * _powers(_INVERSE, len(text) - width)
    for _ in range(2):
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value | np.uint64(1)


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or largest of each ``width`` values in a row."""
    fill = np.uint64((1 << 64) - 1 if best is np.minimum else 0)
    blocks = np.append(values, np.full(-len(values) % width, fill)).reshape(-1, width)
    from_left = best.accumulate(blocks, axis=1).ravel()
    from_right = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(from_right[: len(values) - width + 1], from_left[width - 1 : len(values)])


def _pieces(text: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Where each piece begins, its bytes, and which of its passages end inside their own text."""
    for first in range(0, len(text) - length + 1, SHARD_BYTES):
        piece = text[first : first + SHARD_BYTES + length - 1]
        at = np.arange(first, first + len(piece) - length + 1)
        yield first, piece, ends[np.searchsorted(ends, at, side="right")] >= at + length


class Stretches:
    """Neighbouring passages of a shard that share a seed: where each stretch starts, its seed and a hash of all its text.

    A passage's seed is the lowest hash among its strings of half its length.
    """

    def __init__(self, starts: np.ndarray, sizes: np.ndarray, seeds: np.ndarray, covers: np.ndarray):
        self.starts, self.sizes, self.seeds, self.covers = starts, sizes, seeds, covers

    @classmethod
    def read(cls, shard: dict) -> Stretches:
        return cls(*(np.frombuffer(shard[name], dtype=np.int64) for name in ("starts", "sizes", "seeds", "covers")))

    @classmethod
    def find(cls, text: bytes, ends: np.ndarray, length: int) -> tuple[Stretches, np.ndarray]:
        """The stretches of a text, and the seeds that stand in it twice."""
        width = max(1, length // 2)
        empty = np.zeros(0, dtype=np.uint64)
        starts, sizes, seeds, places, values = [empty], [empty], [empty], [empty], [empty]
        for first, piece, whole in _pieces(np.frombuffer(text, dtype=np.uint8), ends, length):
            value = _hashes(piece, width)
            seed = np.where(whole, _sliding(value, length - width + 1, np.minimum), np.uint64(0))
            change = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
            starts.append(first + change)
            sizes.append(np.diff(np.append(change, len(seed))))
            seeds.append(seed[change])
            edge = np.zeros(length - width, dtype=np.uint64)
            chosen = value == _sliding(np.concatenate([edge, seed, edge]), length - width + 1, np.maximum)
            places.append(first + np.flatnonzero(chosen))
            values.append(value[chosen])
        seeds = np.concatenate(seeds)
        real = seeds != 0  # 0 stands where a text ends too soon
        starts, sizes = (np.concatenate(c).astype(np.int64)[real] for c in (starts, sizes))
        spans = zip(starts.tolist(), (starts + sizes + length - 1).tolist())
        covers = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in spans], dtype=np.uint64)
        # The last bytes of a piece are seen again in the next one.
        _, once = np.unique(np.concatenate(places), return_index=True)
        known, counts = np.unique(np.concatenate(values)[once], return_counts=True)
        return cls(starts, sizes, seeds[real].view(np.int64), covers.view(np.int64)), known[counts > 1].view(np.int64)

    def named(self, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each seed once, the text around it, and whether that differs or repeats inside."""
        order = np.lexsort((self.covers, self.seeds))
        seeds, covers = self.seeds[order], self.covers[order]
        first = np.flatnonzero(np.append(True, seeds[1:] != seeds[:-1])[: len(seeds)])
        last = np.append(first[1:], len(seeds))[: len(first)] - 1
        # A seed that stands twice in a single stretch: its passages may repeat within it.
        loops = np.isin(seeds[first], twice) & (first == last)
        return seeds[first], covers[first], (covers[first] != covers[last]) | loops

    def resolve(self, shard: dict) -> tuple[np.ndarray, np.ndarray]:
        """Which stretches repeat as a whole, and which must be searched passage by passage."""
        listed = {name: np.array(shard[name] or [], dtype=np.int64) for name in ("alike", "mixed", "leading", "led")}
        order = np.lexsort((self.covers, self.seeds))
        same = (self.seeds[order[1:]] == self.seeds[order[:-1]]) & (self.covers[order[1:]] == self.covers[order[:-1]])
        later, again = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
        later[order[1:]] = same
        again[order[:-1]] = same
        led = np.isin(self.covers, listed["led"])
        whole = later | again | led | np.isin(self.covers, listed["leading"]) | np.isin(self.seeds, listed["alike"])
        # Of equal stretches one is searched, for the sake of others that share only a part of it.
        return whole, np.isin(self.seeds, listed["mixed"]) & ~later & ~led


def _passages(shard: dict, found: Stretches, searched: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of a shard: starts of the searched passages, the kind of each, and the kinds' sorted fingerprints."""
    text = np.frombuffer(shard["text"], dtype=np.uint8)
    first, last = found.starts[searched], (found.starts + found.sizes)[searched]
    # A stretch never runs over the end of a piece, so neither does a group of them.
    for piece in np.split(np.arange(len(first)), np.flatnonzero(np.diff(first // SHARD_BYTES)) + 1):
        if not len(piece):
            continue
        starts = np.concatenate([np.arange(a, b) for a, b in zip(first[piece], last[piece])])
        # Only the bytes of these passages are sorted; gaps between them are left out.
        breaks = np.flatnonzero(np.diff(starts) >= length) + 1
        groups = np.split(starts, breaks)
        sizes = np.array([g[-1] + length - g[0] for g in groups])
        part = np.concatenate([text[g[0] : g[-1] + length] for g in groups])
        shift = np.array([g[0] for g in groups]) - np.cumsum(np.append(0, sizes[:-1]))
        local = starts - np.repeat(shift, [len(g) for g in groups])

        words = words_at(part)
        order = suffix_array(words)
        kinds = np.empty(len(part), dtype=np.int64)
        kinds[order] = np.cumsum(~share_prefixes(words, order, length))
        _, example, kind = np.unique(kinds[local], return_index=True, return_inverse=True)
        data = part.tobytes()
        prints = np.frombuffer(
            b"".join(xxhash.xxh3_128_digest(data[at : at + length])[:FINGERPRINT] for at in local[example].tolist()),
            dtype=f"S{FINGERPRINT}",
        )
        sort = np.argsort(prints)
        place = np.empty(len(sort), dtype=np.int64)
        place[sort] = np.arange(len(sort))
        yield starts, place[kind], prints[sort]


def _borders(prints: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of fingerprints begins among the sorted ``prints``, and their end."""
    firsts = [-(-(i << 32) // ranges) for i in range(1, ranges)]
    firsts = np.array([x.to_bytes(4, "big") for x in firsts], dtype=prints.dtype)
    return np.concatenate([[0], np.searchsorted(prints, firsts), [len(prints)]])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def _pack(length: int, id_type: pa.DataType):
    """Batches of texts to shards."""

    def shard(number: int, ids: list, texts: list[bytes]) -> pa.RecordBatch:
        data = b"".join(texts)
        ends = np.cumsum([len(t) for t in texts])
        found, twice = Stretches.find(data, ends, length)
        numbers = [found.starts, found.sizes, found.seeds, found.covers, twice]
        columns = [
            pa.array([(TaskContext.get().partitionId() << 32) + number], pa.int64()),
            pa.array([ids], pa.list_(id_type)),
            pa.array([ends.tolist()], pa.list_(pa.int64())),
            *(pa.array([c], pa.binary()) for c in [pa.compress(data, "zstd", asbytes=True), *(n.tobytes() for n in numbers)]),
        ]
        return pa.RecordBatch.from_arrays(columns, ["shard", "ids", "ends", "text", "starts", "sizes", "seeds", "covers", "twice"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, ids, texts = 0, 0, [], []
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                text = b"" if not text.is_valid else text.as_buffer().to_pybytes()
                if texts and size + len(text) > SHARD_BYTES:
                    yield shard(number, ids, texts)
                    number, size, ids, texts = number + 1, 0, [], []
                size += len(text)
                ids.append(key)
                texts.append(text)
        if texts:
            yield shard(number, ids, texts)

    return pack


def _opened(rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        size = row["ends"][-1]
        yield row | {"text": pa.decompress(row["text"], size, "zstd", asbytes=True) if size else b""}


def _name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards to their seeds, with the text around each; null if that differs within the shard."""
    for shard in _rows(batches):
        seeds, covers, mixed = Stretches.read(shard).named(np.frombuffer(shard["twice"], dtype=np.int64))
        columns = [pa.array(np.full(len(seeds), shard["shard"])), pa.array(seeds), pa.array(covers, mask=mixed)]
        yield pa.RecordBatch.from_arrays(columns, ["shard", "seed", "cover"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards to their different stretches around mixed seeds."""
    for shard in _rows(batches):
        found = Stretches.read(shard)
        hit = np.isin(found.seeds, np.array(shard["mixed"] or [], dtype=np.int64))
        pairs = np.unique(np.stack([found.seeds[hit], found.covers[hit]]), axis=1)
        columns = [pa.array(np.full(pairs.shape[1], shard["shard"])), pa.array(pairs[0]), pa.array(pairs[1])]
        yield pa.RecordBatch.from_arrays(columns, ["shard", "seed", "cover"])


def _publish(length: int, ranges: int):
    """Shards to their fingerprints, cut into ranges."""

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _opened(r for r in _rows(batches) if r["mixed"]):
            found = Stretches.read(shard)
            for piece, (_, _, prints) in enumerate(_passages(shard, found, found.resolve(shard)[1], length)):
                border = _borders(prints, ranges)
                filled = np.flatnonzero(np.diff(border))
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(filled, pa.int64()),
                    "shard": pa.array([shard["shard"]] * len(filled), pa.int64()),
                    "piece": pa.array([piece] * len(filled), pa.int64()),
                    "prints": pa.array([prints[border[i] : border[i + 1]].tobytes() for i in filled], pa.binary()),
                })

    return publish


def _merge(table: pa.Table) -> pa.Table:
    """For each run of a range, a bit for every fingerprint: whether another run has it too."""
    runs = [np.frombuffer(run.as_buffer(), dtype=f"S{FINGERPRINT}") for run in table.column("prints")]
    merged = np.sort(np.concatenate(runs))
    shared = np.append(np.unique(merged[1:][merged[1:] == merged[:-1]]), b"\xff" * FINGERPRINT)
    bits = [np.packbits(shared[np.minimum(np.searchsorted(shared, run), len(shared) - 1)] == run).tobytes() for run in runs]
    return table.drop_columns("prints").append_column("bits", pa.array(bits, pa.binary()))


def _cut(length: int, ranges: int, id_type: pa.DataType):
    """Shards and their shared fingerprints to one row for each text."""

    def repeated(shard: dict) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of repeated passages start and end."""
        bits = {(row["piece"], row["range"]): row["bits"] for row in shard["shared"] or []}
        found = Stretches.read(shard)
        whole, searched = found.resolve(shard)
        first, last = [found.starts[whole]], [(found.starts + found.sizes)[whole]]
        for piece, (starts, kind, prints) in enumerate(_passages(shard, found, searched, length)):
            border = _borders(prints, ranges)
            again = np.bincount(kind, minlength=len(prints)) > 1
            for i in np.flatnonzero(np.diff(border)):
                size = border[i + 1] - border[i]
                flags = np.unpackbits(np.frombuffer(bits[piece, i], dtype=np.uint8), count=size)
                again[border[i] : border[i + 1]] |= flags.astype(bool)
            starts = starts[again[kind]]
            new = np.append(True, np.diff(starts) > 1)[: len(starts)]
            first.append(starts[new])
            last.append(starts[np.append(new[1:], True)[: len(starts)]] + 1)
        first, last = np.concatenate(first), np.concatenate(last) + length - 1
        order = np.argsort(first)
        return first[order], last[order]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _opened(_rows(batches)):
            text, ends = shard["text"], np.array(shard["ends"])
            first, last = repeated(shard)
            owner = np.searchsorted(ends, first, side="right")
            last = np.maximum.accumulate(last)
            new = np.flatnonzero(np.append(True, (first[1:] > last[:-1]) | (np.diff(owner) > 0))[: len(first)])
            first, last = first[new], last[np.append(new[1:] - 1, len(last) - 1)[: len(new)]]
            border = np.searchsorted(owner[new], np.arange(len(ends) + 1))
            rows = {"id": shard["ids"], "n_bytes": [], "spans": [], "kept": []}
            for i, (begin, end) in enumerate(zip([0, *ends[:-1].tolist()], ends.tolist())):
                spans = list(zip(first[border[i] : border[i + 1]].tolist(), last[border[i] : border[i + 1]].tolist()))
                edges = [begin, *[x for span in spans for x in span], end]
                rows["n_bytes"].append(end - begin)
                rows["spans"].append([{"start": a - begin, "end": b - begin} for a, b in spans])
                rows["kept"].append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            types = [id_type, pa.int64(), span, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows.values(), types)], list(rows))

    return cut


def _listed(condition: str, value: str, name: str) -> Column:
    return F.collect_list(F.when(F.expr(condition), F.col(value))).alias(name)


def without_repeats(df: DataFrame, key: str, text: Column, length: int = 400) -> DataFrame:
    """Cut every passage of ``length`` bytes out of ``text`` that starts anywhere else too, in any row.

    Returns for each row its ``id`` (the value of ``key``, null included),
    ``n_bytes`` of UTF-8, the removed ``spans`` (byte positions ``start`` and
    ``end``, in order, never touching) and the bytes ``kept``, which may begin
    or end inside a character. Passages are judged on the texts as given, so no
    copy is spared; they may overlap and never run from one text into the next.

    A null text counts as empty, and one shorter than ``length`` is kept whole.
    Repeated rows are copies like any other, also under the same id, and every
    row gives one. A text of any length is handled a piece at a time. Other
    columns are not looked at, and an empty table gives none.
    """
    spark, kind = df.sparkSession, df.schema[key].dataType
    id_type = to_arrow_type(kind)
    packed = StructType([StructField("shard", LongType()), StructField("ids", ArrayType(kind))])
    packed = packed.add("ends", ArrayType(LongType()))
    for name in ("text", "starts", "sizes", "seeds", "covers", "twice"):
        packed = packed.add(name, BinaryType())
    shards = df.select(F.col(key).alias("id"), text.cast("string").alias("text")).mapInArrow(_pack(length, id_type), packed)
    # Written, so that a shard holds the same texts whenever it is read.
    shards = spark.read.schema(packed).parquet(write_new(shards, fresh_path(spark, "corpus", "shards")))
    size = shards.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    ranges = -(-size // RANGE_BYTES) or 1

    # Each shard names a seed once, so that none fills a task, however common it is.
    same_seed = Window.partitionBy("seed")
    mixed = (F.count("cover").over(same_seed) < F.count(F.lit(1)).over(same_seed)) | (
        F.min("cover").over(same_seed) != F.max("cover").over(same_seed)
    )
    numbers = ["shard", "starts", "sizes", "seeds", "covers"]
    seeds = shards.select(*numbers, "twice").mapInArrow(_name, "shard long, seed long, cover long")
    seeds = seeds.withColumns({"mixed": F.coalesce(mixed, F.lit(True)), "times": F.count(F.lit(1)).over(same_seed)})
    seeds = seeds.where("mixed or times > 1").groupBy("shard").agg(_listed("mixed", "seed", "mixed"), _listed("not mixed", "seed", "alike"))
    seeds = spark.read.parquet(write_new(seeds, fresh_path(spark, "corpus", "seeds")))

    same_cover = Window.partitionBy("seed", "cover")
    covers = shards.select(*numbers).join(seeds.select("shard", "mixed"), "shard").mapInArrow(_compare, "shard long, seed long, cover long")
    covers = covers.withColumns({"leads": F.min("shard").over(same_cover) == F.col("shard"), "times": F.count(F.lit(1)).over(same_cover)})
    covers = covers.where("times > 1").groupBy("shard").agg(_listed("leads", "cover", "leading"), _listed("not leads", "cover", "led"))
    marks = seeds.join(covers, "shard", "left")
    marked = shards.drop("twice").join(spark.read.parquet(write_new(marks, fresh_path(spark, "corpus", "marks"))), "shard", "left")

    runs = marked.mapInArrow(_publish(length, ranges), "range long, shard long, piece long, prints binary")
    shared = runs.groupBy("range").applyInArrow(_merge, "range long, shard long, piece long, bits binary")
    shared = shared.groupBy("shard").agg(F.collect_list(F.struct("piece", "range", "bits")).alias("shared"))
    spans = ArrayType(StructType().add("start", LongType()).add("end", LongType()))
    result = StructType([StructField("id", kind), StructField("n_bytes", LongType())])
    result = result.add("spans", spans).add("kept", BinaryType())
    return marked.join(shared, "shard", "left").mapInArrow(_cut(length, ranges, id_type), result)

"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic examples carry a label; nothing is known to be clean. The classifier
is linear over how dense some word beginnings are in a text, and it is trained
by non-negative positive-unlabelled risk: the share of toxic text (the class
prior) corrects the unlabelled part, and that part is not allowed below zero.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.llm.wordbytes import SpanHash, find_words, slices

#: A word counts by its first 4, 5, 6 and 7 bytes and as a whole.
PREFIX_BYTES = (4, 5, 6, 7)
FEATURE_BITS = 18


class ToxicityModel(NamedTuple):
    features: np.ndarray  # ascending ids of hashed word beginnings
    weights: np.ndarray  # one for each feature, then the bias


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 3000,
    max_unlabelled: int = 6000,
    max_features: int = 500,
) -> ToxicityModel:
    """Train on texts of ``docs``: those that ``labels`` marks ``toxic`` = 1, and any others unlabelled.

    The fit reads at most ``max_toxic`` toxic and ``max_unlabelled`` unlabelled
    texts, the lowest by a hash of ``doc_id``, so it does not change from run to
    run. The class prior is the toxic share of ``labels``. Without a toxic
    example that has a text, the model scores every text 0.
    """
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    drawn = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1").select("doc_id").distinct().orderBy(drawn, "doc_id").limit(max_toxic)
    unlabelled = docs.select("doc_id").orderBy(drawn, "doc_id").limit(max_unlabelled)
    sample = toxic.withColumn("is_toxic", F.lit(True)).unionByName(unlabelled.withColumn("is_toxic", F.lit(False)))
    # At most max_toxic + max_unlabelled ids, so the sample is small enough to broadcast.
    texts = (
        docs.where("text is not null")
        .select("doc_id", F.lower("text").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .select("is_toxic", "text")
    )
    # Only counts per feature come here first, and then no other features than the chosen ones.
    uses = texts.mapInArrow(_count_uses, "feature int, toxic long, rest long, texts long, toxic_texts long")
    totals = uses.groupBy("feature").agg(*[F.sum(c).alias(c) for c in uses.columns[1:]]).toPandas()
    texts_seen = totals[totals["feature"] < 0]
    n_toxic = int(texts_seen["toxic_texts"].sum())
    n_rest = int(texts_seen["texts"].sum()) - n_toxic
    if not n_toxic or not n_rest:
        return ToxicityModel(np.zeros(0, np.int64), np.array([-np.inf]))
    chosen = _choose(totals[totals["feature"] >= 0], n_toxic, n_rest, max_features)

    def densities(batches):
        for batch in batches:
            table = np.zeros((len(batch), len(chosen)), dtype=np.float32)
            for first, text, feature, density in _densities(batch["text"], chosen):
                table[first + text, np.searchsorted(chosen, feature)] = density
            rows = pa.array([row.tobytes() for row in table], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["is_toxic"], rows], ["is_toxic", "densities"])

    rows = texts.mapInArrow(densities, "is_toxic boolean, densities binary").toArrow()
    table = np.ones((len(rows), len(chosen) + 1), dtype=np.float32)
    for row, own in zip(table, rows["densities"], strict=True):
        row[:-1] = np.frombuffer(own.as_buffer(), np.float32)
    is_toxic = rows["is_toxic"].to_numpy().astype(bool)
    return ToxicityModel(chosen, _train(table[is_toxic], table[~is_toxic], prior))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each whole text, higher if toxic is likelier; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), model.weights[-1])
        for first, where, features, densities in _densities(texts, model.features):
            found = np.searchsorted(model.features, features)
            scores[first:] += np.bincount(
                where, weights=model.weights[found] * densities, minlength=len(scores) - first
            )
        return pa.array(_sigmoid(scores))

    return score(F.lower(F.coalesce(text, F.lit(""))))


def _densities(texts: pa.Array, wanted: np.ndarray | None = None):
    """Per slice: (first text, text index, feature, log density), one entry for each text and feature."""
    for first, data, offsets in slices(texts):
        words = find_words(data, offsets)
        hashed = SpanHash(data)
        keys = []
        for length in (*PREFIX_BYTES, None):
            end = words.end if length is None else np.minimum(words.start + length, words.end)
            feature = (hashed(words.start, end) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            text = words.text
            if wanted is not None:
                keep = _member(feature, wanted)
                feature, text = feature[keep], text[keep]
            keys.append(text << FEATURE_BITS | feature)
        key, count = np.unique(np.concatenate(keys), return_counts=True)
        text = key >> FEATURE_BITS
        length = np.bincount(words.text, minlength=len(offsets))[text]
        # Uses per hundred words; the floor keeps one word of a very short text from deciding alone.
        yield first, text, key & ((1 << FEATURE_BITS) - 1), np.log1p(100 * count / np.maximum(length, 20))


def _member(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    if not len(wanted):
        return np.zeros(len(values), dtype=bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _count_uses(batches):
    """Toxic and other texts with each feature; the texts themselves are counted under feature -1."""
    seen, texts = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int64), np.zeros(2, dtype=np.int64)
    for batch in batches:
        toxic = batch["is_toxic"].to_numpy(zero_copy_only=False).astype(bool)
        texts += [len(toxic), toxic.sum()]
        for first, text, feature, _ in _densities(batch["text"]):
            own = toxic[first + text]
            seen[0] += np.bincount(feature[own], minlength=1 << FEATURE_BITS)
            seen[1] += np.bincount(feature[~own], minlength=1 << FEATURE_BITS)
    used = np.flatnonzero(seen.any(axis=0))
    none = np.zeros(len(used), dtype=np.int64)
    columns = [np.append(used, -1).astype(np.int32), *(np.append(s[used], 0) for s in seen), *(np.append(none, n) for n in texts)]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["feature", "toxic", "rest", "texts", "toxic_texts"])


def _choose(totals, n_toxic: int, n_rest: int, max_features: int) -> np.ndarray:
    """Features that are most surely commoner in toxic texts, ascending."""
    totals = totals.sort_values("feature")
    in_toxic, in_rest = totals["toxic"].to_numpy(), totals["rest"].to_numpy()
    lift = (in_toxic / n_toxic - in_rest / n_rest) / np.sqrt((in_rest + 1) / n_rest / n_toxic)
    lift[in_toxic < min(5, n_toxic)] = 0
    best = np.argsort(-lift, kind="stable")[:max_features]
    return np.sort(totals["feature"].to_numpy(np.int64)[best[lift[best] > 0]])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))


def _train(toxic: np.ndarray, rest: np.ndarray, prior: float, steps=400, rate=0.05, ridge=1e-4) -> np.ndarray:
    n_toxic, n_rest = len(toxic), len(rest)
    weights = np.zeros(toxic.shape[1])
    weights[-1] = -2
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        p_toxic, p_rest = _sigmoid(toxic @ weights), _sigmoid(rest @ weights)
        # Risk of calling unlabelled text toxic, less what its hidden toxic part adds.
        clean_risk = -np.log1p(-p_rest + 1e-9).mean() + prior * np.log1p(-p_toxic + 1e-9).mean()
        clean_slope = p_rest @ rest / n_rest - prior * (p_toxic @ toxic) / n_toxic
        toxic_slope = -prior * ((1 - p_toxic) @ toxic) / n_toxic
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        slope[:-1] += ridge * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights

"""Languages of each text and their shares, by expectation-maximisation.

Every word has a likelihood under each language, from byte trigrams. For each
text, expectation-maximisation finds the language shares under which its words
are likeliest. A further language joins the set only if it raises the
likelihood by more than its penalty, so a few odd words add no language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.llm.wordbytes import find_words, slices

UNDETERMINED = "und"
#: Bytes fall into 64 classes: 0 separators, 1-26 letters, 27 digits, 28-63 non-ASCII.
_CLASS = np.zeros(256, dtype=np.int32)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = np.arange(1, 27)
_CLASS[48:58] = 27
_CLASS[128:] = 28 + np.arange(128) % 64 % 36
GRAMS = 1 << 18


class LanguageModel(NamedTuple):
    names: list[str]
    log_likelihood: np.ndarray  # one row per trigram, one column per language


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Count the trigrams of every text whose ``lang`` is known, in all of ``docs``.

    At most one count per language and trigram reaches the driver, however many
    texts there are. Rows with a null ``text`` or ``lang`` are left out.
    """
    counts = (
        docs.where("text is not null and lang is not null")
        .select("lang", F.lower("text").alias("text"))
        .mapInArrow(_count_grams, "lang string, gram int, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .toPandas()
    )
    names = sorted(counts["lang"].unique())
    uses = np.zeros((GRAMS, len(names)))
    uses[counts["gram"], np.searchsorted(names, counts["lang"].to_numpy(dtype=object))] = counts["uses"]
    # Unseen trigrams share one use for each trigram that some language has.
    seen = max(1, int(uses.any(axis=1).sum()))
    return LanguageModel(names, np.log((uses + 0.5) / (uses.sum(axis=0) + 0.5 * seen)).astype(np.float32))


def languages(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """Struct of ``lang`` (largest share), ``score`` (that share) and ``langs`` (all shares, largest first).

    A text that is null or has no letter, and any text under a model without
    languages, gets ``und``, score 0 and no shares. Each language after the
    first costs ``penalty`` times the logarithm of the number of words.
    """
    fields = "lang string, score double, langs array<struct<lang: string, share: double>>"
    kind = pa.struct(
        {"lang": pa.string(), "score": pa.float64(), "langs": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))}
    )

    @F.arrow_udf(f"struct<{fields}>")
    def identify(texts: pa.Array) -> pa.Array:
        found = [{"lang": UNDETERMINED, "score": 0.0, "langs": []}] * len(texts)
        for first, data, offsets in slices(texts) if model.names else ():
            text_of, likelihood = _words_under(data, offsets, model)
            texts_here, shares = _mixtures(text_of, likelihood, penalty)
            for text, share in zip(texts_here, shares, strict=True):
                order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
                found[first + text] = {
                    "lang": model.names[order[0]],
                    "score": float(min(1.0, share[order[0]])),
                    "langs": [{"lang": model.names[i], "share": float(share[i])} for i in order],
                }
        return pa.array(found, kind)

    return identify(F.when(text.rlike(r"\p{L}"), F.lower(text)))


def _grams(data: np.ndarray) -> np.ndarray:
    """The trigram centred on each byte; beyond the ends are separators."""
    classes = np.zeros(len(data) + 2, dtype=np.int32)
    classes[1:-1] = _CLASS[data]
    return classes[:-2] << 12 | classes[1:-1] << 6 | classes[2:]


def _count_grams(batches):
    uses: dict[str, np.ndarray] = {}
    for batch in batches:
        codes = batch["lang"].dictionary_encode()
        for lang_code, lang in enumerate(codes.dictionary.to_pylist()):
            total = uses.setdefault(lang, np.zeros(GRAMS, dtype=np.int64))
            own = batch["text"].filter(pa.compute.equal(codes.indices, lang_code))
            for _, data, _ in slices(own):
                grams = _grams(data)
                total += np.bincount(grams[_CLASS[data] > 0], minlength=GRAMS)
    for lang, total in uses.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(total[seen])],
            ["lang", "gram", "uses"],
        )


def _words_under(data, offsets, model) -> tuple[np.ndarray, np.ndarray]:
    """Text index and log-likelihoods of every word."""
    words = find_words(data, offsets)
    if not len(words.start):
        return words.text, np.zeros((0, len(model.names)))
    grams, inside = _grams(data), _CLASS[data] > 0
    before = np.concatenate([[0], np.cumsum(inside)])
    return words.text, np.add.reduceat(model.log_likelihood[grams[inside]], before[words.start], axis=0)


def _mixtures(text_of, log_likelihood, penalty) -> tuple[np.ndarray, np.ndarray]:
    """Texts that have words, and their language shares."""
    if not len(text_of):
        return text_of, log_likelihood
    starts = np.flatnonzero(np.diff(text_of, prepend=-1))
    sizes = np.diff(np.append(starts, len(text_of)))
    peak = log_likelihood.max(axis=1, keepdims=True)
    likelihood = np.exp(log_likelihood - peak)
    single = np.add.reduceat(log_likelihood - peak, starts, axis=0, dtype=np.float64)
    allowed = np.zeros(single.shape, dtype=bool)
    allowed[np.arange(len(starts)), single.argmax(axis=1)] = True
    shares, best = allowed.astype(np.float64), single.max(axis=1)
    open_texts = np.arange(len(starts)) if single.shape[1] > 1 else np.zeros(0, int)
    while len(open_texts):
        # Add the language that explains best what the set so far explains badly, then refit.
        rows = np.concatenate([np.arange(a, a + n) for a, n in zip(starts[open_texts], sizes[open_texts], strict=True)])
        cuts = np.concatenate([[0], np.cumsum(sizes[open_texts])[:-1]])
        own, local = likelihood[rows], np.repeat(np.arange(len(open_texts)), sizes[open_texts])
        now = np.maximum((own * shares[open_texts][local]).sum(axis=1, keepdims=True), 1e-30)
        gain = np.add.reduceat(np.log1p(0.2 * np.minimum(own / now, 1e30)), cuts, axis=0)
        gain[allowed[open_texts]] = -np.inf
        wider = allowed[open_texts].copy()
        wider[np.arange(len(wider)), gain.argmax(axis=1)] = True
        mixed, value = _expectation_maximisation(own, local, cuts, sizes[open_texts], wider)
        better = value - best[open_texts] > penalty * np.log(sizes[open_texts] + 1)
        chosen = open_texts[better]
        allowed[chosen], shares[chosen], best[chosen] = wider[better], mixed[better], value[better]
        open_texts = chosen[~allowed[chosen].all(axis=1)]
    return text_of[starts], shares


def _expectation_maximisation(likelihood, text_of, cuts, sizes, allowed, rounds=6):
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        part = likelihood * shares[text_of]
        total = np.maximum(part.sum(axis=1, keepdims=True), 1e-30)
        shares = np.add.reduceat(part / total, cuts, axis=0) / sizes[:, None]
    total = np.maximum((likelihood * shares[text_of]).sum(axis=1), 1e-30)
    return shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-30), np.add.reduceat(np.log(total), cuts)

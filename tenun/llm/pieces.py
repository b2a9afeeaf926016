"""SentencePiece encoding and decoding with a given vocabulary.

Every text is split into words that begin with the space mark. The words still
to be encoded are sorted, so that walking through them is a depth-first walk
through their trie: a word takes over the forward scores of the prefix that it
shares with the word before, and only its own ending is scored.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Encoded words a task keeps; it starts anew beyond that.
KEPT_WORDS = 600_000
WORDS_AT_ONCE = 200_000


class Vocabulary(NamedTuple):
    ids: dict[str, int]
    scores: dict[str, float]  # of every ending of a piece; minus infinity if it is no piece itself
    spelled: list[bytes]  # UTF-8 of each id; nothing for control pieces
    bytes: list[int]  # ids of the 256 single bytes, or none
    unknown: int
    unknown_score: float


def load_vocabulary(model_file: str, ranked: bool = False) -> Vocabulary:
    """Read the pieces of a SentencePiece model.

    ``ranked`` is for models whose scores are only ranks, as those of byte-pair
    models are. The pieces' probabilities then follow their rank by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    count = model.get_piece_size()
    single = [i for i in range(count) if model.is_byte(i)]
    plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {model.id_to_piece(i): i for i in plain}
    if any(MARK in piece.lstrip(MARK) for piece in ids):
        raise ValueError("the vocabulary has pieces that go on into the next word")
    scores = {piece: model.get_score(i) for piece, i in ids.items()}
    if ranked:
        scores = {piece: -math.log(2 - score) - math.log(math.log(count + 1)) for piece, score in scores.items()}
    spelled = [b""] * count
    for piece, i in ids.items():
        spelled[i] = piece.replace(MARK, " ").encode()
    for value, i in enumerate(single):
        spelled[i] = bytes([value])
    spelled[model.unk_id()] = " ⁇ ".encode()
    unknown_score = min(scores.values(), default=0.0) - 10
    endings = {piece[i:]: -math.inf for piece in ids for i in range(1, len(piece))}
    return Vocabulary(ids, endings | scores, spelled, single, model.unk_id(), unknown_score)


def encode_words(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, tuple[int, ...]]:
    """Ids of the likeliest pieces of every distinct marked word."""
    ids, score_of, unknown_score = vocabulary.ids, vocabulary.scores.get, vocabulary.unknown_score
    best, begin = [0.0], [0]  # for each end of a prefix: its score, and where its last piece begins
    encoded, previous = {}, ""
    for word in sorted(set(words)):
        shared, most = 0, min(len(word), len(previous))
        while shared < most and word[shared] == previous[shared]:
            shared += 1
        del best[shared + 1 :], begin[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            letter = word[end - 1]
            start, top = end - 1, best[end - 1] + (score_of(letter) if letter in ids else unknown_score)
            for first in range(end - 2, -1, -1):
                score = score_of(word[first:end])
                if score is None:
                    break  # no piece ends like this
                if best[first] + score >= top:
                    start, top = first, best[first] + score
            best.append(top)
            begin.append(start)
        found, end = [], len(word)
        while end:
            piece = word[begin[end] : end]
            if piece in ids:
                found.append(ids[piece])
            elif vocabulary.bytes:
                found.extend(vocabulary.bytes[b] for b in reversed(piece.encode()))
            elif not found or found[-1] != vocabulary.unknown:
                found.append(vocabulary.unknown)
            end = begin[end]
        encoded[word] = tuple(reversed(found))
        previous = word
    return encoded


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Array of the ids of each whole text; null stays null and an empty text has none.

    A space goes before the text, as SentencePiece adds it. White space is kept.
    """

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        values, counts = [np.zeros(0, np.int32)], [0]
        waiting: list[list[str]] = []
        words = 0
        for text in texts:
            marked = text.as_py()
            waiting.append(_WORD.findall(MARK + marked.replace(" ", MARK)) if marked else [])
            words += len(waiting[-1])
            if words > WORDS_AT_ONCE:
                finish(waiting, values, counts)
                words = 0
        finish(waiting, values, counts)
        ends = pa.array(np.cumsum(counts), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values)), mask=texts.is_null())

    def finish(waiting: list[list[str]], values: list[np.ndarray], counts: list[int]) -> None:
        """Encode the texts that wait, which share one walk through their new words."""
        if len(known) > KEPT_WORDS:
            known.clear()
        new = encode_words(set(chain.from_iterable(waiting)).difference(known), vocabulary)
        known.update((word, array("i", ids).tobytes()) for word, ids in new.items())
        for words in waiting:
            values.append(np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32))
            counts.append(len(values[-1]))
        waiting.clear()

    known: dict[str, bytes] = {}  # ids as 32-bit numbers
    return run(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of ids; null stays null. Bytes that are no UTF-8 become U+FFFD."""
    spelled = vocabulary.spelled

    @F.arrow_udf("string")
    def run(arrays: pa.Array) -> pa.Array:
        texts = (b"".join(map(spelled.__getitem__, x.values.to_numpy().tolist())) if x.is_valid else None for x in arrays)
        return pa.array([None if x is None else x.decode(errors="replace")[1:] for x in texts], pa.string())

    # Spark joins nested Python functions into one, which would encode every text again to decode it.
    # A condition between them, which changes no value, keeps them apart.
    return run(F.when(ids.isNotNull(), ids))

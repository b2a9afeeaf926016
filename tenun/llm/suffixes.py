"""Suffix arrays and common prefixes of a text held in one numpy array of bytes."""

from __future__ import annotations

import numpy as np

_WORD = 8


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one number, zeros after the end; numbers sort as the bytes do."""
    padded = np.concatenate([text, np.zeros(_WORD, dtype=np.uint8)])
    views = np.lib.stride_tricks.sliding_window_view(padded, _WORD)[: len(text)]
    return np.ascontiguousarray(views).view(">u8").ravel().astype(np.uint64)


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions sorted by the text from them on, given as ``words_at`` returns it.

    Larsson-Sadakane refinement: a rank stands for the first h bytes, and the
    rank h further on doubles what it covers. Only positions that still share
    their rank are sorted again.
    """
    count = len(words)
    order = np.argsort(words)
    ranked = words[order]
    heads = np.append(True, ranked[1:] != ranked[:-1])[:count]
    rank = np.zeros(count + 1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(count), 0)) + 1  # 0 stands for the end of the text
    covered = _WORD
    while True:
        shared = np.flatnonzero(~(heads & np.append(heads[1:], True)[:count]))
        if not len(shared):
            return order
        at = order[shared]
        key = (rank[at].astype(np.uint64) << np.uint64(32)) | rank[np.minimum(at + covered, count)].astype(np.uint64)
        sort = np.argsort(key)
        order[shared], key = at[sort], key[sort]
        new = np.append(True, key[1:] != key[:-1])
        heads[shared] = new
        rank[order[shared]] = np.maximum.accumulate(np.where(new, shared, 0)) + 1
        covered *= 2


def share_prefixes(words: np.ndarray, order: np.ndarray, length: int, lane: int = 64) -> np.ndarray:
    """Whether each entry of ``order`` shares ``length`` bytes, eight or more, with the one before it.

    Kasai's rule: one position further on, at most one byte of the common
    prefix is lost, so comparing goes on where it stopped, eight bytes at a
    time. The text is walked in lanes of ``lane`` positions, all together.
    """
    count = len(order)
    before = np.full(count, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    # No prefix may run over the end of the text.
    before[np.maximum(before, np.arange(count)) > count - length] = -1
    shares = np.zeros(count, dtype=bool)
    starts = np.arange(0, count, lane)
    known = np.zeros(len(starts), dtype=np.int64)
    for step in range(min(lane, count)):
        at = starts[starts + step < count] + step
        other = before[at]
        known = np.where(other < 0, 0, np.maximum(known[: len(at)] - 1, 0))
        going = np.flatnonzero(other >= 0)
        while len(going):
            offset = np.minimum(known[going], length - _WORD)
            going = going[words[at[going] + offset] == words[other[going] + offset]]
            known[going] = np.minimum(known[going] + _WORD, length)
            going = going[known[going] < length]
        shares[at] = known == length
    return shares[order]

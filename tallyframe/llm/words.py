"""Words of a batch of texts as numpy arrays.

Word classes that only name ASCII exceptions can be read off the UTF-8 bytes:
every byte of a non-ASCII character is 128 or more. A batch of texts is
therefore cut into words and hashed byte-wise, without a Python object per
word.

Hashes are 64-bit polynomials over a table of random byte values, mixed at the
end, so two different words or word sequences share one with a chance near
2**-64.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_P = 0x9E3779B97F4A7C15
_P_INVERSE = pow(_P, -1, 2**64)
_Q = 0xD6E8FEB86659FD93
_CHUNK = 1 << 19


def _powers(base: int) -> np.ndarray:
    steps = np.full(_CHUNK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_P), _powers(_P_INVERSE)

#: Bytes that words are made of: everything but white space.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that words are made of: ASCII letters and digits, and all of non-ASCII characters.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of texts 0..n-1: those of text i are ``first[i]:first[i + 1]``.

    ``begin`` and ``end`` are byte offsets into ``data``, the texts' UTF-8
    bytes one after the other; text i starts at ``text_begin[i]``.
    """

    data: np.ndarray
    text_begin: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and the last ends; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Cut every text into maximal runs of ``word_bytes``; with ``lower``, A-Z count as a-z."""
    data, text_begin = utf8(texts)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = word_bytes[data]
    change = np.diff(inside)
    inside = inside[1:-1].astype(bool)
    cuts = text_begin[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if len(cuts):
        cuts = np.unique(cuts)
        begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
    first = np.searchsorted(begin, text_begin)
    return Words(data, text_begin, first, begin, end, _hashes(data, begin, end, word_bytes, lower))


def _hashes(data, begin, end, word_bytes, lower) -> np.ndarray:
    value = np.where(word_bytes, _BYTE[LOWER] if lower else _BYTE, np.uint64(0))
    out = np.zeros(len(begin), np.uint64)
    for low in range(0, len(data), _CHUNK):
        a, b = np.searchsorted(end, low, "right"), np.searchsorted(begin, low + _CHUNK)
        if a == b:
            continue
        terms = value[data[low: low + _CHUNK]]
        terms *= _POWERS[: len(terms)]
        at = np.maximum(begin[a:b] - low, 0)
        sums = np.add.reduceat(terms, at) * _INVERSES[at]
        if begin[a] < low:  # the rest of a word that began in an earlier chunk
            sums[:1] *= np.uint64(pow(_P, int(low - begin[a]), 2**64))
        out[a:b] += sums
    return mix(out)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, across text ends too; combines runs of doubled length."""
    total = max(0, len(hashes) - size + 1)
    out, done, run, length = np.zeros(total, np.uint64), 0, hashes, 1
    while True:
        if size & length:
            out += run[done: done + total] * np.uint64(pow(_Q, done, 2**64))
            done += length
        if done == size or not total:
            return mix(out)
        run = run[: len(run) - length] + run[length:] * np.uint64(pow(_Q, length, 2**64))
        length *= 2


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Indices of the words at which a run of ``size`` words of one text starts."""
    at = np.arange(max(0, len(words.hash) - size + 1))
    return at[at + size <= np.repeat(words.first[1:], np.diff(words.first))[: len(at)]]


def in_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 2 << 20):
    """The batch in slices of about ``max_bytes`` of text (one longer text stays whole), to bound working memory."""
    sizes = np.diff(utf8(batch.column(column))[1])
    part = np.cumsum(sizes) // max_bytes
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    for low, high in zip(cuts, [*cuts[1:], len(sizes)]):
        yield batch.slice(low, high - low)

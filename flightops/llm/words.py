"""Vectorised word splitting and hashing of Arrow text columns.

A batch of texts is handled as one byte buffer: words are maximal runs of word
bytes inside one text, found and hashed with array operations.  Buffers are cut
into pieces of a few megabytes at text boundaries, so memory stays bounded by
that size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(WHITE_SPACE)] = False
RAW = np.arange(256, dtype=np.uint8)
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_MULTIPLIER = 0xD6E8FEB86659FD93


class Words(NamedTuple):
    """Words of a run of texts: ``starts``/``ends`` index into ``data``, and the
    words of text ``i`` are numbers ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def powers(multiplier: int, n: int) -> np.ndarray:
    """1, m, m^2, ... modulo 2^64."""
    out = np.full(max(n, 1), multiplier, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, text offsets)`` for runs of texts of about ``limit``
    bytes.  A null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(texts))
        cut = offsets[row:end + 1]
        yield row, data[cut[0]:cut[-1]], cut - cut[0]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = IS_WORD) -> Words:
    """Find the words of the texts that ``offsets`` delimit in ``data``."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    # A word also begins at the first byte of a text and stops at its last.
    edges = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[edges] = inside[edges]
    lasts = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    stops[lasts] = inside[lasts]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: Words, fold: np.ndarray = RAW) -> np.ndarray:
    """64-bit hash of every word, after mapping its bytes through ``fold``."""
    if not len(words.starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = words.ends - words.starts
    value = _BYTE_VALUE[fold]
    # Words laid end to end, each byte weighted by its place in the word.
    before = np.cumsum(lengths) - lengths
    index = np.arange(int(lengths.sum())) - np.repeat(before - words.starts, lengths)
    place = index - np.repeat(words.starts, lengths)
    weighted = value[words.data[index]] * powers(int(_MULTIPLIER), int(lengths.max()))[place]
    return mix(np.add.reduceat(weighted, before))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def hash_windows(hashes: np.ndarray, size: int, multiplier: int = _WINDOW_MULTIPLIER) -> np.ndarray:
    """64-bit hash of every run of ``size`` consecutive word hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    # Differences of running sums, shifted back to the first power (the multiplier is odd).
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(multiplier, len(hashes)), out=sums[1:])
    return mix((sums[size:] - sums[:n]) * powers(pow(multiplier, -1, 1 << 64), n))

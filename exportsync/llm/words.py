"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased.
Every other ASCII character separates words.  Texts are handled in slices, so the working
memory depends on the slice and on the longest single text, not on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_CODES = np.arange(256)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
IN_WORD = (((_CODES >= 48) & (_CODES <= 57)) | ((_CODES >= 65) & (_CODES <= 90))
           | ((_CODES >= 97) & (_CODES <= 122)) | (_CODES >= 128))

MARKS = ~IN_WORD & (_CODES > 32) & (_CODES < 127)

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(1))


@dataclass
class Words:
    """Words of some texts in order: byte range, text number and 64-bit hash of each."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)

    def word(self, i: int) -> bytes:
        return LOWER[self.data[self.starts[i]:self.ends[i]]].tobytes()

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of `n` words that lies in one text."""
        count = len(self.hashes) - n + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = self.hashes[:count].copy()
        for j, weight in enumerate(np.cumprod(np.full(n - 1, _STEP)), 1):
            total += self.hashes[j:j + count] * weight
        whole = np.flatnonzero(self.text[:count] == self.text[n - 1:])
        return whole, mix(total[whole])


    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each run of `n` words; a text with fewer words is one run."""
        first, hashes = self.windows(n)
        texts, found, counts = [self.text[first]], [hashes], self.counts()
        for length in np.unique(counts[(counts > 0) & (counts < n)]):
            first, hashes = self.windows(int(length))
            whole = counts[self.text[first]] == length
            texts.append(self.text[first][whole])
            found.append(hashes[whole])
        texts, found = np.concatenate(texts), np.concatenate(found)
        order = np.argsort(texts, kind="stable")
        return texts[order], found[order]


def bytes_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_words(data: np.ndarray, edges: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts, ends and hashes of the words in `data`; `edges` are positions no word crosses."""
    inside = of[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    inner = edges[(edges > 0) & (edges < len(data))]
    first[inner] = inside[inner]
    last[inner - 1] = inside[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    spans = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, spans)
    powers = np.cumprod(np.full(int((ends - starts).max()) + 1, _STEP))
    values = _BYTE_VALUE[data[starts[0]:]] * powers[np.minimum(place, len(powers) - 1)]
    values[~inside[starts[0]:]] = 0
    return starts, ends, mix(np.add.reduceat(values, starts - starts[0]))


def words_of(data: np.ndarray, offsets: np.ndarray, of: np.ndarray = IN_WORD) -> Words:
    """Words of texts that lie one after another in `data`, or runs of other bytes given by `of`.

    Long stretches are handled in parts that are cut between words.
    """
    parts, at = [], 0
    while at < len(data):
        to = min(len(data), at + SLICE_BYTES)
        while to < len(data) and of[data[to - 1]]:  # a word must not be cut
            gap = np.flatnonzero(~of[data[to:to + SLICE_BYTES]])
            to = to + int(gap[0]) + 1 if len(gap) else min(len(data), to + SLICE_BYTES)
        low, high = np.searchsorted(offsets, [at, to])
        starts, ends, hashes = _hash_words(data[at:to], offsets[low:high + 1] - at, of)
        parts.append((starts + at, ends + at, hashes))
        at = to
    empty = np.empty(0, np.int64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (
        empty, empty, np.empty(0, np.uint64))
    text = np.searchsorted(offsets, starts, side="right") - 1
    return Words(data, offsets, starts, ends, text, hashes)


def slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, Words]]:
    """The words of a column's texts, some rows at a time: first row, end row, words."""
    data, offsets = bytes_of(column)
    row = 0
    while row < len(offsets) - 1:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(offsets) - 1)
        low, high = offsets[row], offsets[end]
        yield row, end, words_of(data[low:high], offsets[row:end + 1] - low)
        row = end

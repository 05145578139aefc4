"""Word hashes of whole texts, computed over Arrow string buffers with numpy.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
The 64-bit hashes are the same in every process. Nulls and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy step handles; temporary arrays take about 40 times as much.
PIECE = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1

#: Zero for bytes that separate words, else one more than the lower-case byte.
_CODES = np.zeros(256, np.uint8)
_CODES[48:58] = np.arange(49, 59)
_CODES[97:123] = np.arange(98, 124)
_CODES[65:91] = _CODES[97:123]
_CODES[128:] = np.arange(129, 257).clip(max=255)
_CODES[255] = 254

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, kept between calls."""
    if base not in _powers or len(_powers[base]) < size:
        factors = np.full(max(size, PIECE + 4096), base % 2**64, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Words:
    """The words of several texts in order; text i has those from first[i] to first[i + 1].

    Word k begins at byte starts[k] of all texts in a row.
    """

    hashes: np.ndarray
    first: np.ndarray
    prefixes: np.ndarray | None = None
    starts: np.ndarray | None = None

    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of so many consecutive words of a text, and where each run begins."""
        count = len(self.hashes) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        last = np.repeat(self.first[1:], np.diff(self.first))[:count]
        at = np.flatnonzero(np.arange(count) + length <= last)
        total = np.zeros(count, np.uint64)
        for i, factor in enumerate(_power_table(MULTIPLIER, length + 1)[1:]):
            total += self.hashes[i : i + count] * factor
        return mix(total[at]), at

    def spans(self, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the words begin[i] to end[i], exclusive, wherever they stand."""
        back = _power_table(pow(MULTIPLIER, -1, 2**64), len(self.hashes) + 1)[begin]
        found = []
        for values in (self.hashes, mix(self.hashes + np.uint64(1))):
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(values * _power_table(MULTIPLIER, len(values)), out=sums[1:])
            found.append(mix((sums[end] - sums[begin]) * back))
        return found[0], found[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins, with the end of the last."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return whole, offsets - offsets[0]


def _piece_end(data: np.ndarray, begin: int) -> int:
    """The first separator after a piece's usual end."""
    end, reach = begin + PIECE, 4096
    while end < len(data):
        if len(gap := np.flatnonzero(_CODES[data[end : end + reach]] == 0)):
            return end + int(gap[0])
        end, reach = end + reach, reach * 2
    return len(data)


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where words are cut in scripts without spaces.

    Each Chinese or Japanese character is a word; Thai, Lao, Burmese and Khmer are cut before about every fourth letter.
    """
    lead = np.flatnonzero((data >= 0xE0) & (data <= 0xE9))
    kind, after = data[lead], data[lead + 1]
    whole = lead[kind >= 0xE3]
    letters = lead[(kind == 0xE0) & (after >= 0xB8) & (after <= 0xBB) | (kind == 0xE1) & np.isin(after, (0x80, 0x81, 0x9E, 0x9F))]
    return np.concatenate([whole, whole + 3, letters[data[letters + 2] % 4 == 0]])


def words_of(texts: pa.Array, prefix: int = 0, unspaced: bool = False) -> Words:
    """Hash every word; with prefix, also the first so many bytes of each word; with unspaced, cut scripts without spaces."""
    data, offsets = text_bytes(texts)
    inverse = pow(MULTIPLIER, -1, 2**64)
    hashes, starts, prefixes, begin = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while begin < len(data):
        end = _piece_end(data, begin)
        codes = _CODES[data[begin:end]]
        inside = np.zeros(len(codes) + 2, bool)
        inside[1:-1] = codes > 0
        opens, closes = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
        borders = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        if unspaced:
            borders = np.concatenate([borders, _unspaced(data[begin:end])])
        joined = borders[inside[borders] & inside[borders + 1]]  # a text that ends in a word, then one that begins with one
        opens[joined] = closes[joined] = True
        start, stop = np.flatnonzero(opens), np.flatnonzero(closes)
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power_table(MULTIPLIER, len(codes)), out=sums[1:])
        back = _power_table(inverse, len(codes) + 1)[start]
        hashes.append(mix((sums[stop] - sums[start]) * back))
        if prefix:
            prefixes.append(mix((sums[np.minimum(start + prefix, stop)] - sums[start]) * back + np.uint64(1)))
        starts.append(start + begin)
        begin = end
    begins = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(begins, offsets), np.concatenate(prefixes) if prefix else None, begins)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 * PIECE) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about so many bytes of text; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for begin, end in zip(edges, edges[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)

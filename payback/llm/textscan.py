"""Vectorised scanning of Arrow text columns: words, hashes and shingles.

A word is a run of bytes other than blank and the control characters tab to
carriage return. Those separators are single bytes in UTF-8, so words can be
cut on the raw column buffer without decoding it. Texts are processed in
slices of a few megabytes and words in blocks, which bounds the memory of a
task whatever the batch holds.

Hashes have 64 bits: two different words or shingles of one comparison
collide with a probability of about 1e-19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all of its bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[ord("A") : ord("Z") + 1] = _BYTE_CODE[ord("a") : ord("z") + 1]
_UP, _DOWN = _powers(_BASE, BLOCK_BYTES + 1), _powers(_INVERSE, BLOCK_BYTES + 1)


@dataclass
class Texts:
    """Consecutive texts of a column as one byte buffer; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of some texts in order. Text i has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of whole texts of about ``slice_bytes``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1
        last = min(max(last, row + 1), len(column))
        yield Texts(data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row], row)
        row = last


def split_words(texts: Texts, lower: bool = False, separator: np.ndarray = _SEPARATOR) -> Words:
    """Positions and hashes of all words. ``lower`` makes A-Z hash as a-z; ``separator`` flags the bytes between words."""
    code = _BYTE_CODE_LOWER if lower else _BYTE_CODE
    data, size = texts.data, len(texts.data)
    is_word = ~separator[data]
    begins = np.zeros(size + 1, bool)  # whether a word cannot continue from the byte before
    begins[1:] = ~np.append(is_word, False)[:-1]
    begins[texts.offsets] = True
    starts = np.flatnonzero(is_word & begins[:-1])
    stops = np.flatnonzero(is_word & (begins[1:] | ~np.append(is_word, False)[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    word = 0
    while word < len(starts):
        begin = int(starts[word])
        last = int(np.searchsorted(stops, begin + BLOCK_BYTES, "right"))
        if last == word:
            hashes[word] = _long_hash(data[begin : stops[word]], code)
            word += 1
            continue
        end = int(stops[last - 1])
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(code[data[begin:end]] * _UP[: end - begin], out=sums[1:])
        s, e = starts[word:last] - begin, stops[word:last] - begin
        hashes[word:last] = (sums[e] - sums[s]) * _DOWN[s]
        word = last
    return Words(starts, stops, mix(hashes), np.searchsorted(starts, texts.offsets))


def _long_hash(data: np.ndarray, code: np.ndarray) -> np.uint64:
    """The hash of one word that is longer than a block, taken piece by piece."""
    total, factor = 0, 1
    for at in range(0, len(data), BLOCK_BYTES):
        part = code[data[at : at + BLOCK_BYTES]]
        total += int((part * _UP[: len(part)]).sum(dtype=np.uint64)) * factor
        factor = factor * pow(_BASE, BLOCK_BYTES, 1 << 64) % (1 << 64)
    return np.uint64(total % (1 << 64))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the offsets of each text's runs."""
    counts = np.maximum(np.diff(words.offsets) - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if not offsets[-1]:
        return np.zeros(0, np.uint64), offsets
    n = len(words.hashes) - size + 1
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined *= np.uint64(_BASE)
        joined += words.hashes[k : k + n]
    at = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], counts)
    return mix(joined[at]), offsets


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, and their offsets.

    A shingle is a run of ``size`` words; a shorter text with words has one
    shingle, its whole sequence, and a text without words has none.
    """
    runs, offsets = windows(words, size)
    lengths, counts = np.diff(words.offsets), np.diff(offsets)
    text = np.repeat(np.arange(len(lengths)), counts)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    if len(short):
        whole = np.array([_sequence_hash(words.hashes[words.offsets[i] : words.offsets[i + 1]]) for i in short], np.uint64)
        runs, text = np.concatenate([runs, whole]), np.concatenate([text, short])
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    keep = np.ones(len(runs), bool)
    keep[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    runs, text = runs[keep], text[keep]
    return runs, np.searchsorted(text, np.arange(len(lengths) + 1))


def _sequence_hash(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes:
        total = (total * _BASE + int(h)) % (1 << 64)
    return int(mix(np.array([total], np.uint64))[0])

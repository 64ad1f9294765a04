"""Texts as byte and word-hash arrays, so that one numpy call works on a whole Arrow batch."""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; longer inputs are taken in pieces that end at a separator.
PIECE_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_powers = {}


def text_slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``size`` bytes of text, so that memory does not follow the batch size.

    After the last one, memory freed so far is given back.
    """
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, end - at)
            at = end
    give_back()


def give_back() -> None:
    """Return freed memory to the machine: idle workers stay beside the JVM, and their allocators keep what was freed."""
    _powers.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)


def byte_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and each row's offsets; null rows are empty."""
    filled = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8) if offsets else np.zeros(1, np.int64)
    if data is None or not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(filled) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least ``count`` of them; kept for the next call."""
    known = _powers.get(int(base))
    if known is None or len(known) < count:
        known = np.full(max(count, PIECE_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(known)
    return known


def word_hashes(data: np.ndarray, offsets: np.ndarray, most: int = 1 << 40) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every word (of its first ``most`` bytes), A-Z taken as a-z, and each row's offsets among them.

    Words are runs of bytes other than space and the controls 0x09 to 0x0D; they end with their row.
    """
    found, starts = [], []
    at = 0
    while at < len(data):
        end = min(len(data), at + PIECE_BYTES)
        if end < len(data):  # back to the last separator or row end; forward if a word fills the piece
            cut = np.flatnonzero(_SEPARATOR[data[at:end]])
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            cut = max(at + cut[-1] + 1 if len(cut) else at, row)
            while cut <= at:
                more = np.flatnonzero(_SEPARATOR[data[end:end + PIECE_BYTES]])
                row = offsets[np.searchsorted(offsets, end, "right")]
                cut = min(end + more[0] + 1 if len(more) else len(data), row)
                if not len(more) and cut > end + PIECE_BYTES:
                    cut, end = at, end + PIECE_BYTES
            end = cut
        piece = data[at:end]
        inside = ~_SEPARATOR[piece]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[rows] = inside[rows]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LOWER[piece] * powers(_BASE, len(piece))[:len(piece)], out=sums[1:])
        found.append(mix((sums[np.minimum(stop, begin + most)] - sums[begin]) * powers(_INVERSE, len(piece) + 1)[begin]))
        starts.append(begin + at)
        at = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct hashes of ``size`` words in a row, sorted, and the rows' offsets among them.

    A row with fewer words has one shingle of all its words; a row without words has none.
    """
    counts = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    whole = np.zeros(len(words), np.uint64)
    for k in range(size):
        whole = mix(whole * np.uint64(0xD6E8FEB86659FD93) + padded[k:k + len(words)] + np.uint64(k + 1))
    sets = []
    for row, count in enumerate(counts):
        if count >= size:
            own = np.sort(whole[bounds[row]:bounds[row + 1] - size + 1])
            keep = np.ones(len(own), bool)
            np.not_equal(own[1:], own[:-1], out=keep[1:])
            sets.append(own[keep])
        elif count:
            value = np.full(1, count, np.uint64)
            for word in words[bounds[row]:bounds[row + 1]]:
                value = mix(value * np.uint64(0xA0761D6478BD642F) + word)
            sets.append(value)
        else:
            sets.append(words[:0])
    sizes = np.array([0, *map(len, sets)], np.int64)
    return (np.concatenate(sets) if sets else words[:0]), np.cumsum(sizes)

"""Texts as runs of repeated pieces, so that a tokenizer sees each distinct piece of a batch once.

Byte-level vocabularies split texts before they merge: a space belongs to the word after it. A text
can therefore be cut before every space without changing its tokens, unless white space surrounds
that space; such a text stays whole.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The split that the vocabularies of this kind make before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WHITE = r"[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]"
_WHOLE = f"{_WHITE} (?:{_WHITE}|$)"


def coded_pieces(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces, the piece numbers of all rows end to end, and each row's offsets among these.

    A row's pieces, joined, are its text. A null row has no pieces.
    """
    texts = column.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return [], np.zeros(0, np.int64), np.zeros(1, np.int64)
    # A text to keep whole becomes the first piece of a list of its own.
    whole = pc.match_substring_regex(texts, _WHOLE)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = np.asarray(lists.offsets, np.int64)
    words = lists.flatten()
    coded = words.dictionary_encode()
    codes = np.asarray(coded.indices).astype(np.int64)
    starts = offsets[:-1] - offsets[0]
    first = pc.if_else(whole, texts, words.take(pa.array(starts))).dictionary_encode()
    later = coded.dictionary.to_pylist()
    codes[starts] = np.asarray(first.indices) + len(later)
    return [" " + word for word in later] + first.dictionary.to_pylist(), codes, offsets - offsets[0]


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All lists end to end, and where each begins and ends."""
    bounds = np.zeros(len(lists) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)), out=bounds[1:])
    return np.fromiter(chain.from_iterable(lists), np.uint32, bounds[-1]), bounds


def encoded(encode: Callable[[str], list[int]], pieces: list[str], size: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """All pieces' ids end to end, and where each begins and ends.

    Only ``size`` pieces at a time have their ids in lists, which take ten times the memory.
    """
    parts = [flat([*map(encode, pieces[at:at + size])]) for at in range(0, len(pieces), size)]
    return (np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in parts)]),
            np.cumsum(np.concatenate([np.zeros(1, np.int64), *(np.diff(bounds) for _, bounds in parts)])))


def gather(values: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``values[bounds[c]:bounds[c + 1]]`` of all codes end to end, and where each begins."""
    sizes = np.diff(bounds)[codes]
    places = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(bounds[codes] - places[:-1], sizes) + np.arange(places[-1])], places


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of lines with a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}

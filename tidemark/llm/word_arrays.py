"""The words of many texts at once, as Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are cut into words together; a longer text is cut by itself.
TOGETHER = 16 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(pattern: bytes) -> np.ndarray:
    """A table that is true at the given bytes."""
    found = np.zeros(256, dtype=bool)
    found[list(pattern)] = True
    return found


@dataclass(frozen=True)
class Words:
    """All words of several texts, in order.

    ``codes`` has the place of each word in ``spellings``, where every distinct word
    stands once, with a-z for A-Z.  ``texts`` has the number of each word's text and
    ``pieces`` the number of its piece; pieces never reach into another text.
    """

    codes: np.ndarray
    spellings: pa.LargeStringArray
    texts: np.ndarray
    pieces: np.ndarray


def text_groups(texts: pa.Array, size: int = TOGETHER) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``size`` bytes together."""
    lengths = np.diff(np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1])
    start, total = 0, 0
    for i, length in enumerate(lengths.tolist()):
        if total and total + length > size:
            yield start, i
            start, total = i, 0
        total += length
    if start < len(texts):
        yield start, len(texts)


def words_of(texts: pa.Array, separators: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Cut texts at the bytes of ``separators``, all of them ASCII; null texts have no words.

    The bytes of ``breaks``, which are separators too, also end a piece.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    letters = texts.buffers()[2]
    if letters is None or offsets[0] == offsets[-1]:
        nothing = np.empty(0, dtype=np.int64)
        return Words(nothing, pa.array([], pa.large_string()), nothing, nothing)
    data = np.frombuffer(letters, dtype=np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    inside = ~separators[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[starts] = inside[starts]
    places = np.flatnonzero(opens)
    spelled = np.ascontiguousarray(LOWER[data[inside]])
    word_bounds = np.append(np.flatnonzero(opens[inside]), len(spelled))
    words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(word_bounds), pa.py_buffer(spelled))
    encoded = words.dictionary_encode()
    numbers = np.searchsorted(bounds, places, side="right") - 1
    pieces = numbers
    if breaks is not None:
        pieces = numbers + np.searchsorted(np.flatnonzero(breaks[data]), places)
    return Words(encoded.indices.to_numpy(), encoded.dictionary, numbers, pieces)

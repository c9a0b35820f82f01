"""Texts as sets of hashed word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

WORDS_PER_SHINGLE = 5
_NUMBERS = np.random.default_rng(5).integers(0, 2**64, size=260, dtype=np.uint64)
# One random number per byte; A-Z count as a-z.
BYTE_CODES = _NUMBERS[:256].copy()
BYTE_CODES[65:91] = BYTE_CODES[97:123]
STEP = _NUMBERS[256] | np.uint64(1)
SHINGLE_STEP = _NUMBERS[257] | np.uint64(1)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: np.uint64, count: int) -> np.ndarray:
    found = np.full(count, base, dtype=np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def piece_hashes(data: np.ndarray, inside: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number per piece of ``data``, and the pieces' lengths.

    ``inside`` marks the bytes that belong to pieces, ``opens`` the first of each.
    """
    letters = data[inside]
    firsts = np.flatnonzero(opens[inside])
    if not len(firsts):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    lengths = np.diff(firsts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    weighted = BYTE_CODES[letters] * powers(STEP, int(lengths.max()))[place]
    return mixed(np.add.reduceat(weighted, firsts) + lengths.astype(np.uint64)), lengths


def word_starts(inside: np.ndarray) -> np.ndarray:
    """First bytes of the runs that ``inside`` marks."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    return opens


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """For each text one number per word (a run of anything but ASCII white space), in order."""
    found: list[np.ndarray] = []
    for part in parts([text.encode("utf-8", "surrogatepass") for text in texts]):
        data = np.frombuffer(b"\n".join(part), dtype=np.uint8)
        inside = ~IS_SPACE[data]
        opens = word_starts(inside)
        hashes, _ = piece_hashes(data, inside, opens)
        found += np.split(hashes, text_bounds(part, np.flatnonzero(opens))[1:])
    return found


def parts(texts: list[bytes], size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Texts in lists of about ``size`` bytes, to be worked on together."""
    held: list[bytes] = []
    total = 0
    for text in texts:
        held.append(text)
        total += len(text)
        if total >= size:
            yield held
            held, total = [], 0
    if held:
        yield held


def text_bounds(texts: list[bytes], starts: np.ndarray) -> np.ndarray:
    """Number of the first piece of each of the joined ``texts``, from where the pieces start."""
    lengths = np.array([len(text) + 1 for text in texts])
    return np.searchsorted(starts, np.cumsum(lengths) - lengths)


def shingle_sets(texts: Iterable[str | None]) -> list[np.ndarray]:
    """Sorted distinct hashes of all 5-word shingles of each text.

    A text of fewer words is one shingle; one without words has none.
    """
    found = []
    for words in word_hashes([text or "" for text in texts]):
        if not len(words):
            found.append(np.empty(0, dtype=np.int64))
            continue
        size = min(len(words), WORDS_PER_SHINGLE)
        total = np.zeros(len(words) - size + 1, dtype=np.uint64)
        for k in range(size):
            total = total * SHINGLE_STEP + words[k : len(words) - size + 1 + k]
        found.append(np.unique(mixed(total + np.uint64(size)).view(np.int64)))
    return found


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)

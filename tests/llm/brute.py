"""Plain Python versions of the text jobs, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

ASCII_SPACES = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def line_dedup(rows, min_chars=20, min_docs=3):
    """(doc_id, text) -> {doc_id: (n_lines, n_dropped, digest of what stays)}."""
    keys = lambda text: [l.strip(ASCII_SPACES).translate(UPPER) for l in (text or "").split("\n")]
    holders = defaultdict(set)
    for doc_id, text in rows:
        for key in keys(text):
            if len(key) >= min_chars:
                holders[key].add(doc_id)
    found = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line
            for line, key in zip(lines, keys(text))
            if len(holders.get(key, ())) < min_docs or doc_id == max(holders[key])
        ]
        found[doc_id] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return found


def base_counts(text):
    """(words, characters in words, symbols, repeated lines, words in repeated 3-word windows)."""
    text = text or ""
    words = WORD.findall(text)
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = set()
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        if windows[window] > 1:
            inside |= {i, i + 1, i + 2}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, repeated, len(inside)


def conversation_digests(turns):
    """Sorted (role, text) turns -> (n_turns, digest of all, trained characters, digest of these)."""
    turns = [(role or "", text or "") for role, text in turns]
    trained = "".join(text for role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(trained), sha(trained)


def shingles(text):
    words = [w.translate(UPPER) for w in WORD.findall(text or "")]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def components(nodes, links):
    """Smallest node reachable from each node."""
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def near_duplicates(rows, percent=80):
    """(doc_id, text) -> {doc_id: (set size, smallest doc_id reachable)}, from all pairs."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    holders = defaultdict(set)
    for doc_id, found in sets.items():
        for shingle in found:
            holders[shingle].add(doc_id)
    links = []
    for a, mine in sets.items():
        common = Counter(b for shingle in mine for b in holders[shingle] if b > a)
        links += [
            (a, b) for b, n in common.items() if 100 * n >= percent * (len(mine) + len(sets[b]) - n)
        ]
    reached = components(sets, links)
    return {doc_id: (len(found), reached[doc_id]) for doc_id, found in sets.items()}


def near_duplicates_at_once(texts: list[str]) -> dict[int, int]:
    """Near-duplicate groups of many texts of at least five words, from one table of all shingles."""
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    number = {shingle: k for k, shingle in enumerate(set().union(*sets))}
    held = np.zeros((len(texts), len(number)), dtype=np.float32)
    for row, shingles in zip(held, sets):
        row[[number[s] for s in shingles]] = 1
    common, sizes = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    label = np.arange(len(texts))
    while True:
        least = np.where(linked, label, len(texts)).min(axis=1)
        if (least == label).all():
            return dict(enumerate(label.tolist()))
        label = least

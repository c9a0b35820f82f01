"""Phrases against a plain count of all word sequences, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.llm.phrases import BLOCKS, FILTER_BITS, StripeCounter, collocations

UPPER = {c: c + 32 for c in range(65, 91)}


def counted(texts, min_count, best, percent=100):
    """(lang, text) -> the rows that ``collocations`` returns."""
    found, totals = Counter(), Counter()
    for lang, text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    found[lang or "und", tuple(words[i : i + size])] += 1
    kept = {}
    for (lang, words), a in found.items():
        if len(words) > 1 and a >= min_count:
            n = totals[lang]
            cuts = [(found[lang, words[:k]], found[lang, words[k:]], k) for k in range(1, len(words))]
            score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for l, r, k in cuts)
            kept[lang, words] = (a, left, right, n, score)
    inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
    rows = []
    for language in {lang for lang, _ in kept}:
        own = {words: row for (lang, words), row in kept.items() if lang == language}
        left = [
            (-row[4], -row[0], " ".join(words).encode(), row)
            for words, row in own.items()
            if not any(
                len(w) > len(words) and inside(words, w) and 100 * r[0] >= percent * row[0] for w, r in own.items()
            )
        ]
        for rank, (_, _, phrase, row) in enumerate(sorted(left)[:best], 1):
            rows.append((language, rank, phrase.decode(), *row))
    return sorted(rows)


def made_up_texts():
    """Null, empty and long texts, control characters, repeated rows, one hot phrase."""
    draw = random.Random(11)
    words = ["Alpha", "beta", "gamma", "É", "é", "ß", "A1", "\x01x", "delta y", "-"]
    mark = lambda: draw.choice(["", "", "", "", ".", ",", "\n", "\t", "  ", "\r"])
    prose = lambda n: " ".join(draw.choice(words) + mark() for _ in range(n))
    texts = [(draw.choice(["en", "de", None, "und"]), prose(draw.randint(0, 60))) for _ in range(80)]
    hot = [("en", "one very common line of words, again and again")] * 30
    return [*texts, *hot, (None, None), ("en", ""), ("fr", " .\n"), ("de", prose(5000))]


def test_phrases_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(l, t, "x", 1) for l, t in texts], "lang string, text string, phrase string, n int")
    for min_count, best, percent in ((5, 2000, 100), (3, 7, 60)):
        rows = sorted(tuple(r) for r in collocations(docs.repartition(5), min_count, best, percent).collect())
        assert rows == counted(texts, min_count, best, percent)
        assert rows


def test_no_texts(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_rows_of_a_task_do_not_grow_with_its_prefixes():
    """Made-up texts of ever more different words, all of them taken for frequent."""
    all_frequent = np.full(FILTER_BITS >> 6, ~np.uint64(0))
    counter = StripeCounter(range(2, 3), all_frequent, np.empty(0, dtype=np.uint64))
    for words in (5_000, 20_000):
        text = " ".join(f"w{i}" for i in range(words))
        (found,) = counter.stripes("en", pa.array([text, text], pa.large_string()))
        assert found.num_rows == BLOCKS
        counts = found.column("counts").flatten().flatten().to_pylist()
        assert counts == [2] * (words - 1)

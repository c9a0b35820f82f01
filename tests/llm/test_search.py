"""Ranked search against scores added up document by document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import search

UPPER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(docs, queries, count):
    """[(doc_id, text)], {query: text} -> the rows that ``best_documents`` returns."""
    words = lambda text: WORD.findall((text or "").translate(UPPER))
    held = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    total = sum(sum(c.values()) for _, c in held)
    rows = []
    for query, text in queries.items():
        scores = []
        for doc_id, counts in held:
            m = 100 - 50 + (50 * sum(counts.values()) * len(held)) // total
            score = 0
            for term in set(words(text)):
                df = sum(term in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(query, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(5)
    words = [w + str(i) for i in range(40) for w in ("É", "a", "B")] + ["the"] * 60
    prose = lambda n: draw.choice([" ", "-", "\x00", "\n"]).join(draw.choice(words) for _ in range(n))
    texts = [prose(draw.randint(1, 80)) for _ in range(400)]
    docs = [(i * 3, text) for i, text in enumerate(texts)]
    docs += [(5000 + i, texts[7]) for i in range(90)] + [(3, texts[1]), (None, texts[2]), (1, None), (2, " .")]
    docs.append((9, prose(30_000)))
    draw.shuffle(docs)
    return docs, {1: prose(12), 2: texts[7], 3: "the", 4: "nowhere", 5: "", 6: prose(50)}


@pytest.mark.parametrize("block_postings", [1 << 19, 1])
def test_best_documents(spark, corpus, block_postings):
    docs, queries = corpus
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame([*queries.items(), (7, None)], "item_id long, text string")
    found = search.best_documents(table.repartition(3), asked, 50, block_postings=block_postings)
    assert sorted(tuple(r) for r in found.collect()) == ranked(docs, queries, 50)


def test_blocks_cut_at_every_size():
    """The search of one block against adding up whole lists."""
    draw = np.random.default_rng(2)
    for few in (4, 64):
        held = draw.random((500, 20)) < 0.3
        docs, terms = np.nonzero(held)
        impacts = draw.integers(1, 9, len(docs))
        block = search.Block(np.arange(500) * 2, docs, terms, impacts, 20)
        weights = draw.integers(0, 5, 20)
        scores = np.bincount(docs, impacts * weights[terms], 500).astype(int)
        expected = sorted((-s, i * 2) for i, s in enumerate(scores.tolist()) if s > 0)[:10]
        found: list = []
        block.search(np.arange(20), weights, 10, found, few)
        assert sorted((-s, -d) for s, d, _ in found) == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.best_documents(docs, items).collect() == []
    assert search.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).collect() == []

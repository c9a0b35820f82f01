"""Large ids, very long texts and pages, and small cases against brute force.  All rows are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import sys
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import mixing, quality, warc, web_text
from tidemark.llm.common import freed_after


def test_no_window_of_a_long_text_is_repeated_by_chance(spark):
    """With as few bits for hashes as a text of 10**16 words leaves, most windows look like others."""
    words = [f"{i:x}" for i in range(3000)]
    docs = spark.createDataFrame([(1, words), (2, [*words, "0", "1", "2"])], "doc_id long, words array<string>")
    for position_bits in (None, 54):
        count = quality.repeated_window_words(F.col("words"), F.size("words"), position_bits)
        assert dict(docs.select("doc_id", count).collect()) == {1: 0, 2: 6}


def archived(pages):
    """(page_id, html) -> the rows that ``archived_pages`` lists, without the url."""
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    rows = []
    for page_id, payload in payloads:
        first = min(i for i, other in payloads if other == payload)
        revisit = len(payload) >= 100 and page_id != first
        digest = hashlib.sha256(payload).hexdigest()
        rows.append((page_id, len(payload), digest, "revisit" if revisit else "response", first if revisit else None))
    return sorted(rows)


def test_archives_keep_large_ids(spark):
    copy = "<p>" + "é" * 60
    pages = [(2**60 + 3, copy), (2**60 + 1, copy), (2**53 + 1, "short"), (5, "short"), (7, None), (8, copy + "x")]
    table = spark.createDataFrame([(i, "http://a/ b", h, "x") for i, h in pages], "page_id long, url string, html string, digest string")
    found = warc.archived_pages(table.repartition(2)).drop("url").collect()
    assert sorted(tuple(r) for r in found) == archived(pages)
    assert warc.archived_pages(table.limit(0)).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_minimum_cut_against_all_cuts(seed):
    draw = random.Random(seed)
    nodes = 8
    capacity = [{} for _ in range(nodes)]
    for a, b in itertools.combinations(range(nodes), 2):
        if draw.random() < 0.5:
            capacity[a][b] = draw.randint(1, 9)
            capacity[b][a] = draw.randint(0, 9)
    cost = lambda side: sum(c for a in side for b, c in before[a].items() if b not in side)
    before = [dict(c) for c in capacity]
    found = web_text.minimum_cut(capacity, 0, nodes - 1)
    inner = range(1, nodes - 1)
    cuts = ({0, *chosen} for n in range(nodes - 1) for chosen in itertools.combinations(inner, n))
    assert 0 in found and nodes - 1 not in found
    assert cost(found) == pytest.approx(min(map(cost, cuts)))


def test_a_page_of_four_megabytes_takes_seconds():
    part = "<p>" + "some words of a paragraph " * 7 + "</p><ul><li><a href='/x'>a link</a></li></ul></span>"
    page = "<body><div>" + part * 17_000 + "</div></body>"
    start = time.process_time()
    assert len(web_text.main_text(page)) > 3_000_000
    assert len(page) > 4_000_000 and time.process_time() - start < 30


def test_names_inside_an_article():
    """One word of a name does not make a section boilerplate; a name of such words alone does."""
    page = "<article><p>{0}</p><section id='legal-history'><p>{1}</p></section><div class='search-results-table'><p>{2}</p></div><div class='comments-list'><p>{3}</p></div></article>"
    texts = [f"part {i} " + "of the made-up page " * 8 for i in range(4)]
    assert web_text.main_text(page.format(*texts)) == "\n".join(t.strip() for t in texts[:3])


def test_mix_reaches_its_targets(spark):
    """Sources weigh 3, 1, 2 and share half as much again as all have; none gives more than twice its size."""
    draw = random.Random(4)
    rows = [(i, " ".join("w" * draw.randint(1, 60)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, itertools.cycle((3, 1, 2))))
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(order)
    while full := {s for s in open_sources if left * weights[s] / sum(weights[o] for o in open_sources) > 2 * sizes[s]}:
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    targets |= {s: left * weights[s] / sum(weights[o] for o in open_sources) for s in open_sources}
    source_of = {i: source for i, _, source in rows}
    taken = dict.fromkeys(order, 0)
    for row in mixing.mix_report(docs).collect():
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
        assert row.taken <= 2 * row.size
        taken[source] += row.taken
    for source in order:
        assert taken[source] == pytest.approx(targets[source], rel=0.03)


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads /proc")
def test_workers_give_back_what_a_task_has_freed():
    def resident() -> int:
        with open("/proc/self/statm", encoding="ascii") as file:
            return int(file.read().split()[1]) * 4096

    last = []

    def run():
        rows = [np.ones(5000) for _ in range(5000)]
        # Memory at the end of the heap stays in use, so the rest is not given back by itself.
        last.append(np.ones(5000))
        yield resident()
        yield len(rows)

    held, rows = freed_after(run())
    assert rows == 5000
    assert held - resident() > 100_000_000

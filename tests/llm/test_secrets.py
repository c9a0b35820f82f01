"""Secrets of made-up texts.  All credentials here are drawn at random for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tidemark.llm.automata import Automaton
from tidemark.llm.secrets import secret_digests, secret_spans

NAMED = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"""
    r"""|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain(text):
    """(counts of the three kinds, digest of the spans), by the patterns as they are defined."""
    text = text or ""
    kinds = [
        [m for m in NAMED.finditer(text) if len(m[2]) >= 6],
        [m for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    spans = sorted((m.start(), k, m.end()) for k, found in enumerate(kinds) for m in found)
    joined = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in spans)
    return *map(len, kinds), hashlib.sha256(joined.encode()).hexdigest()


@pytest.fixture(scope="module")
def drawn():
    draw = random.Random(8)
    hexa = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    upper = lambda n: "".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZ234567") for _ in range(n))
    word = lambda: "".join(draw.choice(["on", "the", "re", "ing", "a", "ti", "é"]) for _ in range(draw.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    return draw, hexa, upper, prose


def test_patterns(spark, drawn):
    _, hexa, upper, prose = drawn
    texts = [
        None, "", prose(5000), f"ünd PassWord='{hexa(18)}' é {hexa(40)}", "token: short", "TOKEN = secret=abcdef1",
        f"AKIA{upper(16)} AKIA{upper(15)} xAKIA{upper(30)}", hexa(23), hexa(24), f"api_key:{hexa(30)}.", "apikey=\t123456",
        "toKen=abcdefgh paſsword=abcdefgh", "password: token: abcdefghi", f"secret=AKIA{upper(16)}", "a" * 100_000,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[3]])], "doc_id long, text string, spans int")
    found = {r[0]: tuple(r[1:5]) for r in secret_digests(docs.repartition(3)).collect()}
    assert found == {i: plain(t) for i, t in enumerate([*texts, texts[3]])}
    assert secret_digests(docs.limit(0)).collect() == []


def test_formats_are_learned_from_named_credentials(spark, drawn):
    """Credentials without a name before them are found; words, numbers and addresses are left alone."""
    draw, hexa, upper, prose = drawn
    rows = [(i, f"{prose(30)} password={hexa(18)} {prose(9)}") for i in range(300)]
    rows += [(i, f"{prose(30)} {draw.randint(10**15, 10**16)} onreing.a{i}@example.com {prose(30)}") for i in range(300, 600)]
    secret = {i: hexa(18) for i in range(600, 620)}
    rows += [(i, f"{prose(10)} {value} {prose(10)}") for i, value in secret.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {
        (row.doc_id, texts[row.doc_id][span.start : span.end])
        for row in secret_spans(docs).collect()
        for span in row.spans
        if span.learned
    }
    assert len(found & set(secret.items())) >= 15
    assert len(found - set(secret.items())) <= 2


def test_merged_states_keep_a_fixed_start():
    """Made-up keys that start with the same letters: another start is far less likely."""
    draw = random.Random(1)
    tail = lambda: "".join(draw.choice("ABCDEF") for _ in range(8))
    automaton = Automaton(["KEY" + tail() for _ in range(500)])
    assert len(automaton.states) < 30
    assert automaton.log_likelihood("KEY" + tail()) > automaton.log_likelihood("YEK" + tail()) + 8

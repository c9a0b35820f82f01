"""Tables without rows, with repeated rows and with extra columns named like the jobs' own.  All rows are made up."""

from __future__ import annotations

import os
import random
import zlib

import pytest

from tidemark.llm import language

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
OTHERS = "key string, size long, component string, settled long, lang_pred string, hash string, n long, member string, block string"
WORDS = [f"word{i}" for i in range(40)]


def test_held_out_documents_get_their_language(spark):
    """Four made-up languages, two of them close relatives that differ in a few endings."""
    draw = random.Random(6)
    sounds = {"en": ["tha", "ing", "wh"], "de": ["sch", "ung", "ei"], "es": ["cion", "os", "que"], "pt": ["ção", "os", "que"]}
    shared = ["a", "e", "ra", "ti", "lo"]
    word = lambda lang: "".join(draw.choice(sounds[lang] + shared) for _ in range(3))
    rows = []
    for i in range(600):
        lang = draw.choice(list(sounds))
        rows.append((i, " ".join(word(lang) for _ in range(40)), lang, None, None))
    found = language.held_out_predictions(spark.createDataFrame(rows, DOCUMENT)).collect()
    held_out = [r for r in found if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    right = sum(r.lang_pred == rows[r.doc_id][2] for r in held_out)
    assert right / len(held_out) > 0.95 and all(0 <= r.score <= 1 for r in found)

"""Secrets in texts: fixed patterns, and formats learned from what the patterns find.

Patterns find credentials that say what they are, by a name before them or by their
form.  These are labelled examples.  For each kind an automaton is learned from them,
and another one from other long strings.  Every long string of every text is then
scored: it is a secret too if its format is far likelier for a credential than for
ordinary text, and no less likely than that of the examples.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.automata import Automaton
from tidemark.session import ship_package

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"
SHORTEST_VALUE = 6

# Strings that are scored, and the longest that are learned from.
LONG_STRING = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
LONGEST_EXAMPLE = 200
# Examples come from about so many documents, so many distinct ones of each kind.
SAMPLED_DOCUMENTS = 50_000
EXAMPLES = 1000
FEWEST_EXAMPLES = 20
# A string must be so many times likelier as a credential than as ordinary text.
ODDS = 1e6

Span = tuple[int, int, int]


def pattern_spans(text: str) -> list[Span]:
    """(start, place in KINDS, end) of all that the patterns find, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def other_strings(text: str, spans: list[Span]) -> Iterator[tuple[int, str]]:
    """Long strings that no span touches, and where they start."""
    at = 0
    reached = 0
    for m in LONG_STRING.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reached = max(reached, spans[at][2])
            at += 1
        if reached <= m.start():
            yield m.start(), m[0].rstrip(".")


@dataclass(frozen=True)
class Formats:
    """One automaton per kind, with the least likelihood per character of its examples."""

    credentials: dict[int, tuple[Automaton, float]]
    ordinary: Automaton

    @classmethod
    def learn(cls, examples: dict[str, list[str]]) -> Formats:
        found = {}
        for place, kind in enumerate(KINDS):
            own = examples.get(kind, [])
            if len(own) >= FEWEST_EXAMPLES:
                automaton = Automaton(own)
                found[place] = automaton, min(automaton.log_likelihood(e) / (len(e) + 1) for e in own)
        return cls(found, Automaton(examples.get(ORDINARY, [])))

    def kind_of(self, string: str) -> int | None:
        """The kind that the string's format speaks for, if any does."""
        needed = self.ordinary.log_likelihood(string) + math.log(ODDS)
        best = None
        for kind, (automaton, least) in self.credentials.items():
            likelihood = automaton.log_likelihood(string)
            if likelihood >= needed and likelihood >= least * (len(string) + 1):
                best, needed = kind, likelihood
        return best


def sampled_examples(docs: DataFrame) -> dict[str, list[str]]:
    """Distinct strings of each kind from a bounded sample, the same ones in every run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text)
                for start, kind, end in spans:
                    value = ASSIGN.match(text, start)[1] if kind == 0 else text[start:end]
                    rows.add((KINDS[kind], value.rstrip(".")))
                rows.update((ORDINARY, string) for _, string in other_strings(text, spans))
            kinds, strings = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(strings, pa.string())], names=["kind", "string"]
            )

    share = SAMPLED_DOCUMENTS / max(1, docs.count())
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share)
    in_order = Window.partitionBy("kind").orderBy(F.xxhash64("string"), "string")
    rows = (
        docs.select("text")
        .filter(F.col("text").isNotNull() & drawn)
        .mapInArrow(find, "kind string, string string")
        .filter(F.length("string") <= LONGEST_EXAMPLE)
        .distinct()
        .withColumn("place", F.row_number().over(in_order))
        .filter(F.col("place") <= EXAMPLES)
        .orderBy("kind", "place")
    )
    found: dict[str, list[str]] = {}
    for row in rows.collect():
        found.setdefault(row.kind, []).append(row.string)
    return found


def secret_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to every row of ``docs``: all secrets of ``text``, by start and kind.

    Each has ``kind``, ``start``, ``end`` (characters, the end not included) and
    ``learned``, which tells those found by their format from those that the patterns
    find.  Learned ones never overlap those.  Null and empty texts have none; repeated
    rows stay, as do other columns, apart from one named ``spans``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    formats = spark.sparkContext.broadcast(Formats.learn(sampled_examples(docs)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = formats.value
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                base = pattern_spans(text or "")
                spans = [(*span, False) for span in base]
                for start, string in other_strings(text or "", base):
                    kind = known.kind_of(string)
                    if kind is not None:
                        spans.append((start, kind, start + len(string), True))
                found.append(
                    [{"kind": KINDS[k], "start": s, "end": e, "learned": l} for s, k, e, l in sorted(spans)]
                )
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, SPANS)], names=[*batch.schema.names, "spans"])

    rows = docs.drop("spans")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    kind = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
    return rows.mapInArrow(find, ", ".join([*columns, f"spans {kind}"]))


SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])
)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each kind that the patterns find, a digest of them, and all spans."""
    by_pattern = F.filter("spans", lambda s: ~s["learned"])
    number = lambda kind: F.size(F.filter("spans", lambda s: ~s["learned"] & (s["kind"] == kind))).cast("long")
    return secret_spans(docs.select("doc_id", "text")).select(
        "doc_id",
        *[number(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(by_pattern), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )

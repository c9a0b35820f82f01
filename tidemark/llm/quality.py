"""Quality filtering by weak supervision.

Instead of demanding that a document pass every rule, each rule votes "good",
"bad" or abstains.  Expectation-maximisation estimates from the votes alone how
accurate each rule is on good and on bad documents, and a document is kept if
its votes, weighted by these accuracies, make good quality more likely than not.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import (
    ASCII_SPACES,
    SPACES_PATTERN,
    WORD_PATTERN,
    stored,
    text_or_empty,
)

SYMBOLS_PATTERN = r"[#*$%&|<>]"
COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_marked", "n_shouted", "n_distinct",
)


@dataclass(frozen=True)
class Rule:
    """Votes good while ``value`` is in ``good``, bad outside ``fair``, else abstains."""

    name: str
    value: Column
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        """1 good, -1 bad, 0 abstains (also where the value is undefined)."""
        return (
            F.when(self.value.between(*self.good), 1)
            .when(~self.value.between(*self.fair), -1)
            .otherwise(0)
        )


def _per_word(count: str) -> Column:
    return F.col(count) / F.greatest("n_words", F.lit(1))


def default_rules() -> list[Rule]:
    inf = float("inf")
    return [
        Rule("length", F.col("n_words").cast("double"), (100, inf), (50, inf)),
        Rule("word_length", _per_word("word_chars"), (3, 9), (2, 14)),
        Rule("symbols", _per_word("n_symbols"), (0, 0.05), (0, 0.3)),
        Rule("marked_words", _per_word("n_marked"), (0, 0.05), (0, 0.2)),
        Rule("repeated_words", _per_word("n_repeat_words"), (0, 0.2), (0, 0.35)),
        Rule("repeated_lines", F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), (0, 0.1), (0, 0.5)),
        Rule("shouting", _per_word("n_shouted"), (0, 0.1), (0, 0.4)),
        Rule("vocabulary", F.col("n_distinct") / F.sqrt(F.greatest("n_words", F.lit(1))), (4, inf), (2, inf)),
    ]


def repeated_window_words(words: Column, n_words: Column, position_bits: int | None = None) -> Column:
    """Words inside 3-word windows that occur at least twice in the text.

    Each window becomes one number: a hash in the high bits, its position in the
    low ``position_bits``, as many as the text needs.  Sorted, equal windows are neighbours.  In
    long texts few bits are left for the hash, so different windows may look alike;
    those that do are sorted once more, by their words.
    """
    bits = F.length(F.bin(n_words)) if position_bits is None else F.lit(position_bits)
    windows = F.transform(
        F.sequence(F.lit(0), n_words - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits)
        .bitwiseOR(i.cast("long")),
    )
    position_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    hash_of = lambda w: F.call_function("shiftright", w, bits)
    alike = like_a_neighbour(windows, lambda v, w: hash_of(v).eqNullSafe(hash_of(w)))
    spelled = F.transform(
        F.transform(alike, lambda w: w.bitwiseAND(position_mask).cast("int")),
        lambda p: F.struct(*[F.get(words, p + k).alias(f"w{k}") for k in range(3)], p.alias("at")),
    )
    # A missing neighbour has no words and equals no window.
    same = lambda v, w: (v["w0"] == w["w0"]) & (v["w1"] == w["w1"]) & (v["w2"] == w["w2"])
    repeated = like_a_neighbour(spelled, lambda v, w: F.coalesce(same(v, w), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2))))
    return F.when(n_words >= 4, F.size(covered)).otherwise(0)


def like_a_neighbour(values: Column, equal: Callable[[Column, Column], Column]) -> Column:
    """Those of ``values`` that, in sorted order, equal the one before or after."""
    # The array around the sorted values gives them a name, so that they are sorted once.
    return F.transform(
        F.array(F.sort_array(values)),
        lambda s: F.filter(s, lambda w, i: equal(w, F.get(s, i + 1)) | equal(w, F.get(s, i - 1))),
    )[0]


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document the counts that the rules look at (``COUNTS``), all of the whole text."""
    text = text_or_empty()
    trimmed = F.btrim(text, F.lit(ASCII_SPACES))
    split = docs.select(
        "doc_id",
        text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SPACES_PATTERN))
        .alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
    )
    n_words = F.size("words")
    return split.select(
        "doc_id",
        n_words.cast("long").alias("n_words"),
        (F.char_length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS_PATTERN)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words"), n_words).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit(SYMBOLS_PATTERN + "+")).cast("long").alias("n_marked"),
        F.regexp_count("text", F.lit(r"[A-Z]{3,}")).cast("long").alias("n_shouted"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
    )


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and how often each rule votes -1, 0 or 1 on good and on bad ones."""

    prior: float
    good: list[dict[int, float]]
    bad: list[dict[int, float]]

    def prior_logit(self) -> float:
        return math.log(self.prior / (1 - self.prior))

    def weight(self, rule: int, vote: int) -> float:
        """What a rule's vote adds to the log-odds of good quality."""
        return math.log(self.good[rule][vote] / self.bad[rule][vote])

    def probability(self, votes: Sequence[int]) -> float:
        logit = self.prior_logit() + sum(self.weight(j, v) for j, v in enumerate(votes))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, logit))))


def fit_votes(
    patterns: Sequence[tuple[Sequence[int], int]],
    n_rules: int,
    rounds: int = 100,
    false_alarms: float = 0.005,
) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts, without labels.

    Rules are taken as independent given the quality.  What "good" means is fixed
    by one assumption: a rule votes "bad" on at most a share ``false_alarms`` of
    good documents, and at least ten times as often on bad ones.  Bad documents
    mostly break few rules and pass the others, so a "good" vote at most doubles
    the odds.  The result depends on the counts' proportions only.
    """
    model = VoteModel(
        0.8,
        [{1: 0.8, 0: 0.2, -1: false_alarms} for _ in range(n_rules)],
        [{1: 0.7, 0: 0.1, -1: 0.2} for _ in range(n_rules)],
    )
    total = sum(count for _, count in patterns)
    for _ in range(rounds if total else 0):
        # The starting model counts as much as a thousandth of the documents.
        mass = {True: total * 0.001 * model.prior, False: total * 0.001 * (1 - model.prior)}
        seen = {
            True: [{v: mass[True] / 3 for v in (1, 0, -1)} for _ in range(n_rules)],
            False: [{v: mass[False] / 3 for v in (1, 0, -1)} for _ in range(n_rules)],
        }
        for votes, count in patterns:
            p = model.probability(votes)
            for good, share in ((True, p * count), (False, (1 - p) * count)):
                mass[good] += share
                for j, vote in enumerate(votes):
                    seen[good][j][vote] += share
        share = min(0.99, max(0.01, mass[True] / (mass[True] + mass[False])))
        rates = {
            good: [{v: n / mass[good] for v, n in rule.items()} for rule in seen[good]] for good in seen
        }
        for good, bad in zip(rates[True], rates[False]):
            good[-1] = min(good[-1], false_alarms)
            bad[-1] = max(bad[-1], 10 * false_alarms)
            bad[1] = max(bad[1], good[1] / 2)
        model = VoteModel(share, rates[True], rates[False])
    return model


def judged(counts: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Add ``quality``, the probability that a document is good, to a table of counts.

    Only the number of documents per combination of votes reaches the driver:
    at most three to the power of the number of rules.
    """
    rules = list(rules or default_rules())
    votes = [rule.vote().alias(rule.name) for rule in rules]
    patterns = [
        (tuple(row)[:-1], row[-1]) for row in counts.select(*votes).groupBy(*[r.name for r in rules]).count().collect()
    ]
    model = fit_votes(patterns, len(rules))
    logit = F.lit(model.prior_logit())
    for j, rule in enumerate(rules):
        vote = rule.vote()
        logit = logit + (
            F.when(vote == 1, model.weight(j, 1)).when(vote == -1, model.weight(j, -1)).otherwise(model.weight(j, 0))
        )
    return counts.withColumn("quality", 1 / (1 + F.exp(-logit)))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document its counts, whether it fails the base limits, and whether it is kept.

    Base limits: at least 50 words, at most half of them in repeated 3-word
    windows.  A document within them is kept if its ``quality`` is at least 0.5.
    Null text has no words and fails.
    """
    counts = stored(text_counts(docs), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged(counts).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )

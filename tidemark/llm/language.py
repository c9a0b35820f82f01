"""Language identification in two steps: the language family, then the language.

Languages of one family look alike, so each step has linear support vector
machines of its own: one for every pair of families, and one for every pair of
languages within a family.  The classes with the most won pairs are predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import freed_after, stored
from tidemark.session import ship_package

UNDETERMINED = "und"

# Families of some languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": "de en nl af da no nb nn sv is fy lb",
    "romance": "fr es pt it ro ca gl oc",
    "slavic": "ru uk be pl cs sk bg mk sr hr bs sl",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indic": "hi mr ne bn pa gu or as",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
    "malayic": "id ms",
}
DIMENSIONS = 4096
# Bytes of letters stay (A-Z as a-z, and all bytes beyond ASCII); any other byte is a gap.
LETTERS = np.array(
    [b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)],
    dtype=np.uint32,
)


def family_of(lang: str) -> str:
    code = lang.lower().split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


def letter_features(text: str) -> np.ndarray:
    """Hashed counts of byte triples of the whole text, as square roots of length 1."""
    codes = LETTERS[np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8)]
    triples = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    triples = triples[(codes[:-2] != 32) | (codes[1:-1] != 32)]
    hashed = (triples * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.bincount(hashed, minlength=DIMENSIONS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


@dataclass(frozen=True)
class PairwiseModel:
    """One linear machine per pair of classes; a positive margin votes for the pair's first."""

    classes: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class per row, and a confidence from 0.5 to 1 (1 for a single class)."""
        votes = np.zeros((len(features), len(self.classes)))
        pairs = list(combinations(range(len(self.classes)), 2))
        if not pairs:
            return np.zeros(len(features), dtype=int), np.ones(len(features))
        chance = 1 / (1 + np.exp(-np.clip(2 * (features @ self.weights.T + self.offsets), -50, 50)))
        for column, (a, b) in enumerate(pairs):
            won = chance[:, column] >= 0.5
            votes[:, a] += won + 1e-3 * chance[:, column]
            votes[:, b] += ~won + 1e-3 * (1 - chance[:, column])
        best = votes.argmax(axis=1)
        least = np.ones(len(features))
        for column, (a, b) in enumerate(pairs):
            own = np.where(best == a, chance[:, column], np.where(best == b, 1 - chance[:, column], 1))
            least = np.minimum(least, own)
        return best, least


def fit_pairs(examples: DataFrame, column: str, classes: list[str]) -> PairwiseModel:
    """Fit the machines that separate the values ``classes`` of ``column`` from each other."""
    weights, offsets = [], []
    for a, b in combinations(classes, 2):
        rows = examples.filter(F.col(column).isin(a, b)).select(
            (F.col(column) == a).cast("double").alias("label"), array_to_vector("features").alias("features")
        )
        machine = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        weights.append(machine.coefficients.toArray())
        offsets.append(machine.intercept)
    return PairwiseModel(
        classes, np.array(weights, dtype=np.float32).reshape(-1, DIMENSIONS), np.array(offsets)
    )


@dataclass(frozen=True)
class LanguageModel:
    families: PairwiseModel
    languages: Mapping[str, PairwiseModel]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, score = self.families.predict(features)
        lang = np.empty(len(features), dtype=object)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            best, chance = self.languages[name].predict(features[rows])
            lang[rows] = np.array(self.languages[name].classes, dtype=object)[best]
            score[rows] *= chance
        return lang, score


def fit(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of labelled documents; None if there are none.

    About ``per_language`` documents of each language are used, picked by a hash
    of their text: a bounded sample, whatever the size of the table.
    """
    ship_package(labelled.sparkSession)
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {lang: n for lang, n in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    steps = 1_000_000
    share = F.lit(0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, max(1, int(steps * min(1, per_language / n)))).otherwise(share)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(letter_features)

    # A second Python function in these tasks would take a second worker for each.
    families = F.create_map(*[F.lit(name) for lang in counts for name in (lang, family_of(lang))])

    sample = usable.filter(F.pmod(F.xxhash64("text"), F.lit(steps)) < share)
    examples = stored(
        sample.select("lang", families[F.col("lang")].alias("family"), features("text").alias("features")),
        "language-examples",
    )
    members: dict[str, list[str]] = {}
    for lang, name in sorted(map(tuple, examples.select("lang", "family").distinct().collect())):
        members.setdefault(name, []).append(lang)
    return LanguageModel(
        fit_pairs(examples, "family", sorted(members)),
        {name: fit_pairs(examples, "lang", langs) for name, langs in members.items()},
    )


def identified(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), from each whole text alone.

    Null text and text without a letter give ``und`` with score 0.  Earlier
    columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    rest = docs.drop("lang_pred", "score")
    if model is None:
        return rest.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predictions(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for start in range(0, len(texts), 1000):
                part = texts.iloc[start : start + 1000]
                langs, scores = model.predict(np.stack([letter_features(t or "") for t in part]))
                found.append(pd.DataFrame({"lang": langs, "score": scores}))
            yield pd.concat(found, ignore_index=True)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        return freed_after(predictions(batches))

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = rest.withColumn("__found", predict("text")).withColumn("__known", has_letter)
    return found.withColumns(
        {
            "lang_pred": F.when(F.col("__known"), F.col("__found.lang")).otherwise(UNDETERMINED),
            "score": F.when(F.col("__known"), F.col("__found.score")).otherwise(0.0),
        }
    ).drop("__found", "__known")


def held_out_predictions(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a fifth of the documents held out of learning."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(5)) == 0
    rows = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(rows.filter(~F.col("held_out")))
    return identified(rows, model).select("doc_id", "held_out", "lang_pred", "score")

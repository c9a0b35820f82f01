"""Phrases whose words stand together more often than chance, by stripes.

A stripe belongs to a prefix, a phrase of up to four words, and counts the words
that follow it.  Tasks count stripes over their own texts; stripes of one prefix
are then merged word by word.  An entry of a merged stripe is the number of times
that the prefix goes on with the word, so the stripes hold the counts of all longer
phrases, the totals of the prefixes they start with, and the best extension of
each phrase.  A task hands its stripes on in a fixed number of blocks, as more and
more prefixes become frequent while a corpus grows.

Phrases below the minimum count are left out on the way, for no longer phrase around
them can reach it: first words are counted, then pairs of frequent words, then three
words of which both pairs are frequent, then longer phrases in which all threes are.
Tasks know frequent phrases by a table of bits of fixed size.  It may take a rare phrase for a frequent one, which
costs time only, as all counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.shingles import mixed
from tidemark.llm.word_arrays import Words, byte_set, text_groups, words_of
from tidemark.session import ship_package

LONGEST = 5
UNKNOWN_LANGUAGE = "und"
BREAKS = byte_set(b".,;:!?\n\x0b\x0c\r")
SEPARATORS = BREAKS | byte_set(b" \t")

# Bits of the table that tells frequent phrases from others: 16 MB.
FILTER_BITS = 1 << 27
# The words after a prefix that begins more than one in a thousand phrases, at most a
# thousand prefixes, are dealt to this many blocks; all words of the corpus to all blocks.
SHARE_OF_HOT = 1000
PARTS_OF_HOT = 64
BLOCKS = 256

STRIPES = (
    "lang string, size int, block int, prefixes array<string>, next array<array<string>>, counts array<array<long>>"
)


def word_codes(spellings: pa.Array) -> np.ndarray:
    """A 64-bit number for each spelling."""
    spellings = spellings.cast(pa.large_string())
    if not len(spellings):
        return np.empty(0, dtype=np.uint64)
    bounds = np.frombuffer(spellings.buffers()[1], dtype=np.int64)[spellings.offset :][: len(spellings) + 1]
    data = np.frombuffer(spellings.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    place = np.arange(len(data)) - np.repeat(bounds[:-1] - bounds[0], np.diff(bounds))
    weighted = mixed((data.astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64) + np.uint64(1))
    totals = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(weighted, dtype=np.uint64)))
    return mixed(totals[bounds[1:] - bounds[0]] - totals[bounds[:-1] - bounds[0]])


def extended(codes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Numbers of phrases from those of their first words and of their last word."""
    return mixed(codes * np.uint64(0x9E3779B97F4A7C15) + following)


def phrase_codes(langs: pa.Array, phrases: pa.Array) -> np.ndarray:
    """Numbers of whole phrases, whose words are joined by a space."""
    codes = word_codes(langs)
    words = words_of(phrases, byte_set(b" "))
    own = word_codes(words.spellings)[words.codes] if len(words.codes) else np.empty(0, dtype=np.uint64)
    place = np.arange(len(own)) - np.searchsorted(words.texts, words.texts)
    for k in range(LONGEST):
        at = place == k
        codes[words.texts[at]] = extended(codes[words.texts[at]], own[at])
    return codes


def grouped(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place of each distinct code, the number of its group at every place, and the groups' sizes."""
    _, first, group, counts = np.unique(codes, return_index=True, return_inverse=True, return_counts=True)
    return first, group, counts


class StripeCounter:
    """Counts the stripes of one batch of texts."""

    def __init__(self, sizes: range, frequent: np.ndarray | None, hot: np.ndarray):
        self.sizes = sizes
        self.frequent = frequent
        self.hot = hot

    def is_frequent(self, codes: np.ndarray) -> np.ndarray:
        slots = codes & np.uint64(FILTER_BITS - 1)
        return (self.frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    def stripes(self, lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        words = words_of(texts, SEPARATORS, BREAKS)
        if not len(words.codes):
            return
        own = word_codes(words.spellings)
        if self.frequent is None:
            counts = np.bincount(words.codes, minlength=len(own))
            nothing = pa.array([""], pa.large_string())
            yield self.packed(lang, 1, nothing, np.zeros(len(own), dtype=np.int64), own, words.spellings, counts)
            return
        codes = words.codes.astype(np.int64)
        single = extended(word_codes(pa.array([lang])), own)
        possible = self.possible_starts(words, codes, single, own)
        # Place of every phrase of the size reached so far, and number of its first words.
        places = np.flatnonzero(possible)
        prefix = codes[places]
        spelled, hashes = words.spellings, single
        for size in range(2, self.sizes.stop):
            if not len(places):
                return
            following = codes[places + size - 1]
            first, group, counts = grouped(prefix * len(own) + following)
            begins, goes_on = prefix[first], following[first]
            next_words = words.spellings.take(pa.array(goes_on))
            if size >= self.sizes.start:
                hot = np.isin(hashes[begins], self.hot)
                parts = np.where(hot, own[goes_on] % np.uint64(PARTS_OF_HOT), np.uint64(0))
                yield self.packed(lang, size, spelled, begins, extended(hashes[begins], parts), next_words, counts)
            if size + 1 == self.sizes.stop:
                return
            spelled = pc.binary_join_element_wise(
                spelled.take(pa.array(begins)), next_words, pa.scalar(" ", pa.large_string())
            )
            hashes = extended(hashes[begins], own[goes_on])
            prefix = group
            if size >= self.sizes.start:
                later = places + size + 1 - self.sizes.start
                longer = later < len(possible)
                longer[longer] = possible[later[longer]]
                places, prefix = places[longer], group[longer]

    def possible_starts(self, words: Words, codes: np.ndarray, single: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Where a phrase of the smallest size starts in which both phrases of one word less may be frequent."""
        shorter = self.sizes.start - 1
        hashes = single[codes]
        for k in range(1, shorter):
            hashes = extended(hashes[:-1], own[codes[k:]])
        known = self.is_frequent(hashes)
        last = len(codes) - shorter
        together = words.pieces[shorter:] == words.pieces[:last]
        return together & known[:-1] & known[1:]

    def packed(self, lang, size, prefixes, prefix, dealt, following, counts) -> pa.RecordBatch:
        """One row for each block, with its stripes; the numbers ``dealt`` tell the block of each entry."""
        blocks = (dealt % np.uint64(BLOCKS)).astype(np.int32)
        order = np.lexsort((prefix, blocks))
        prefix, blocks = prefix[order], blocks[order]
        new_block = np.append(True, blocks[1:] != blocks[:-1])
        stripes = np.flatnonzero(new_block | np.append(True, prefix[1:] != prefix[:-1]))
        entries = pa.array(np.append(stripes, len(order)), pa.int32())
        first = np.flatnonzero(new_block[stripes])
        inside = pa.array(np.append(first, len(stripes)), pa.int32())
        in_stripes = lambda values: pa.ListArray.from_arrays(inside, pa.ListArray.from_arrays(entries, values))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([lang] * len(first), pa.string()),
                pa.array(np.full(len(first), size, dtype=np.int32)),
                pa.array(blocks[stripes[first]]),
                pa.ListArray.from_arrays(inside, prefixes.take(pa.array(prefix[stripes])).cast(pa.string())),
                in_stripes(following.take(pa.array(order)).cast(pa.string())),
                in_stripes(pa.array(counts[order], pa.int64())),
            ],
            names=["lang", "size", "block", "prefixes", "next", "counts"],
        )


def merged_stripes(docs: DataFrame, counter: Callable[[], StripeCounter]) -> DataFrame:
    """Stripes of all texts, merged: ``lang``, ``size``, ``prefix``, ``next``, ``n``.

    ``size`` is the number of words of the prefix and the next word together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter()
        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                texts = batch.column("text").filter(pc.equal(langs, lang)).cast(pa.large_string())
                for start, end in text_groups(texts):
                    yield from own.stripes(lang, texts.slice(start, end - start))

    texts = docs.filter("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    entries = F.expr(
        """flatten(transform(arrays_zip(prefixes, next, counts), stripe ->
        transform(arrays_zip(stripe.next, stripe.counts), entry ->
        struct(stripe.prefixes AS prefix, entry.next AS next, entry.counts AS n))))"""
    )
    # The entries of a phrase are all in one block.
    return (
        texts.mapInArrow(count, STRIPES)
        .repartition("lang", "size", "block")
        .select("lang", "size", "block", F.inline(entries))
        .groupBy("lang", "size", "block", "prefix", "next")
        .agg(F.sum("n").alias("n"))
        .drop("block")
    )


def with_phrase(stripes: DataFrame) -> DataFrame:
    whole = F.when(F.col("size") == 1, F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return stripes.withColumn("phrase", whole)


def coded(phrases: DataFrame) -> DataFrame:
    """The number by which tasks know each phrase: ``code``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = phrase_codes(batch.column("lang"), batch.column("phrase"))
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], names=["code"])

    return phrases.select("lang", "phrase").mapInArrow(run, "code long")


def bit_table(phrases: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits, in which those of ``phrases`` are set."""
    slot = F.col("code").bitwiseAND(F.lit(FILTER_BITS - 1))
    rows = (
        coded(phrases)
        .select(F.shiftright(slot, 6).alias("place"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("place")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .toPandas()
    )
    found = np.zeros(FILTER_BITS >> 6, dtype=np.uint64)
    found[rows["place"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return found


def hot_codes(phrases: DataFrame, total: int) -> np.ndarray:
    """Numbers of the phrases that make up more than one in ``SHARE_OF_HOT`` words."""
    hot = phrases.filter(F.col("n") * SHARE_OF_HOT > total)
    return np.array([row.code for row in coded(hot).collect()], dtype=np.int64).view(np.uint64)


def frequent_phrases(docs: DataFrame, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to five words found at least ``min_count`` times, and the number of words.

    The first has ``lang``, ``size``, ``prefix``, ``next``, ``n`` and ``phrase``, the second ``lang`` and ``words``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    nothing = np.empty(0, dtype=np.uint64)
    words = stored(merged_stripes(docs, lambda: StripeCounter(range(1, 2), None, nothing)), "words")
    per_language = words.groupBy("lang").agg(F.sum("n").alias("words"))
    total = words.agg(F.sum("n")).first()[0] or 0
    found = [with_phrase(words.filter(F.col("n") >= min_count))]
    for sizes in (range(2, 3), range(3, 4), range(4, LONGEST + 1)):
        known = spark.sparkContext.broadcast((bit_table(found[-1]), hot_codes(found[-1], total)))
        longer = merged_stripes(docs, lambda sizes=sizes, known=known: StripeCounter(sizes, *known.value))
        found.append(with_phrase(stored(longer.filter(F.col("n") >= min_count), "phrases")))
    return reduce(DataFrame.unionByName, found), per_language


def collocations(
    docs: DataFrame, min_count: int = 100, per_language: int = 2000, subsumed_percent: int = 100
) -> DataFrame:
    """The best phrases of two to five words of each language.

    ``docs`` has ``lang`` (null: ``und``) and ``text``; null and empty texts have no
    words, repeated rows count as often as they stand there, and other columns play
    no part.  Without texts there are no rows.  A-Z count as a-z; phrases don't reach
    over ``.,;:!?`` or the end of a line.

    ``a`` is the number of times that a phrase occurs.  Cut into two, its parts occur
    ``l`` and ``r`` times, and it scores 1000 * a * n / (l * r), rounded down, where
    ``n`` is the number of words of the language; the cut with the lowest score
    counts, the first of equal ones.  A phrase is left out if a longer one around it
    occurs at least ``subsumed_percent`` as often.
    """
    phrases, words = frequent_phrases(docs, min_count)
    candidates = phrases.filter("size > 1")
    parts = F.split("phrase", " ")
    cut = candidates.select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    ).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(parts, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("rest"),
    )
    counts = phrases.filter(F.col("size") < LONGEST).select("lang", "phrase", "n")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (
        cut.join(counts.toDF("lang", "first", "l"), ["lang", "first"])
        .join(counts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(words.withColumnRenamed("words", "n"), "lang")
        .withColumns({"top": exact("a") * exact("n") * F.lit(1000), "bottom": exact("l") * exact("r")})
        .withColumn("score", F.expr("top div bottom"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("best"))
    )
    # A longer phrase occurs no more often than the phrases with one word more inside it.
    longer = candidates.filter("size > 2")
    without_first = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    extensions = (
        longer.select("lang", F.col("prefix").alias("phrase"), "n")
        .union(longer.select("lang", without_first.alias("phrase"), "n"))
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("extended"))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(extensions, ["lang", "phrase"], "left")
        .filter(F.col("extended").isNull() | (100 * F.col("extended") < subsumed_percent * F.col("a")))
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
        .withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= per_language)
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )

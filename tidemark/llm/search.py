"""Ranked search by words, with range maxima over posting lists.

The corpus is searched in blocks.  For each word of the queries a block has a posting
list, documents in order of their ids, with the word's weight in each document, and a
sparse table, which gives the largest weight between any two places of the list in two
steps.  The sum of these maxima over the words of a query bounds the score of every
document of an interval.  Intervals are taken best first.  An interval is cut at the
document that has the largest part in its bound, until few postings are left, which
are added up.  The search of a block ends when no interval can hold a better
document than those found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.word_arrays import byte_set, text_groups, words_of
from tidemark.session import ship_package

# Words are runs of letters and digits; beyond ASCII every character belongs to words.
SEPARATORS = byte_set(bytes(c for c in range(128) if not chr(c).isalnum()))

# Queries are answered in groups of about so many bytes of text.
QUERY_BYTES = 4 << 20
# Postings of a block, and those of an interval that are added up rather than cut.
BLOCK_POSTINGS = 1 << 19
FEW_POSTINGS = 1 << 11
# Tasks' results are ranked in so many parts before the parts' results are.
PARTS = 64

Found = tuple[int, int, int]


@dataclass(frozen=True)
class Queries:
    """Distinct words of several queries: query ``i`` has ``terms[bounds[i]:bounds[i + 1]]``."""

    ids: pa.Array
    words: pa.Array
    terms: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.terms[self.bounds[i] : self.bounds[i + 1]]


def query_words(ids: pa.Array, texts: pa.Array) -> Queries:
    """Rows with equal ids are one query."""
    encoded = ids.dictionary_encode(null_encoding="encode")
    words = words_of(texts, SEPARATORS)
    count = max(1, len(words.spellings))
    pairs = np.unique(encoded.indices.to_numpy(zero_copy_only=False)[words.texts].astype(np.int64) * count + words.codes)
    bounds = np.searchsorted(pairs // count, np.arange(len(encoded.dictionary) + 1))
    return Queries(encoded.dictionary, words.spellings, pairs % count, bounds)


def query_groups(queries: DataFrame, id_col: str) -> Iterator[Queries]:
    """All queries, in groups of bounded size; those with equal ids come together."""
    ids, texts, size = [], [], 0
    kind = queries.select(id_col).limit(0).toArrow().schema.field(0).type
    group = lambda: query_words(pa.array(ids, kind), pa.array(texts, pa.string()))
    for row in queries.filter("text is not null").select(id_col, "text").orderBy(id_col).toLocalIterator():
        if size > QUERY_BYTES and row[0] != ids[-1]:
            yield group()
            ids, texts, size = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1])
    if ids:
        yield group()


def term_counts(docs: DataFrame, words: pa.Array) -> DataFrame:
    """Per document with a word: ``doc_id``, its number of words ``n``, and the ``terms`` (numbers
    of ``words``) that it holds, each ``times`` many times."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            for start, end in text_groups(texts):
                found = words_of(texts.slice(start, end - start), SEPARATORS)
                lengths = np.bincount(found.texts, minlength=end - start)
                numbers = pc.index_in(found.spellings, words).fill_null(-1).to_numpy(zero_copy_only=False)
                terms = numbers[found.codes].astype(np.int64) if len(found.codes) else found.codes
                held = terms >= 0
                pairs, times = np.unique(found.texts[held] * len(words) + terms[held], return_counts=True)
                some = np.flatnonzero(lengths)
                bounds = np.append(np.searchsorted(pairs // len(words), some), len(pairs))
                lists = lambda values: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, end - start).take(pa.array(some)),
                        pa.array(lengths[some], pa.int64()),
                        lists(pairs % len(words)),
                        lists(times),
                    ],
                    names=["doc_id", "n", "terms", "times"],
                )

    return (
        docs.select("doc_id", "text")
        .filter("text is not null")
        .mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<int>")
    )


class Block:
    """Posting lists of documents in ascending order of their ids, with range maxima."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((docs, terms))
        self.ids = ids
        self.docs = docs[order]
        self.impacts = impacts[order]
        self.keys = terms[order].astype(np.int64) * len(ids) + self.docs
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.starts).max(initial=1))
        # best[k][i] is the place of the largest of the 2**k impacts from i on.
        best = [np.arange(len(order), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            last = best[-1]
            later = np.append(last[1 << k :], np.repeat(last[-1:], min(1 << k, len(last))))[: len(last)]
            best.append(np.where(self.impacts[later] > self.impacts[last], later, last))
        self.best = np.array(best)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Places of the largest impacts of the non-empty ranges from ``low`` up to ``high``."""
        steps = np.frexp((high - low).astype(np.float64))[1] - 1
        left, right = self.best[steps, low], self.best[steps, high - (1 << steps)]
        return np.where(self.impacts[right] > self.impacts[left], right, left)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, count: int, found: list[Found], few: int = FEW_POSTINGS
    ) -> None:
        """Add the best documents to ``found``, a heap of the ``count`` best so far.

        Its entries are (score, -id, number): the first is the one to go next.
        Intervals of at most ``few`` postings are added up.
        """
        held = (self.starts[terms + 1] > self.starts[terms]) & (weights > 0)
        terms, weights = terms[held], weights[held]
        heap: list[tuple] = []

        def push(first: int, end: int, low: np.ndarray, high: np.ndarray, kept: np.ndarray) -> None:
            some = high > low
            if first < end and some.any():
                low, high, kept = low[some], high[some], kept[some]
                places = self.largest(low, high)
                parts = self.impacts[places] * weights[kept]
                entry = (-int(parts.sum()), first, end, low, high, kept, int(self.docs[places[parts.argmax()]]))
                if better(-entry[0], first):
                    heapq.heappush(heap, entry)

        def better(score: int, doc: int) -> bool:
            return score > 0 and (len(found) < count or (score, -int(self.ids[doc])) > found[0][:2])

        push(0, len(self.ids), self.starts[terms], self.starts[terms + 1], np.arange(len(terms)))
        while heap and better(-heap[0][0], heap[0][1]):
            _, first, end, low, high, kept, middle = heapq.heappop(heap)
            lengths = high - low
            if lengths.sum() <= few:
                places = np.arange(lengths.sum()) + np.repeat(low - (np.cumsum(lengths) - lengths), lengths)
                # Scores stay far below 2**53, so doubles hold them exactly.
                scores = np.bincount(
                    self.docs[places] - first, self.impacts[places] * np.repeat(weights[kept], lengths)
                ).astype(np.int64)
                least = found[0][0] if len(found) == count else 1
                for doc in np.flatnonzero(scores >= least).tolist():
                    self.add(found, count, int(scores[doc]), first + doc)
                continue
            offsets = terms[kept] * len(self.ids) + middle
            cut = np.clip(np.searchsorted(self.keys, offsets), low, high)
            after = np.clip(np.searchsorted(self.keys, offsets + 1), low, high)
            own = after > cut
            score = int((self.impacts[cut[own]] * weights[kept[own]]).sum())
            self.add(found, count, score, middle)
            push(first, middle, low, cut, kept)
            push(middle + 1, end, after, high, kept)

    def add(self, found: list[Found], count: int, score: int, doc: int) -> None:
        entry = (score, -int(self.ids[doc]), doc)
        if len(found) < count:
            heapq.heappush(found, entry)
        elif entry[:2] > found[0][:2]:
            heapq.heapreplace(found, entry)


def blocks_of(batches: Iterator[pa.RecordBatch], n_terms: int, size: int) -> Iterator[Block]:
    """Blocks of whole batches of documents, with ``size`` postings or little more."""
    held: list[pa.RecordBatch] = []

    def block() -> Block:
        table = pa.Table.from_batches(held).combine_chunks().sort_by("doc_id")
        terms, times = table["terms"].combine_chunks(), table["times"].combine_chunks()
        docs = np.repeat(np.arange(len(table)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        tf = times.flatten().to_numpy().astype(np.int64)
        norm = table["norm"].to_numpy()[docs]
        impacts = (1_000_000_000 * tf) // (1000 * tf + 20 * norm)
        return Block(table["doc_id"].to_numpy(), docs, terms.flatten().to_numpy(), impacts, n_terms)

    postings = 0
    for batch in batches:
        held.append(batch)
        postings += pc.sum(pc.list_value_length(batch.column("terms"))).as_py() or 0
        if postings >= size:
            yield block()
            held, postings = [], 0
    if postings:
        yield block()


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    count: int = 50,
    query_id: str = "item_id",
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """The ``count`` best documents for each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has a whole number ``doc_id`` and ``text``, ``queries`` an id and ``text``;
    other columns play no part.  Null and empty texts hold no words: such queries find
    nothing, and such documents are neither found nor counted.  Documents without an id
    count in the statistics, but can't be named and so are not listed.  A repeated row
    of ``docs`` is a document of its own; queries with equal ids are one.  Of equal
    scores the smaller ``doc_id`` comes first, and documents that score 0 are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = queries.schema[query_id].dataType.simpleString()
    schema = f"`{query_id}` {kind}, doc_id long, score long"
    results = [spark.createDataFrame([], schema)]
    for group in query_groups(queries, query_id):
        if len(group.words):
            results.append(answered(docs, group, count, schema, block_postings))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    best_first = [F.desc("score"), F.asc("doc_id")]
    in_part = Window.partitionBy(query_id, "part").orderBy(*best_first)
    of_query = Window.partitionBy(query_id).orderBy(*best_first)
    return (
        found.withColumn("part", F.spark_partition_id() % PARTS)
        .withColumn("rank", F.row_number().over(in_part))
        .filter(F.col("rank") <= count)
        .withColumn("rank", F.row_number().over(of_query))
        .filter(F.col("rank") <= count)
        .select(query_id, "rank", "doc_id", "score")
    )


def answered(docs: DataFrame, queries: Queries, count: int, schema: str, block_postings: int) -> DataFrame:
    """The best documents of every task for each of ``queries``."""
    spark = docs.sparkSession
    postings = stored(term_counts(docs, queries.words), "postings")
    n_docs, n_words = postings.agg(F.count("*"), F.sum("n")).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array(
        [
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(term, 0) + 1)))
            for term in range(len(queries.words))
        ],
        dtype=np.int64,
    )
    shared = spark.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        found: list[list[Found]] = [[] for _ in queries.ids]
        for block in blocks_of(batches, len(weights), block_postings):
            for i, best in enumerate(found):
                terms = queries.of(i)
                block.search(terms, weights[terms], count, best)
        rows = [(i, -doc_id, score) for i, best in enumerate(found) for score, doc_id, _ in best]
        if rows:
            numbers, doc_ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [queries.ids.take(pa.array(numbers)), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())],
                names=[schema.split("`")[1], "doc_id", "score"],
            )

    # A document's length against the mean: 50 for the shortest, 100 for one of mean length.
    norm = F.expr(f"50 + (cast(50 * n as decimal(20, 0)) * {n_docs}L) div {n_words or 1}L")
    found = postings.filter("doc_id is not null and size(terms) > 0")
    return found.select(F.col("doc_id").cast("long"), norm.alias("norm"), "terms", "times").mapInArrow(search, schema)

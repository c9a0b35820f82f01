"""Near-duplicate texts: an exact similarity join on sets of word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  All sets order their shingles alike.  Two similar sets must share
shingles among the first few of each, so only these are compared at first:

1. Ordered by hash, sets whose first shingles occur in too few other sets are
   dropped.  Most documents go here, at the price of one grouped count, which
   also tells the frequent shingles.  The remaining sets order these last.
2. Small sets list all pairs of shingles from their beginnings and meet on equal
   pairs.  Large sets meet in inverted lists of single shingles.  The boundary
   is the one at which listing pairs and scanning lists cost least together.
3. Each set is checked against one central partner first.  From then on only sets
   of different components are compared, on long lists by small sketches that
   rule out most pairs.  So a group of thousands of near copies needs few full
   comparisons, and no link between different components is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import compare_in_groups, two_blocks
from tidemark.llm.common import document_key, freed_after, stored
from tidemark.llm.graph import connected_components
from tidemark.llm.shingles import set_id, shingle_sets
from tidemark.session import ship_package

# Largest set size that may count as small; pairs grow with the square of the size.
LARGEST_SMALL_SET = 60
# Bits of the table that tells which sets are still candidates; 8 MB, whatever the input.
FILTER_BITS = 1 << 26
FILTER_PAGE = 1 << 15
# Shingles found this often among first ones count as frequent; of these, this many are told apart.
FREQUENT, MOST_FREQUENT = 20, 200_000
# On lists of up to this many sets pairs are formed by a join, on longer ones in blocks.
SHORT_LIST = 50
SKETCH_BITS = 512
# Sketches are compared in blocks of so many sets, a slice of a block at a time.
SKETCH_BLOCK, SLICE = 10_000, 500


def missing_allowed(size: np.ndarray | int, percent: int):
    """Shingles of a set of ``size`` that a similar set may lack."""
    return size - (percent * size + 99) // 100


def extra_first(size: np.ndarray | int):
    """Shingles that similar sets must share among their first ones in step 1."""
    return 1 + size // 12


def map_texts(docs: DataFrame, rows_of: Callable, schema: str) -> DataFrame:
    """Apply ``rows_of(id, key, text)``, which returns a frame or None, to every document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                found = rows_of(part)
                if len(found):
                    yield found

    ship_package(docs.sparkSession)
    return docs.mapInPandas(lambda batches: freed_after(run(batches)), schema)


def document_sets(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``doc_key``, ``size`` of its set and ``set_id``."""

    def describe(part: pd.DataFrame) -> pd.DataFrame:
        sets = pd.Series(shingle_sets(part["text"]), index=part.index, dtype=object)
        return pd.DataFrame(
            {
                "doc_id": part["doc_id"],
                "doc_key": part["doc_key"],
                "size": sets.map(len),
                "set_id": sets.map(set_id),
            }
        )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", document_key().alias("doc_key"), "text")
    return map_texts(rows, describe, f"doc_id {id_type}, doc_key long, size long, set_id long")


def first_shingles(docs: DataFrame, percent: int) -> DataFrame:
    """The first shingles of every document's set: ``shingle``, ``set_id``."""

    def describe(part: pd.DataFrame) -> pd.DataFrame:
        sets = [s for s in shingle_sets(part["text"]) if len(s)]
        firsts = [s[: missing_allowed(len(s), percent) + extra_first(len(s))] for s in sets]
        if not firsts:
            return pd.DataFrame({"shingle": [], "set_id": []}, dtype="int64")
        return pd.DataFrame(
            {
                "shingle": np.concatenate(firsts),
                "set_id": np.repeat([set_id(s) for s in sets], [len(f) for f in firsts]),
            }
        )

    return map_texts(docs.select("text"), describe, "shingle long, set_id long")


def first_shingle_counts(docs: DataFrame, percent: int) -> DataFrame:
    """What the first shingles tell about sets and about shingles: ``frequent``, ``id``, ``n``.

    For a set, ``n`` is how many of its first shingles no other set has.  For a
    frequent shingle, it is how often it occurs among the first ones.
    """
    counted = (
        first_shingles(docs, percent)
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"), F.count("*").alias("n"))
    )
    alone = F.col("set_id") == F.col("last")
    return (
        counted.filter(alone | (F.col("n") >= FREQUENT))
        .select(
            (~alone).alias("frequent"),
            F.when(alone, F.col("set_id")).otherwise(F.col("shingle")).alias("id"),
            F.when(alone, 1).otherwise(F.col("n")).alias("n"),
        )
        .groupBy("frequent", "id")
        .agg(F.sum("n").alias("n"))
    )


def candidate_sets(counts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sets that share enough of their first shingles with other sets: ``set_id``."""
    alone = counts.filter("not frequent").select(F.col("id").alias("set_id"), "n")
    lacking = F.col("size") - F.expr(f"({percent} * size + 99) div 100")
    return (
        sets.filter("size > 1")
        .select("set_id", "size")
        .distinct()
        .join(alone, "set_id", "left")
        .filter(F.coalesce("n", F.lit(0)) <= lacking)
        .select("set_id")
    )


def frequent_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles in the order of their hashes, and the rank of each by frequency."""
    top = counts.filter("frequent").orderBy(F.desc("n"), "id").limit(MOST_FREQUENT).select("id").toPandas()
    shingles = top["id"].to_numpy(dtype=np.int64)
    order = np.argsort(shingles)
    return shingles[order], (len(shingles) - np.arange(len(shingles)))[order]


def rarest_first(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Put frequent shingles last, the most frequent at the very end; others stay in hash order."""
    known, ranks = frequent
    if not len(known):
        return shingles
    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return shingles[np.argsort(np.where(known[place] == shingles, ranks[place], 0), kind="stable")]


def membership_bits(candidates: DataFrame) -> np.ndarray:
    """A fixed-size table of bits; a set whose bit is 0 is no candidate."""
    place = F.pmod("set_id", F.lit(FILTER_BITS))
    pages = (
        candidates.groupBy((place / FILTER_PAGE).cast("int").alias("page"))
        .agg(F.bitmap_construct_agg(place % FILTER_PAGE).alias("bits"))
        .collect()
    )
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for page, bits in pages:
        table[page * FILTER_PAGE // 8 : (page + 1) * FILTER_PAGE // 8] = np.frombuffer(bytes(bits), dtype=np.uint8)
    return table


def full_sets(docs: DataFrame, candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """The whole sets of the candidates, once each, rarest shingles first: ``set_id``, ``shingles``, ``size``."""
    context = docs.sparkSession.sparkContext
    bits = context.broadcast(membership_bits(candidates))
    frequent = context.broadcast(frequent_shingles(counts))

    def describe(part: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for shingles in shingle_sets(part["text"]):
            name = set_id(shingles)
            place = name % FILTER_BITS
            if bits.value[place >> 3] >> (place & 7) & 1:
                found[name] = rarest_first(shingles, frequent.value)
        return pd.DataFrame({"set_id": list(found), "shingles": list(found.values())})

    return (
        map_texts(docs.select("text"), describe, "set_id long, shingles array<long>")
        .join(candidates, "set_id", "left_semi")
        .groupBy("set_id")
        .agg(F.first("shingles").alias("shingles"))
        .withColumn("size", F.size("shingles"))
    )


def small_set_boundary(lists: DataFrame, percent: int) -> int:
    """Largest set size for which listing pairs is cheaper than scanning lists.

    ``lists`` has a row per first shingle: ``key``, ``set_id``, ``size``.  A set of
    ``size`` lists a fixed number of pairs, or scans the lists of its shingles.
    """
    scanned = (
        lists.join(lists.groupBy("key").agg(F.count("*").alias("length")), "key")
        .filter(F.col("size") <= LARGEST_SMALL_SET)
        .groupBy("size")
        .agg(F.count_distinct("set_id").alias("sets"), F.sum("length").alias("scanned"))
        .orderBy("size")
        .collect()
    )
    best, boundary, saved = 0, 0, 0
    for size, sets, entries in scanned:
        firsts = missing_allowed(size, percent) + 2
        saved += entries - sets * firsts * (firsts - 1) // 2
        if saved > best:
            best, boundary = saved, size
    return boundary


def meeting_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Keys on which similar sets meet: ``key``, ``set_id``."""
    lacking = F.col("size") - F.expr(f"({percent} * size + 99) div 100")
    lists = sets.select(
        F.explode(F.slice("shingles", F.lit(1), (lacking + 1).cast("int"))).alias("key"), "set_id", "size"
    )
    boundary = small_set_boundary(lists, percent)
    first = F.slice("shingles", F.lit(1), (lacking + 2).cast("int"))
    pairs = F.flatten(
        F.transform(
            first,
            lambda a, i: F.transform(
                F.slice(first, i + 2, F.size(first)), lambda b: F.xxhash64(a, b)
            ),
        )
    )
    small = sets.filter(F.col("size") <= boundary).select(F.explode(pairs).alias("key"), "set_id")
    # Sets just below the boundary may be similar to sets above it and meet those in the lists.
    large = lists.filter(100 * F.col("size") >= percent * (boundary + 1)).select("key", "set_id")
    return small.union(large)


def verified(pairs: DataFrame, sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets reach the similarity.

    Sketches (``known``) rule out most pairs first.  What remains is stored, so
    that its size is known: if it is small, the large table of sets stays in place
    and only the sets that occur in pairs are moved.
    """
    sketch = lambda name: known.toDF(name, f"size_{name}", f"sketch_{name}")
    apart = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, n: total + n,
    )
    possible = stored(
        pairs.join(sketch("a"), "a")
        .join(sketch("b"), "b")
        .filter((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b")))
        .select("a", "b"),
        "possible-links",
    )
    side = lambda name: possible.join(
        sets.select(
            F.col("set_id").alias(name), F.col("shingles").alias(f"in_{name}"), F.col("size").alias(f"size_{name}")
        ),
        name,
    )
    common = F.size(F.array_intersect("in_a", "in_b"))
    return (
        side("a")
        .join(side("b"), ["a", "b"])
        .filter(100 * common >= percent * (F.col("size_a") + F.col("size_b") - common))
        .select("a", "b")
    )


def first_partners(keys: DataFrame) -> DataFrame:
    """For every set one partner to check first: ``a``, ``b``.

    In each list all sets meet its most central one, that which meets most others;
    of these meetings, the most frequent one counts.
    """
    lists = keys.join(keys.groupBy("key").agg(F.count("*").alias("length")).filter("length > 1"), "key")
    central = lists.groupBy("set_id").agg(F.sum("length").alias("meetings"))
    middle = (
        lists.join(central, "set_id").groupBy("key").agg(F.max(F.struct("meetings", "set_id"))["set_id"].alias("b"))
    )
    return (
        lists.join(middle, "key")
        .filter("set_id != b")
        .groupBy(F.col("set_id").alias("a"), "b")
        .agg(F.count("*").alias("n"))
        .groupBy("a")
        .agg(F.max(F.struct("n", "b"))["b"].alias("b"))
    )


def sketches(sets: DataFrame) -> DataFrame:
    """A fixed-size sketch of each set: ``member``, ``size``, ``sketch``.

    Every shingle flips one bit.  So two sets differ in at least as many shingles
    as their sketches differ in bits.
    """

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flips = [np.bincount(s & (SKETCH_BITS - 1), minlength=SKETCH_BITS) & 1 for s in batch["shingles"]]
            packed = [np.packbits(f.astype(np.uint8)).view(np.int64) for f in flips]
            yield pd.DataFrame({"member": batch["set_id"], "size": batch["size"], "sketch": packed})

    return sets.select("set_id", "size", "shingles").mapInPandas(
        lambda batches: freed_after(describe(batches)), "member long, size long, sketch array<long>"
    )


def possible_links(percent: int, closest: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A comparison of sketches: pairs of different components that may be similar.

    With ``closest`` each set gives its closest such partner only.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right, _ = two_blocks(rows)
        found = [pd.DataFrame({"a": [], "b": []}, dtype="int64")]
        if len(right):
            bits = lambda part: np.stack(part["sketch"].to_list()).view(np.uint64)
            b_bits, b_size = bits(right), right["size"].to_numpy()[None, :]
            b_component, b_member = right["component"].to_numpy(), right["member"].to_numpy()
            for start in range(0, len(left), SLICE):
                part = left.iloc[start : start + SLICE]
                a_bits, a_size = bits(part), part["size"].to_numpy()[:, None]
                apart = np.zeros((len(part), len(right)), dtype=np.int16)
                for k in range(a_bits.shape[1]):
                    apart += np.bitwise_count(a_bits[:, k, None] ^ b_bits[None, :, k])
                possible = (
                    (part["component"].to_numpy()[:, None] != b_component)
                    & (100 * np.minimum(a_size, b_size) >= percent * np.maximum(a_size, b_size))
                    & ((100 + percent) * apart.astype(np.int64) <= (100 - percent) * (a_size + b_size))
                )
                if closest:
                    apart = np.where(possible, apart, SKETCH_BITS + 1)
                    a, b = np.arange(len(part)), apart.argmin(axis=1)
                    a, b = a[possible[a, b]], b[possible[a, b]]
                else:
                    a, b = np.nonzero(possible)
                a, b = part["member"].to_numpy()[a], b_member[b]
                found.append(pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates())
        return pd.concat(found, ignore_index=True)

    return compare


def crossing_pairs(placed: DataFrame) -> DataFrame:
    """Pairs of sets of different components on short lists: ``a``, ``b``."""
    other = placed.select("key", F.col("set_id").alias("b"), F.col("component").alias("component_b"))
    return (
        placed.filter(F.col("length") <= SHORT_LIST)
        .join(other, "key")
        .filter("set_id < b and component != component_b")
        .select(F.col("set_id").alias("a"), "b")
        .distinct()
    )


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Components of similar sets: ``node``, ``component``; sets without a partner are left out."""
    keys = stored(meeting_keys(sets, percent), "meeting-keys")
    known = stored(sketches(sets), "sketches")
    links = stored(verified(first_partners(keys), sets, known, percent), "near-links")
    groups = connected_components(links)
    # One more round joins most of what belongs together; the last one compares all that is still apart.
    for closest in (True, False):
        component = F.coalesce("component", "set_id").alias("component")
        placed = keys.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
            "key", "set_id", component
        )
        lists = (
            placed.groupBy("key", "component")
            .agg(F.count("*").alias("n"))
            .groupBy("key")
            .agg(
                F.sum("n").alias("length"),
                F.max(F.struct("n", "component"))["component"].alias("main"),
                F.count("*").alias("parts"),
            )
            .filter("parts > 1")
            .drop("parts")
        )
        if closest:
            lists = lists.filter(F.col("length") > SHORT_LIST)
        placed = stored(placed.join(lists, "key"), "open-lists")
        long = placed.filter(F.col("length") > SHORT_LIST)
        # Members of a list's largest component meet the others only, not each other.
        in_main = F.col("component") == F.col("main")
        members = long.select(F.col("key").alias("group"), F.col("set_id").alias("member"), in_main.alias("settled"))
        components = long.select(F.col("set_id").alias("member"), "component").distinct()
        pairs = compare_in_groups(
            members,
            known.join(components, "member"),
            possible_links(percent, closest),
            "a long, b long",
            SKETCH_BLOCK,
        ).distinct()
        if not closest:
            pairs = pairs.union(crossing_pairs(placed)).distinct()
        links = stored(links.union(verified(pairs, sets, known, percent)), "near-links")
        groups = connected_components(links)
    return groups


def grouped_documents(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Documents with words, each with the ``component`` of its set, and those without words."""
    sets = stored(document_sets(docs), "document-sets")
    counts = stored(first_shingle_counts(docs, percent), "first-shingles")
    candidates = stored(candidate_sets(counts, sets, percent), "candidate-sets")
    groups = linked_sets(stored(full_sets(docs, candidates, counts), "shingle-sets"), percent)
    placed = (
        sets.filter("size > 0")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    return placed, sets.filter("size = 0")


def near_duplicate_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``doc_key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable by links between documents
    with a Jaccard similarity of at least ``percent`` / 100.  A null text, or one
    without words, has no shingles and links with nothing.
    """
    placed, wordless = grouped_documents(docs, percent)
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    with_words = placed.join(smallest, "component").select("doc_id", "doc_key", "size", "component_id")
    without = wordless.select("doc_id", "doc_key", "size", F.col("doc_id").alias("component_id"))
    return with_words.union(without).withColumnRenamed("size", "n_shingles")


def one_per_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents, only one of each group of near copies.

    It is the one with the smallest doc_id, null last, then with the smallest key.
    Rows equal in id and text count as one document, also without words.
    """
    placed, wordless = grouped_documents(docs, percent)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key")
    firsts = (
        placed.groupBy("component")
        .agg(F.min(order).alias("first"))
        .select("first.doc_id", "first.doc_key")
        .union(wordless.select("doc_id", "doc_key"))
        .toDF("__id", "__key")
    )
    same = (F.col("__doc_key") == F.col("__key")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    return (
        docs.withColumn("__doc_key", document_key())
        .join(firsts, same, "left_semi")
        .dropDuplicates(["__doc_key", "doc_id"])
        .select(*docs.columns)
    )

"""Mixing sources to target weights under a curriculum that changes over time.

Each source has a weight schedule over training time 0 to 1.  Its integral is
the source's share of all words taken.  Inverting the cumulative demand gives
the moment at which a source's n-th word is due, so every document copy gets a
training position, and sorting by position yields the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import count_words, stored, text_or_empty, with_places

# Documents of a source are put in order inside this many slices of the source.
SLICES = 256


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int
) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``weight``, ``target``.

    ``weights`` repeat over the sources in code-point order, null last.  The
    sources share ``share`` times all words by weight; no target exceeds
    ``max_repeats`` times its source's words, and what is cut off is shared
    among the others by weight until none is above.  The table has one row per
    source; it is ordered twice by a window, never collected.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = totals.withColumn(
        "weight", F.get(cycle, (F.row_number().over(by_name) - 1) % len(weights))
    ).withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources reach their cap in the order of cap per weight.  A source is capped
    # if the level that the remaining words would give it lies above its cap.
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).orderBy(
        F.lit(0)
    )
    levels = weighted.withColumn(
        "level",
        (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        / F.sum("weight").over(later),
    )
    capped = F.col("cap") <= F.col("level") * F.col("weight")
    final_level = F.min(F.when(~capped, F.struct(F.col("cap") / F.col("weight"), "level"))).over(
        everywhere
    )["level"]
    return levels.withColumn("final", final_level).select(
        "source",
        "source_size",
        "weight",
        F.when(capped, F.col("cap")).otherwise(F.col("final") * F.col("weight")).alias("target"),
    )


def due_time(fraction: Column, start: Column, end: Column) -> Column:
    """When a source has delivered ``fraction`` of its words.

    The source's weight runs linearly from ``start`` to ``end`` (mean 1) over
    training time, so the words due by time t are ``start*t + (end-start)*t*t/2``
    of all; this solves that equation for t.
    """
    slope = end - start
    root = F.sqrt(F.greatest(start * start + slope * fraction * 2, F.lit(0.0)))
    return F.when(F.abs(slope) < 1e-9, fraction).otherwise((root - start) / slope)


def mixed(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_repeats: int = 2,
    tilt: float = 0.5,
) -> DataFrame:
    """How much the mix takes of each document, and when.

    Adds ``size`` (words), ``source_size``, ``target`` (words to take from its
    source), ``copies`` and ``positions`` (training time of each copy, 0 to 1).
    Whole copies are taken: every document as often as the target covers the
    source completely, and once more while the source's words, counted in a
    fixed pseudo-random order, have not reached the rest.  Taken words differ
    from the target by less than one document.  ``tilt`` makes sources of more
    than average weight fade out over training and the others grow.  A null text
    or one without words has size 0 and is taken as part of its source.
    """
    rest = docs.drop("size", "source_size", "target", "copies", "positions")
    rows = rest.withColumn("size", count_words(text_or_empty()))
    order = F.xxhash64("doc_id", "source", "size")
    sizes = stored(
        rows.select("doc_id", "source", "size", order.alias("order")), "document-sizes"
    ).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    plan = source_targets(sizes, weights, share, max_repeats)
    mean = F.avg("weight").over(Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    plan = plan.withColumn("start", F.when(F.col("weight") > mean, 1 + tilt).otherwise(1 - tilt))

    # Words before each slice of a source, then inside the slice: no task orders a whole source.
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("source").alias("o_source"),
        F.col("slice").alias("o_slice"),
        F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("offset"),
    )
    starts = offsets.join(
        plan.withColumnRenamed("source", "p_source"), F.col("o_source").eqNullSafe(F.col("p_source"))
    ).drop("p_source")
    inside = (
        Window.partitionBy("source", "slice")
        .orderBy("order", "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = sizes.withColumn("upto", F.sum("size").over(inside)).join(
        starts, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("slice") == F.col("o_slice"))
    )
    reached = F.col("offset") + F.col("upto") - F.col("size") / 2
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    left = F.col("target") - whole * F.col("source_size")
    copies = (whole + F.when(reached < left, 1).otherwise(0)).cast("int")
    progress = lambda k: (reached + k * F.col("source_size")) / F.greatest("target", F.lit(1.0))
    return placed.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        F.transform(
            F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>")),
            lambda k: due_time(F.least(progress(k), F.lit(1.0)), F.col("start"), 2 - F.col("start")),
        ).alias("positions"),
    )


def in_training_order(rows: DataFrame) -> DataFrame:
    """``rows`` once for each of their ``__positions``, sorted by ``__position``, ties by ``doc_id``.

    The sort is a range sort, so no task sees more than its range of positions.
    """
    return rows.withColumn("__position", F.explode("__positions")).drop("__positions").orderBy("__position", "doc_id")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, one row per copy, sorted by training position.

    Columns of ``docs`` pass through unchanged.
    """
    plan = mixed(docs, **options).select(
        F.col("doc_id").alias("__id"),
        F.col("source").alias("__source"),
        F.col("size").alias("__size"),
        F.col("positions").alias("__positions"),
    )
    plan = plan.dropDuplicates(["__id", "__source", "__size"])
    rows = docs.withColumn("__words", count_words(text_or_empty()))
    due = rows.join(
        plan,
        F.col("doc_id").eqNullSafe(F.col("__id"))
        & F.col("source").eqNullSafe(F.col("__source"))
        & (F.col("__words") == F.col("__size")),
    )
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return in_training_order(due.select(*columns, "__positions")).drop("__position")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document the words it has, its source's words and target, and what the mix takes.

    ``taken`` (words), ``positions`` and ``places`` (rows of the mix, from 0) are read back
    from the mix in training order.  Documents that are not taken have 0 and empty arrays.
    """
    plan = stored(mixed(docs), "mix-plan").withColumn("row", F.monotonically_increasing_id())
    copies = plan.select("row", "doc_id", "size", F.col("positions").alias("__positions"))
    mix, (file, row_of_file) = with_places(stored(in_training_order(copies), "mix-order"))
    earlier = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    # One row per file of the stored mix.
    files = mix.groupBy(file).count().select(file, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    taken = (
        mix.join(F.broadcast(files), file)
        .groupBy("row")
        .agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list(F.struct((F.col("before") + F.col(row_of_file)).alias("place"), "__position"))).alias("copies"),
        )
        .select("row", "taken", F.col("copies.__position").alias("positions"), F.col("copies.place").alias("places"))
    )
    return plan.drop("positions").join(taken, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("positions", F.array().cast("array<double>")).alias("positions"),
        F.coalesce("places", F.array().cast("array<long>")).alias("places"),
    )

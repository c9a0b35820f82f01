"""Comparing all members of groups of any size, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import freed_after

# Groups are compared in blocks of about this many members.
BLOCK = 1000


def compare_in_groups(
    members: DataFrame,
    details: DataFrame,
    compare: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    block: int = BLOCK,
) -> DataFrame:
    """Run ``compare`` over all pairs of blocks of each group of at least two members.

    ``members`` has ``group`` and ``member``; ``details`` has what ``compare`` needs
    of each ``member``.  A large group is cut into blocks, and every pair of blocks
    is a task's work of bounded size, so no task needs a whole group.  ``compare``
    gets the rows of one pair of blocks, with ``block``, ``first`` and ``second``.

    ``members`` may also have ``settled``, true for those that need no comparison
    among themselves.  They lie in blocks of their own, and a group of n settled
    members and a few others takes about n rows, not n times its blocks.
    """
    settled = F.col("settled") if "settled" in members.columns else F.lit(False)
    members = members.select("group", "member", settled.alias("settled"))
    blocks = lambda rows: F.ceil(F.count_if(rows) / block).cast("int")
    sizes = (
        members.groupBy("group")
        .agg(F.count("*").alias("n"), blocks(~F.col("settled")).alias("open"), blocks(F.col("settled")).alias("closed"))
        .filter("n > 1 and open > 0")
    )
    number = F.xxhash64("member")
    own = F.when(F.col("settled"), F.col("open") + F.pmod(number, "closed")).otherwise(F.pmod(number, "open"))
    others = F.col("open") + F.when(F.col("settled"), 0).otherwise(F.col("closed"))
    placed = (
        members.join(sizes, "group")
        .withColumn("block", own.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select(
            "group",
            F.least("block", "other").alias("first"),
            F.greatest("block", "other").alias("second"),
            "block",
            "member",
        )
    )
    keys = ["group", "first", "second"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            held = rows[last]
            found = [compare(part) for _, part in rows[~last].groupby(keys, sort=False)]
            if found:
                yield pd.concat(found, ignore_index=True)
        if held is not None:
            yield compare(held)

    return (
        placed.join(details, "member")
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInPandas(lambda batches: freed_after(run(batches)), schema)
    )


def two_blocks(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, bool]:
    """The two blocks of a comparison, and whether they are one and the same."""
    first, second = int(rows["first"].iloc[0]), int(rows["second"].iloc[0])
    return rows[rows["block"] == first], rows[rows["block"] == second], first == second

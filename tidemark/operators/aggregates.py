"""Grouped aggregates written as user-defined aggregate functions would be.

* ``top_two``: a table aggregate giving, per group, the two largest positive
  values with their ranks; a value that occurs twice fills both ranks.
* ``weighted_average``: sum(score * weight) / sum(weight) per group, in
  64-bit integers before the division; null when the weights sum to 0.

Both aggregate partially before the shuffle: ``top_two`` first counts each
(group, value) pair, so a hot group is reduced to its distinct values before
any ranking happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_two(df: DataFrame, group: str, value: str, n: int = 2) -> DataFrame:
    """Per group, the ``n`` largest values above 0 with ranks 1..n, repeats
    counted (a value occurring twice fills two ranks)."""
    counts = df.where(F.col(value) > 0).groupBy(group, value).agg(F.count(F.lit(1)).alias("__cnt"))
    by_value = Window.partitionBy(group).orderBy(F.col(value).desc())
    best = counts.withColumn("__r", F.row_number().over(by_value)).where(F.col("__r") <= n)
    repeated = best.select(
        group, "__r", F.array_repeat(F.col(value), F.least(F.col("__cnt"), F.lit(n)).cast("int")).alias("__vals")
    )
    listed = repeated.groupBy(group).agg(
        F.slice(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("__r", "__vals"))), lambda e: e["__vals"])), 1, n).alias("__top")
    )
    return listed.select(group, F.posexplode("__top").alias("__pos", value)).select(
        group, (F.col("__pos") + 1).cast("int").alias("rnk"), value
    )


def weighted_average(df: DataFrame, group: str, score: str, weight: str) -> DataFrame:
    """Per group: ``wavg`` = sum(score * weight) / sum(weight) and the row
    count ``pairs``."""
    w = F.sum(F.col(weight).cast("long"))
    s = F.sum(F.col(score).cast("long") * F.col(weight).cast("long"))
    return df.groupBy(group).agg(
        F.when(w != 0, s.cast("double") / w.cast("double")).alias("wavg"),
        F.count(F.lit(1)).alias("pairs"),
    )

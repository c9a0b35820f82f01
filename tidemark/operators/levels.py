"""Level histories: one value per sensor and second, and what follows from how long each stood."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scalars import floor_to, valid_epoch_seconds
from .ingest import parse_lines
from .scan import Scan, bucket_width, prefix_scan

DAY = 86_400


def counting_levels(readings: DataFrame) -> DataFrame:
    """Readings with a sensor, a level and a valid time."""
    return readings.where(F.col("id").isNotNull() & F.col("vc").isNotNull() & valid_epoch_seconds("ts"))


def level_history(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """One level per sensor and second: from the stream or, where it has none, from landed files.

    Of several readings the first arrival counts; of several lines the one that landed
    first, then by file name and line number.  All this is one order, so a single
    minimum per sensor and second decides, combined before rows are shuffled.
    """
    nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
    no_line = [nothing("landed_at", "timestamp"), nothing("file_name", "string"), nothing("line_no", "int")]
    streamed = counting_levels(readings).select(
        "id", "ts", F.struct(F.lit(0).alias("rank"), "seq", *no_line, "vc").alias("entry")
    )
    valid = counting_levels(parse_lines(lines).where("reason is null"))
    landed = valid.select(
        "id",
        "ts",
        F.struct(
            F.lit(1).alias("rank"), nothing("seq", "long"), "landed_at", "file_name", "line_no", "vc"
        ).alias("entry"),
    )
    origin = F.when(F.col("first.rank") == 0, "stream").otherwise("file")
    return (
        streamed.union(landed)
        .groupBy("id", "ts")
        .agg(F.min("entry").alias("first"))
        .select("id", "ts", F.col("first.vc").alias("vc"), origin.alias("origin"))
    )


def daily_mean_levels(readings: DataFrame, hold: int = DAY, width: int | None = None) -> DataFrame:
    """Each sensor's mean level per UTC day, weighted by the seconds that each level stood.

    A level stands until the sensor's next one, for at most ``hold`` seconds.  Of
    readings of one second the first arrival counts.
    """
    levels = counting_levels(readings).groupBy("id", "ts").agg(F.min_by("vc", "seq").alias("vc"))
    backwards = levels.withColumn("__from_end", -F.col("ts"))
    following = Scan("__next", "min", F.col("ts"), inclusive=False)
    stood = prefix_scan(
        backwards, ["id"], ["__from_end"], "__from_end", [following], width or bucket_width(backwards, "__from_end")
    )
    until = F.least(F.col("ts") + hold, "__next")
    days = F.sequence(floor_to("ts", DAY), floor_to(F.col("until") - 1, DAY), F.lit(DAY).cast("long"))
    seconds = F.least(F.col("until"), F.col("start") + DAY) - F.greatest("ts", "start")
    return (
        stood.withColumn("until", until)
        .withColumn("start", F.explode(days))
        .withColumn("seconds", seconds)
        .groupBy("id", F.to_date(F.timestamp_seconds("start")).alias("day"))
        .agg(
            F.sum("seconds").alias("seconds"),
            (F.sum(F.col("vc") * F.col("seconds")) / F.sum("seconds")).alias("mean_vc"),
        )
    )

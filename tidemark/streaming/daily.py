"""A daily level table kept up to date from landed text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds
from ..operators.ingest import distinct_lines, parse_lines
from ..session import materialize
from ..sources.text import stream_text_lines, with_line_numbers
from .outputs import BatchOutputs

QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"
PARTIAL_SCHEMA = "id string, cnt bigint, min_vc int, max_vc int, sum_vc bigint, batch bigint, day date"
DAILY_SCHEMA = "id string, cnt bigint, min_vc int, max_vc int, avg_vc double, day date"


def checked_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines, one per file and line number; ``reason`` says why a line is left out."""
    parsed = parse_lines(distinct_lines(lines))
    no_time = F.when(~valid_epoch_seconds("ts"), F.lit("ts has not ten digits"))
    return parsed.withColumn("reason", F.coalesce("reason", no_time))


def daily_partials(lines: DataFrame) -> DataFrame:
    """Per UTC day and sensor: number, least, greatest and sum of the levels of valid lines."""
    return (
        lines.where("reason is null")
        .groupBy(F.to_date(F.timestamp_seconds("ts")).alias("day"), "id")
        .agg(
            F.count("*").alias("cnt"),
            F.min("vc").alias("min_vc"),
            F.max("vc").alias("max_vc"),
            F.sum(F.col("vc").cast("long")).alias("sum_vc"),
        )
    )


class DailyLevels:
    """Levels per sensor and day, corrected when late files bring readings for earlier days.

    Each batch reads only files that no batch has read before and stores what they add to
    each day.  The days they touch are then put together anew from all that was
    stored for them, and replaced in the table; the files of other days stay as they are.
    A batch that runs again after a failure replaces what it had stored, so no
    reading counts twice.  Lines that are left out go to ``quarantine`` with the reason.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.quarantine = BatchOutputs(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self.partials = f"{root}/partials"
        self.table = f"{root}/levels"

    def write_days(self, rows: DataFrame, path: str, replace: str) -> None:
        """Write ``rows`` by day; ``replace`` is ``static`` for all of ``path`` or ``dynamic`` for these days."""
        # Few files per day, but more than one task for a day that holds most of the rows.
        even = rows.hint("rebalance", "day")
        even.write.mode("overwrite").option("partitionOverwriteMode", replace).partitionBy("day").parquet(path)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Opening many small files takes longer than their lines, so each is opened once.
        lines = materialize(checked_lines(with_line_numbers(materialize(batch), root=self.landing)))
        rejected = lines.where("reason is not null").select("file_name", "line_no", "line", "reason")
        self.quarantine.write(rejected, batch_id)
        self.write_days(daily_partials(lines), f"{self.partials}/batch={batch_id}", "static")
        known = self.spark.read.schema(PARTIAL_SCHEMA).parquet(self.partials).where(F.col("batch") <= batch_id)
        # Ten-digit times reach about 100,000 days; a batch touches few of them.
        days = [row.day for row in known.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        merged = (
            known.where(F.col("day").isin(days))
            .groupBy("day", "id")
            .agg(
                F.sum("cnt").alias("cnt"),
                F.min("min_vc").alias("min_vc"),
                F.max("max_vc").alias("max_vc"),
                (F.sum("sum_vc") / F.sum("cnt")).alias("avg_vc"),
            )
        )
        self.write_days(merged, self.table, "dynamic")

    def start(self, checkpoint: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
        """Start the job; without ``max_files_per_trigger`` a batch is limited by the size of its files.

        Every batch puts the days it touches together anew, so few large ones cost less.
        """
        stream = stream_text_lines(self.spark, self.landing, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read(self) -> DataFrame:
        levels = self.spark.read.schema(DAILY_SCHEMA).parquet(self.table)
        return levels.select("id", "day", "cnt", "min_vc", "max_vc", "avg_vc")

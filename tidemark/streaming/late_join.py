"""Joining levels to flows while both arrive, with late rows of each side put aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import floor_to, valid_ts_or_null
from ..operators.joins import both_sides, late_row, tagged_arrivals
from .keyed import append_results
from .outputs import BatchOutputs, KeyedVersions, run_to_end

SIDE_SCHEMA = "side string, seq bigint, id string, ts bigint, flow int"
REACHED_SCHEMA = "L bigint, R bigint"
MATCH_SCHEMA = "id string, left_seq bigint, left_ts bigint, right_seq bigint, right_ts bigint, flow int"


class LateAwareJoin:
    """Pairs levels with flows of the same sensor whose times are close, as both arrive.

    A row is late if its time lies before the join watermark that it meets: ``delay``
    seconds behind the side that is less far.  That is decided per row, so it
    doesn't depend on where batches end; the times reached are carried from batch to
    batch.  On-time rows go on to Spark's stream-stream join, which forgets a row once the
    watermark has passed all times it could still match.
    """

    def __init__(self, spark: SparkSession, root: str, lo: int = -2, hi: int = 2, delay: int = 3):
        self.spark = spark
        self.lo, self.hi, self.delay = lo, hi, delay
        self.on_time = BatchOutputs(spark, f"{root}/on-time", SIDE_SCHEMA)
        self.late = {side: BatchOutputs(spark, f"{root}/late-{side}", SIDE_SCHEMA) for side in "LR"}
        self.reached = KeyedVersions(spark, f"{root}/reached", [], REACHED_SCHEMA)
        self.matches_path = f"{root}/matches"
        self.checkpoints = f"{root}/checkpoints"

    def divide(self, batch: DataFrame, batch_id: int) -> None:
        """Put the rows of one batch into the on-time output and those for late rows."""
        latest = lambda side: F.max(F.when(F.col("side") == side, valid_ts_or_null("ts"))).alias(side)
        earlier = self.reached.read(before=batch_id).agg(F.max("L").alias("L"), F.max("R").alias("R"))
        before = earlier.first()
        batch = batch.persist()
        tagged = tagged_arrivals(batch, self.delay, reached=before).persist()
        try:
            columns = ["side", "seq", "id", "ts", "flow"]
            self.on_time.write(tagged.where("not late").select(columns), batch_id)
            for side, output in self.late.items():
                output.write(tagged.where(F.col("late") & (F.col("side") == side)).select(columns), batch_id)
            now = batch.agg(latest("L"), latest("R")).unionByName(self.spark.createDataFrame([before], REACHED_SCHEMA))
            self.reached.write(now.agg(F.max("L").alias("L"), F.max("R").alias("R")), batch_id)
        finally:
            tagged.unpersist()
            batch.unpersist()

    def side(self, side: str, prefix: str) -> DataFrame:
        """The on-time rows of one side as a stream, with their time and Spark's watermark.

        Spark drops rows at its watermark, too, so this one stays a second further behind.
        """
        reader = self.spark.readStream.schema(SIDE_SCHEMA).option("recursiveFileLookup", "true")
        rows = reader.option("maxFileAge", "36500d").parquet(self.on_time.path).where(F.col("side") == side)
        names = {"id": f"{prefix}_id", "seq": f"{prefix}_seq", "ts": f"{prefix}_ts"}
        timed = rows.drop("side").withColumnsRenamed(names)
        return timed.withColumn(f"{prefix}_time", F.timestamp_seconds(f"{prefix}_ts")).withWatermark(
            f"{prefix}_time", f"{self.delay + 1} seconds"
        )

    def matches(self) -> DataFrame:
        """Pairs of on-time rows as a stream.  Joined by sensor and time range, so a busy sensor is spread out."""
        size = max(2 * (self.hi - self.lo), 1)
        first, last = (floor_to(F.col("left_ts") + by, size) for by in (self.lo, self.hi))
        ranges = F.explode(F.sequence(first, last, F.lit(size).cast("long")))
        left = self.side("L", "left").drop("flow").withColumn("left_range", ranges)
        right = self.side("R", "right").withColumn("right_range", floor_to("right_ts", size))
        close = F.expr(
            f"right_time >= left_time + interval {self.lo} seconds and right_time <= left_time + interval {self.hi} seconds"
        )
        same = (F.col("left_id") == F.col("right_id")) & (F.col("left_range") == F.col("right_range"))
        return left.join(right, same & close).select(
            F.col("left_id").alias("id"), "left_seq", "left_ts", "right_seq", "right_ts", "flow"
        )

    def run(self, levels: DataFrame, flows: DataFrame) -> None:
        """Take in all that has arrived on both streams, up to the same point of their common order, and stop."""
        arrivals = both_sides(levels, flows).writeStream.foreachBatch(self.divide)
        arrivals = arrivals.option("checkpointLocation", f"{self.checkpoints}/divide").trigger(availableNow=True)
        run_to_end(arrivals.start())
        run_to_end(append_results(self.matches(), self.matches_path, f"{self.checkpoints}/join"))

    def read(self) -> DataFrame:
        """Matches so far and late rows of both sides, told apart by ``kind``."""
        found = self.spark.read.schema(MATCH_SCHEMA).parquet(self.matches_path)
        late = [late_row(self.late[side].read(), side) for side in "LR"]
        return found.select(F.lit("match").alias("kind"), "*").unionByName(late[0]).unionByName(late[1])

"""The event time that a stream had reached when each of its rows arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalars import valid_epoch_seconds, valid_ts_or_null
from ..operators.scan import Scan, bucket_width, prefix_scan
from .outputs import BatchOutputs, KeyedVersions

CLOCKED_SCHEMA = "seq bigint, id string, ts bigint, vc int, before bigint, clock timestamp"


class ArrivalClock:
    """Writes readings with ``before``, the largest valid event time among all earlier arrivals.

    Spark's watermark moves once per micro-batch, so what it calls late depends on where
    batches end.  Jobs that must decide the same way wherever they are stopped take
    ``before`` instead, and use ``clock``, the time reached with the row itself, for
    Spark's watermark and timers.  The time reached is carried from batch to batch.
    Each batch ends with a row without a sensor, which holds the time reached by all
    its rows, also those that are left out for want of a sensor or a valid time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = BatchOutputs(spark, f"{root}/rows", CLOCKED_SCHEMA)
        self.reached = KeyedVersions(spark, f"{root}/reached", [], "max_ts bigint")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self.reached.read(before=batch_id).agg(F.max("max_ts")).first()[0]
        own = valid_ts_or_null("ts")
        before = Scan("before", "max", own, inclusive=False)
        readings = batch.select("seq", "id", "ts", "vc")
        scanned = prefix_scan(readings, [], ["seq"], "seq", [before], bucket_width(readings, "seq"))
        latest = readings.agg(F.max(own)).first()[0]
        reached = max((ts for ts in (earlier, latest) if ts is not None), default=None)
        known = F.greatest("before", F.lit(earlier).cast("long"))
        rows = (
            scanned.withColumn("before", known)
            .where(F.col("id").isNotNull() & valid_epoch_seconds("ts"))
            .withColumn("clock", F.timestamp_seconds(F.greatest("before", "ts")))
        )
        end = self.spark.range(1).select(F.timestamp_seconds(F.lit(reached).cast("long")).alias("clock"))
        self.rows.write(rows.unionByName(end, allowMissingColumns=True), batch_id)
        self.reached.write(self.spark.createDataFrame([(reached,)], "max_ts bigint"), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def read_stream(self) -> DataFrame:
        """The written rows as a stream; start it when this job has ended its run."""
        reader = self.spark.readStream.schema(CLOCKED_SCHEMA).option("recursiveFileLookup", "true")
        return reader.option("maxFileAge", "36500d").parquet(self.rows.path)

"""The live chain: feed frames to topic records, ticks, rollups and alerts.

Five streaming queries run at the same time, each reading what another one
stores: one publishes throttled messages, two decode them (ticks and rejects),
one keeps the rollups current and one watches for silence.  Each has its own
checkpoint, so the chain can stop at any point and go on later without losing or
repeating a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickfold.operators.parts import rollups_of_parts, tick_parts
from tickfold.schemas import TICK_COLUMNS
from tickfold.streaming import jobs as J
from tickfold.streaming.tables import append_version, latest, new_version

PUBLISHED = T.StructType([
    T.StructField("frame_id", T.LongType()), T.StructField("position", T.IntegerType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()), T.StructField("received_at", T.TimestampType())])
#: How often each query looks for news: the fastest rollup is due every 5 s.
CADENCE = "5 seconds"


def start_parts_stream(ticks: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the 5-second parts of every micro-batch of ``ticks`` to ``table``.

    Nothing is kept in memory between batches, and no tick is ever too late or too far
    ahead: a bucket is whatever parts there are of it.  Read with ``stored_parts``.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        append_version(tick_parts(batch).withColumn("batch", F.lit(batch_id)), table, new_version(), lambda: F.to_date("part"))

    writer = ticks.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": CADENCE})).start()


def stored_parts(spark: SparkSession, table: str) -> DataFrame:
    """The parts in ``table``, those of a batch that was tried again only once."""
    return latest(spark, table, ["part", "symbol", "batch"]).drop("batch")


class LiveFeed:
    """The chain's tables and checkpoints below ``folder``: ``topic``, ``ticks`` (by date),
    ``quarantine``, ``parts``, ``periods`` and ``alerts``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def start(self, frames: DataFrame, watched: DataFrame, cadence: str = CADENCE) -> list[StreamingQuery]:
        """Start or resume all queries, each after the one it reads from.

        ``frames`` and ``watched`` are two streams of the same frames: one is published, the
        other watched for silence.
        """
        trigger, state = {"processingTime": cadence}, lambda name: self.path(f"checkpoint/{name}")
        for name in ("topic", "ticks"):
            self._make_folder(name)
        published = self.spark.readStream.schema(PUBLISHED).parquet(self.path("topic"))
        # A message's frame and its place in it stand for offset and partition.
        records = published.select("key", "value", F.lit("feed").alias("topic"), F.col("position").alias("partition"), F.col("frame_id").alias("offset"), F.col("received_at").alias("timestamp"))
        ticks = in_feed_order(self.spark.readStream.schema(J.INGESTED_SCHEMA).parquet(self.path("ticks")))
        return [
            J.start_publish_to_files(frames, self.path("topic"), state("topic"), trigger),
            *J.start_ingest_stream(records, self.path("ticks"), self.path("quarantine"), state("ingest"), trigger),
            start_parts_stream(ticks, self.path("parts"), state("parts"), trigger),
            J.start_feed_liveness_stream(watched, self.path("periods"), self.path("alerts"), state("alerts"), trigger=trigger),
        ]

    def catch_up(self, frames: DataFrame, watched: DataFrame) -> None:
        """Run the chain until all that is there has reached the rollups, then stop it."""
        queries = self.start(frames, watched, cadence="0 seconds")
        try:
            for query in queries:
                query.processAllAvailable()
        finally:
            for query in queries:
                query.stop()

    def ticks(self) -> DataFrame:
        return in_feed_order(self.spark.read.schema(J.INGESTED_SCHEMA).parquet(self.path("ticks")))

    def rollups(self) -> dict[str, DataFrame]:
        """The four exact rollups as of the newest micro-batch."""
        return rollups_of_parts(stored_parts(self.spark, self.path("parts")).checkpoint())

    def alerts(self) -> DataFrame:
        """Silent periods (period_start) found so far."""
        return latest(self.spark, self.path("alerts"), ["period_start"]).where("silent").select("period_start")

    def _make_folder(self, name: str) -> None:
        # A stream can read a folder only once it exists.
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)


def in_feed_order(ticks: DataFrame) -> DataFrame:
    """Ticks whose ``seq`` is their place in the feed: arrival, frame, position in it.

    It orders all ticks without counting them, so it doesn't depend on how they were batched.
    """
    return ticks.withColumn("seq", F.struct("ingested_at", "seq", "partition")).select(*TICK_COLUMNS)

"""Where the tables of one deployment live.

A data folder holds one Parquet table per name: ``stock_prices`` (the tick
table), ``topic_records`` (a capture of the tick topic), ``feed_frames``
(captured feed frames) and ``watchlist`` (symbol lists).  Jobs take the
folder as an argument and read through this catalog, always with the
declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.functions.partitions import spread
from tickfold.session import shared_dir, use_utc
from tickfold.sources import tables

TICKS = "stock_prices"
TOPIC = "topic_records"
FRAMES = "feed_frames"
WATCHLIST = "watchlist"


class Catalog:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = use_utc(spark)
        self.folder = folder.rstrip("/")
        # Jobs checkpoint stored rollups and stage tables below the shared
        # folder; make sure the session names one before any plan needs it.
        self.work = shared_dir(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def ticks(self) -> DataFrame:
        return tables.read_ticks(self.spark, self.path(TICKS))

    def topic(self) -> DataFrame:
        """The topic capture, spread over the cores when it is small (every
        record is parsed as JSON)."""
        return spread(tables.read_topic_capture(self.spark, self.path(TOPIC)))

    def frames(self) -> DataFrame:
        """The captured frames, spread over the cores when they are small
        (every frame is parsed as JSON)."""
        return spread(tables.read_frames(self.spark, self.path(FRAMES)))

    def watchlist(self) -> DataFrame:
        return tables.read_watchlist(self.spark, self.path(WATCHLIST))

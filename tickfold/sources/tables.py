"""Batch readers for the tick table, the watchlist, topic captures and frames.

Every reader applies a declared schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.schemas import FRAME_SCHEMA, TICK_COLUMNS, TICK_SCHEMA, TOPIC_SCHEMA, WATCHLIST_SCHEMA

DATE_PARTITION = "date"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    # A date-partitioned table carries the partition column as well; keep the
    # declared columns (and the partition column, for pruning) in order.
    cols = [f.name for f in schema.fields]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    keep = cols + ([DATE_PARTITION] if DATE_PARTITION in df.columns and DATE_PARTITION not in cols else [])
    return df.select(*[F.col(c).cast(schema[c].dataType).alias(c) if c in cols else F.col(c) for c in keep])


def read_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The stored tick table (all rows, as stored)."""
    return _read(spark, path, TICK_SCHEMA).select(*TICK_COLUMNS)


def scan_ticks(spark: SparkSession, path: str, start: datetime | str, end: datetime | str,
               symbols: Iterable[str]) -> DataFrame:
    """Stored ticks of ``symbols`` with ``start <= timestamp < end``.

    Symbols match exactly; NULL symbols never match.  On a date-partitioned
    table the range also prunes partitions; on any Parquet table both filters
    are pushed to the scan.
    """
    df = _read(spark, path, TICK_SCHEMA)
    start_c, end_c = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cond = (F.col("timestamp") >= start_c) & (F.col("timestamp") < end_c) & F.col("symbol").isin(list(symbols))
    if DATE_PARTITION in df.columns:
        cond = cond & (F.col(DATE_PARTITION) >= F.to_date(start_c)) & (F.col(DATE_PARTITION) <= F.to_date(end_c))
    return df.where(cond).select(*TICK_COLUMNS)


def append_ticks(ticks: DataFrame, path: str) -> None:
    """Append tick rows to the tick table at ``path``, partitioned by the UTC
    date of ``timestamp`` so time-range scans prune whole days."""
    (ticks.withColumn(DATE_PARTITION, F.to_date("timestamp"))
     .write.mode("append").partitionBy(DATE_PARTITION).parquet(path))


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, WATCHLIST_SCHEMA)


def watchlist_symbols(watchlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct symbols of one list with their smallest position.

    The list is a small dimension (a subscription list), so callers may
    broadcast it; it never grows with the tick volume.
    """
    return (watchlist.where(F.col("list_name") == list_name)
            .groupBy("symbol").agg(F.min("position").alias("position")))


def read_topic_capture(spark: SparkSession, path: str) -> DataFrame:
    """A captured dump of the tick topic, in the Kafka source's shape."""
    return _read(spark, path, TOPIC_SCHEMA)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Captured market-data frames (one JSON payload per row)."""
    return _read(spark, path, FRAME_SCHEMA)

"""Jobs over a tick-topic capture: read, decode, quarantine, backfill and
ingest totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import decode as Dec
from tickfold.operators import monitoring as Mon
from tickfold.plans.catalog import Catalog
from tickfold.schemas import DECODED_COLUMNS
from tickfold.session import job_dir
from tickfold.streaming.tables import table_exists

STORED_COLUMNS = [*DECODED_COLUMNS, "partition", "seq"]


def read_tick_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record once, with key, value, partition, offset and time."""
    topic = Catalog(spark, folder).topic().drop("timestampType")
    return Dec.distinct_records(topic).select("topic", "partition", "offset", "key", "value", "timestamp")


def decode_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return Dec.decode_ticks(Catalog(spark, folder).topic())


def decode_ticks_repaired(spark: SparkSession, folder: str) -> DataFrame:
    return Dec.decode_ticks(Catalog(spark, folder).topic(), repair=True)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Dec.rejected_messages(Catalog(spark, folder).topic())


def resolve_tick_price(spark: SparkSession, folder: str) -> DataFrame:
    return Dec.resolve_tick_price(Catalog(spark, folder).topic())


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.ingest_stats(Catalog(spark, folder).topic())


def reject_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.reject_reasons_summary(Catalog(spark, folder).topic())


def _append_new(rows: DataFrame, path: str, keys: list[str], partition: str | None = None) -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet
    (only the key columns of the stored table are read)."""
    spark = rows.sparkSession
    if table_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*keys).distinct(), keys, "left_anti")
    writer = rows.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def backfill(records: DataFrame, table: str, quarantine: str) -> None:
    """Load a topic capture into the tick table (partitioned by UTC date) and
    its rejects into the quarantine table.

    Re-read copies are removed first.  The record's timestamp (its arrival)
    is stored as ``ingested_at``.  Records already stored (same partition
    and offset) are skipped, so a rerun on the same capture adds nothing and
    nothing stored is ever rewritten.  The decode is a projection, so it is
    simply evaluated once per output instead of being cached.
    """
    decoded = Dec.decode_records(Dec.distinct_records(records))
    _append_new(decoded.where(F.col("reason").isNull())
                .select(*STORED_COLUMNS, F.col("received_at").alias("ingested_at"))
                .withColumn("date", F.to_date("timestamp")),
                table, ["partition", "seq"], "date")
    _append_new(decoded.where(F.col("reason").isNotNull())
                .select("topic", "partition", "offset", "value", "reason", "received_at"),
                quarantine, ["topic", "partition", "offset"])


def backfill_tick_table(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Backfill a fresh tick table (below the shared folder unless ``out`` is
    given) from the folder's topic capture and return the stored rows."""
    cat = Catalog(spark, folder)
    out = out or job_dir(spark, "backfill")
    backfill(cat.topic(), f"{out}/ticks", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ticks").select(*STORED_COLUMNS)

"""Dashboards and upkeep over stored rollups.

The four rollups are tables in one folder, written from a single scan of the
ticks.  Views are served from them, and ranges of them can be refreshed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import to_double
from tickfold.operators import rollups as R
from tickfold.operators.dashboard import symbol_dashboard as dashboard_of
from tickfold.operators.parts import rollups_of_parts, tick_parts
from tickfold.plans.catalog import Catalog
from tickfold.session import job_dir
from tickfold.streaming.tables import append_version, latest, new_version

KEYS = ["timestamp", "symbol"]


def store_rollups(ticks: DataFrame, folder: str) -> None:
    """Write the four rollups of ``ticks`` to new tables in ``folder``, by day."""
    version = new_version()
    for kind, rollup in rollups_of_parts(tick_parts(ticks).checkpoint()).items():
        append_version(rollup, f"{folder}/{kind}", version, lambda: F.to_date("timestamp"))


def stored_rollups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four exact rollups kept in ``folder``."""
    return {kind: latest(spark, f"{folder}/{kind}", KEYS) for kind in R.ROLLUPS}


def refresh_stored_rollups(spark: SparkSession, folder: str, ticks: DataFrame, start: str, end: str) -> None:
    """Replace the buckets that begin in [start, end) in all four tables by those of ``ticks``.

    Only ticks and days of that range are read, the ticks once.  New rows and
    tombstones for buckets without ticks are appended as a new version; all other
    buckets stay as they are, and running it again changes nothing.
    """
    version = new_version()
    begin, stop = (F.lit(t).cast("timestamp") for t in (start, end))
    widest = F.make_dt_interval(secs=F.lit(max(width for _, width, _ in R.ROLLUPS.values())))
    parts = tick_parts(ticks.where((F.col("timestamp") >= begin) & (F.col("timestamp") < stop + widest))).checkpoint()
    inside = (F.col("timestamp") >= begin) & (F.col("timestamp") < stop)
    for kind, rollup in rollups_of_parts(parts).items():
        table, fresh = f"{folder}/{kind}", rollup.where(inside)
        current = latest(spark, table, KEYS, inside & F.col("slot").between(F.to_date(begin), F.to_date(stop)))
        same = current["timestamp"].eqNullSafe(fresh["timestamp"]) & current["symbol"].eqNullSafe(fresh["symbol"])
        # Fixed before anything is appended to the table it is read from.
        gone = current.join(fresh.select(*KEYS), same, "left_anti").checkpoint()
        rows = fresh.withColumn("_gone", F.lit(False)).unionByName(gone.withColumn("_gone", F.lit(True)))
        append_version(rows, table, version, lambda: F.to_date("timestamp"), deleted=F.col("_gone"))


def refresh_all_rollups(spark: SparkSession, folder: str, now: str = "2031-03-12 18:00:00", hours_back: int = 2, hours_ahead: int = 1,
                        stored_hours_ago: int = 1) -> DataFrame:
    """Refresh all four rollups for the hours around ``now``.

    The tables are first built from the ticks that were ingested until some hours
    ago, as a deployment that was down since then would find them.  Returns all
    their rows after the refresh, told apart by ``view_name``.
    """
    ticks, tables = Catalog(spark, folder).ticks(), job_dir(spark, "rollups")
    at = lambda hours: spark.range(1).select((F.lit(now).cast("timestamp") + F.make_dt_interval(hours=F.lit(hours))).cast("string")).first()[0]
    store_rollups(ticks.where(F.col("ingested_at") < F.lit(at(-stored_hours_ago)).cast("timestamp")), tables)
    refresh_stored_rollups(spark, tables, ticks, at(-hours_back), at(hours_ahead))
    found = None
    for kind, rollup in stored_rollups(spark, tables).items():
        part = to_double(rollup).select(F.lit(f"base_{kind}_metrics").alias("view_name"), *rollup.columns)
        found = part if found is None else found.unionByName(part, allowMissingColumns=True)
    return found


def symbol_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every symbol's current state in the four views, served from stored rollups."""
    tables = job_dir(spark, "rollups")
    store_rollups(Catalog(spark, folder).ticks(), tables)
    return dashboard_of(stored_rollups(spark, tables))

"""Jobs over the stored tick table: scans, watchlists, sessions, per-day
summaries, dedup, late-data reports and rollup maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import to_double
from tickfold.operators import maintenance as M
from tickfold.operators import monitoring as Mon
from tickfold.operators import rollups as R
from tickfold.operators import sessions as S
from tickfold.plans.catalog import Catalog
from tickfold.plans.dashboard import rollup_tables
from tickfold.session import job_dir
from tickfold.sources import tables
from tickfold.streaming.tables import append_version, latest, new_version


def scan_ticks(spark: SparkSession, folder: str, start: str = "2031-03-05 14:30:00",
               end: str = "2031-03-05 21:00:00", symbols: tuple[str, ...] = ("KVX", "QZA")) -> DataFrame:
    """Stored ticks of ``symbols`` with ``start <= timestamp < end`` (UTC)."""
    cat = Catalog(spark, folder)
    return tables.scan_ticks(cat.spark, cat.path("stock_prices"), start, end, symbols)


def filter_watchlist(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    cat = Catalog(spark, folder)
    return S.filter_watchlist(cat.ticks(), cat.watchlist(), list_name)


def market_session(spark: SparkSession, folder: str, open_hour: int = S.OPEN_HOUR) -> DataFrame:
    return S.market_session(Catalog(spark, folder).ticks(), open_hour)


def filter_session_watchlist(spark: SparkSession, folder: str, open_hour: int = S.OPEN_HOUR) -> DataFrame:
    cat = Catalog(spark, folder)
    return S.filter_session_watchlist(cat.ticks(), cat.watchlist(), open_hour)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest_prices(Catalog(spark, folder).ticks())


def typical_price(spark: SparkSession, folder: str) -> DataFrame:
    return S.typical_price(Catalog(spark, folder).ticks())


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    return S.session_summary(Catalog(spark, folder).ticks())


def top_daily_movers(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    return S.top_daily_movers(Catalog(spark, folder).ticks(), top)


def session_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return S.session_running_totals(Catalog(spark, folder).ticks())


def dedup_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return M.dedup_ticks(Catalog(spark, folder).ticks())


def late_tick_ranges(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    return Mon.late_tick_ranges(Catalog(spark, folder).ticks(), limit_seconds)


def rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return Mon.rollup_reconciliation(Catalog(spark, folder).ticks())


def rollup_health(spark: SparkSession, folder: str, as_of: str = "2031-03-17 00:00:00") -> DataFrame:
    return Mon.rollup_health(rollup_tables(spark, folder), as_of)


ROLLUP_KEYS = ["timestamp", "symbol"]


def _date_slot():
    return F.to_date("timestamp")


def write_rollup_table(rollup: DataFrame, path: str) -> None:
    """Store a rollup (exact decimals) as the first version of a versioned
    table partitioned by the UTC date of its buckets."""
    append_version(rollup, path, new_version(), _date_slot)


def refresh_stored_rollup(spark: SparkSession, table: str, ticks: DataFrame, start: str, end: str,
                          width: int = R.PRICE_WIDTH) -> None:
    """Recompute the buckets wholly inside [start, end) of a stored price
    rollup from all ticks and append them as a new version; buckets of the
    range that no longer hold ticks get tombstones.  Nothing stored is
    rewritten or removed, buckets outside the range keep their rows, and a
    rerun with the same ticks leaves the same newest rows."""
    version = new_version()
    inside = M.bucket_inside(start, end, width)
    current = latest(spark, table, ROLLUP_KEYS).where(inside)
    fresh_ticks = ticks.where((F.col("timestamp") >= F.lit(start).cast("timestamp"))
                              & (F.col("timestamp") < F.lit(end).cast("timestamp")))
    fresh = R.price_rollup(fresh_ticks, width, exact=True).where(inside).checkpoint(eager=True)
    # Both are fixed before anything is appended to the table they read.
    gone = current.join(fresh.select(*ROLLUP_KEYS), _keys_match(current, fresh), "left_anti").checkpoint(eager=True)
    append_version(fresh, table, version, _date_slot)
    append_version(gone.select(*fresh.columns), table, version, _date_slot, deleted=F.lit(True))


def _keys_match(left: DataFrame, right: DataFrame):
    return left["timestamp"].eqNullSafe(right["timestamp"]) & left["symbol"].eqNullSafe(right["symbol"])


def refresh_rollup_range(spark: SparkSession, folder: str, stored_before: str = "2031-03-10 00:00:00",
                         start: str = "2031-03-06 14:00:00", end: str = "2031-03-06 16:00:00") -> DataFrame:
    """Build a stored price rollup from the ticks ingested before
    ``stored_before`` (so late ticks are missing from it), refresh the range
    [start, end) from all ticks, and return the stored table as of its
    newest versions."""
    cat = Catalog(spark, folder)
    ticks = cat.ticks()
    table = f"{job_dir(spark, 'price-rollup')}/table"
    write_rollup_table(R.price_rollup(ticks.where(F.col("ingested_at") < F.lit(stored_before).cast("timestamp")),
                                      exact=True), table)
    refresh_stored_rollup(spark, table, ticks, start, end)
    return to_double(latest(spark, table, ROLLUP_KEYS))


def realtime_price_rollup(spark: SparkSession, folder: str, frontier: str = "2031-03-12 00:00:00") -> DataFrame:
    """Stored buckets (as of ``frontier``) before ``frontier`` plus buckets
    computed on read from every tick at or after it."""
    ticks = Catalog(spark, folder).ticks()
    as_of = F.lit(frontier).cast("timestamp")
    stored = R.price_rollup(ticks.where(F.col("ingested_at") < as_of), exact=True)
    return to_double(M.realtime_rollup(stored, ticks, frontier, R.price_rollup, exact=True))

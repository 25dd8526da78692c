"""Streaming jobs replayed over captured tables.

Each job rebuilds its streaming output from a data folder: the captured
table is fed to the continuous query in arrival order, slice by slice (one
``availableNow`` run per slice, each restarting from the checkpoint), and
the job returns what the query stored.  Outputs and checkpoints live in a
fresh folder below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.functions.columns import to_double
from tickfold.operators import analytics as A
from tickfold.operators import maintenance as M
from tickfold.operators import rollups as R
from tickfold.operators.dashboard import symbol_dashboard
from tickfold.operators.monitoring import view_row_counts
from tickfold.plans.catalog import Catalog
from tickfold.schemas import TICK_COLUMNS
from tickfold.session import job_dir
from tickfold.streaming import jobs as J
from tickfold.streaming.live import LiveFeed
from tickfold.streaming.replay import replay
from tickfold.streaming.tables import latest
from tickfold.streaming.sources import frame_file_stream, tick_file_stream, topic_file_stream

ONCE = {"availableNow": True}
SLICES = 4
#: Rows of a micro-batch for each state partition, more or less.
STATE_ROWS = 100_000


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


@contextmanager
def state_partitions(capture: DataFrame, slices: int) -> Iterator[None]:
    """Run a fresh streaming job over ``capture`` with as many state partitions as
    its slices ask for, and one per core at least.

    A stateful streaming query keeps ``spark.sql.shuffle.partitions`` state
    stores for its whole life (the count is fixed in its checkpoint, and
    adaptive execution does not coalesce them).  A job that starts from a new
    checkpoint therefore sizes them to its micro-batches, so that no task sorts
    more rows of a larger capture, then restores the session setting.
    """
    spark = capture.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(1, spark.sparkContext.defaultParallelism, capture.count() // slices // STATE_ROWS)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _replayed_rollup(spark: SparkSession, folder: str, kind: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, f"{kind}-rollup-stream")
    table = f"{work}/table"
    with state_partitions(cat.ticks(), slices):
        replay(cat.ticks(), ["ingested_at"], f"{work}/replay", slices,
               lambda feed: _run(J.start_rollup_stream(tick_file_stream(spark, feed), kind, table,
                                                       f"{work}/checkpoint", ONCE, slot="day")))
    return to_double(J.read_stored_rollup(spark, table))


def stream_trade_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed_rollup(spark, folder, "trade")


def stream_price_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed_rollup(spark, folder, "price")


def stream_risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed_rollup(spark, folder, "risk")


def stream_momentum_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return _replayed_rollup(spark, folder, "momentum")


def latest_prices_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, "latest-prices-stream")
    table = f"{work}/table"
    with state_partitions(cat.ticks(), slices):
        replay(cat.ticks(), ["ingested_at"], f"{work}/replay", slices,
               lambda feed: _run(J.start_latest_prices_stream(tick_file_stream(spark, feed), table,
                                                              f"{work}/checkpoint", ONCE)))
    return latest(spark, table, ["symbol"]).select("symbol", "timestamp", "price")


def dedup_tick_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, "dedup-stream")
    table = f"{work}/table"
    with state_partitions(cat.ticks(), slices):
        replay(cat.ticks(), ["ingested_at"], f"{work}/replay", slices,
               lambda feed: _run(J.start_dedup_stream(tick_file_stream(spark, feed), table,
                                                      f"{work}/checkpoint", ONCE)))
    return spark.read.parquet(table)


def ingest_tick_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, "ingest-stream")
    table, quarantine = f"{work}/ticks", f"{work}/quarantine"
    # The capture has no read time; send time, then partition and offset, is
    # the order the records were produced (re-read copies sit beside their
    # originals).
    with state_partitions(cat.topic(), slices):
        replay(cat.topic(), ["timestamp", "partition", "offset"], f"{work}/replay", slices,
               lambda feed: _run(J.start_ingest_stream(topic_file_stream(spark, feed), table, quarantine,
                                                       f"{work}/checkpoint", ONCE, drop_rereads=True)))
    return spark.read.parquet(table).select(*J.STORED_COLUMNS)


def ingest_stats_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, "ingest-stats-stream")
    totals = f"{work}/totals"
    with state_partitions(cat.topic(), slices):
        replay(cat.topic(), ["timestamp", "partition", "offset"], f"{work}/replay", slices,
               lambda feed: _run(J.start_ingest_stats_stream(topic_file_stream(spark, feed), totals,
                                                             f"{work}/checkpoint", ONCE)))
    return J.ingest_totals(latest(spark, totals, []))


def publish_feed_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, "publish-stream")
    out = f"{work}/topic"
    with state_partitions(cat.frames(), slices):
        replay(cat.frames(), ["received_at", "frame_id"], f"{work}/replay", slices,
               lambda feed: _run(J.start_publish_to_files(frame_file_stream(spark, feed), out,
                                                          f"{work}/checkpoint", ONCE)))
    return spark.read.parquet(out).select("frame_id", "position", "key", "value")


def feed_liveness_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    cat = Catalog(spark, folder)
    work = job_dir(spark, "liveness-stream")
    periods = f"{work}/periods"
    with state_partitions(cat.frames(), slices):
        replay(cat.frames(), ["received_at", "frame_id"], f"{work}/replay", slices,
               lambda feed: _run(J.start_feed_liveness_stream(frame_file_stream(spark, feed), periods, f"{work}/alerts",
                                                              f"{work}/checkpoint", trigger=ONCE)))
    return J.liveness_report(J.period_counts(spark, periods))


def live_dashboard_refresh(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """The whole chain: ingest the topic into the tick table, keep the four
    rollups current from the tick table read as a stream, then serve the
    four analytics views with real-time reads (stored buckets before each
    rollup's newest stored bucket, plus buckets computed on read from the
    ticks at or after it).  Registers the views and returns their row counts."""
    cat = Catalog(spark, folder)
    work = job_dir(spark, "live-dashboard")
    ticks_table, quarantine = f"{work}/ticks", f"{work}/quarantine"

    def run_chain(feed: str) -> None:
        _run(J.start_ingest_stream(topic_file_stream(spark, feed), ticks_table, quarantine,
                                   f"{work}/checkpoint/ingest", ONCE, drop_rereads=True))
        for kind in R.ROLLUPS:
            ticks_stream = spark.readStream.schema(J.INGESTED_SCHEMA).parquet(ticks_table).select(*TICK_COLUMNS)
            _run(J.start_rollup_stream(ticks_stream, kind, f"{work}/rollups/{kind}",
                                       f"{work}/checkpoint/{kind}", ONCE, slot="day"))

    with state_partitions(cat.topic(), slices):
        replay(cat.topic(), ["timestamp", "partition", "offset"], f"{work}/replay", slices, run_chain)
    ticks = spark.read.parquet(ticks_table).select(*TICK_COLUMNS)
    views = {}
    for kind, view in (("trade", A.trade_analytics), ("price", A.price_analytics),
                       ("risk", A.risk_analytics), ("momentum", A.momentum_analytics)):
        fn, width, _ = R.ROLLUPS[kind]
        stored = J.read_stored_rollup(spark, f"{work}/rollups/{kind}")
        frontier = stored.agg(F.max("timestamp")).first()[0]
        served = M.realtime_rollup(stored, ticks, frontier, fn, width, exact=True) if frontier else stored
        views[f"{kind}_analytics"] = view(served)
        views[f"{kind}_analytics"].createOrReplaceTempView(f"{kind}_analytics")
    return view_row_counts(views)


def feed_to_dashboard(spark: SparkSession, folder: str, slices: int = 2) -> DataFrame:
    """The live chain from captured feed frames to each symbol's current state.

    Its queries run at the same time; after each slice of the frames all are
    stopped and later go on from their checkpoints.
    """
    cat = Catalog(spark, folder)
    feed = LiveFeed(spark, job_dir(spark, "live-feed"))
    with state_partitions(cat.frames(), slices):
        replay(cat.frames(), ["received_at", "frame_id"], f"{feed.folder}/replay", slices,
               lambda frames: feed.catch_up(frame_file_stream(spark, frames), frame_file_stream(spark, frames)))
    return symbol_dashboard(feed.rollups())

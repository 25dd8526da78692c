"""Research jobs over the tick table, and gaps in its rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import research
from tickfold.operators.analytics import momentum_analytics
from tickfold.operators.parts import WIDTH
from tickfold.operators.rollups import ROLLUPS, momentum_rollup
from tickfold.plans.catalog import Catalog
from tickfold.schemas import TICK_COLUMNS
from tickfold.session import job_dir


def clean_tick_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ticks fit for research.

    One pass writes every row to one of two tables, both by date: ``kept=1`` and,
    with the reason, ``kept=0``.
    """
    table = f"{job_dir(spark, 'clean-ticks')}/ticks"
    judged = research.judged_ticks(Catalog(spark, folder).ticks())
    judged = judged.withColumns({"kept": F.col("reason").isNull().cast("int"), "date": F.to_date("timestamp")})
    judged.write.partitionBy("kept", "date").parquet(table)
    return spark.read.schema(judged.schema).parquet(table).where("kept = 1").select(*TICK_COLUMNS)


def signal_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the momentum view's trend labels foretell the next minute's price."""
    rollup = momentum_rollup(clean_tick_table(spark, folder), exact=True).checkpoint()
    return research.signal_outcomes(momentum_analytics(rollup))


def market_alpha(spark: SparkSession, folder: str) -> DataFrame:
    """How each symbol's hourly returns relate to the whole market's."""
    return research.market_alpha(clean_tick_table(spark, folder))


def rollup_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing buckets per rollup and symbol: all silent for a broken feed, none for a quiet symbol."""
    ticks = Catalog(spark, folder).ticks()
    # All rollups' buckets follow from the 5-second ones, so the ticks are read once.
    start = lambda column, width: F.window(column, f"{width} seconds").start
    small = ticks.select(start("timestamp", WIDTH).alias("part"), "symbol").distinct().checkpoint()
    found = None
    for kind, (_, width, _) in ROLLUPS.items():
        buckets = small.select(start("part", width).alias("timestamp"), "symbol").distinct()
        gaps = research.missing_buckets(buckets, width).select(F.lit(f"base_{kind}_metrics").alias("view_name"), "*")
        found = gaps if found is None else found.unionAll(gaps)
    return found

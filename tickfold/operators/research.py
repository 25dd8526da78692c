"""Cleaned ticks and what they say: signal outcomes, market returns, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickfold.functions.columns import tick_order
from tickfold.operators.analytics import with_history
from tickfold.schemas import TICK_COLUMNS

FUTURE_LIMIT_SECONDS = 3600


def judged_ticks(ticks: DataFrame, future_limit_seconds: int = FUTURE_LIMIT_SECONDS) -> DataFrame:
    """All ``ticks`` with the ``reason`` to leave each out of research, NULL for good ones.

    Of a message's replayed copies the first stored one stays.  A symbol that is
    NULL or unknown, a price that is not above 0 and a time too far after
    the tick was stored are reasons too.  Late ticks and zero volumes are good.
    """
    rest = [c for c in TICK_COLUMNS if c not in ("symbol", "seq", "ingested_at", "timestamp")]
    copies = Window.partitionBy("symbol", "seq").orderBy("ingested_at", "timestamp", *rest)
    ahead = F.unix_micros("timestamp") - F.unix_micros("ingested_at")
    reason = (F.when(F.col("_copy") > 1, "replayed_copy")
              .when(F.col("symbol").isNull() | (F.lower("symbol") == "unknown"), "unknown_symbol")
              .when(~(F.col("price") > 0), "no_price")
              .when(ahead > F.lit(future_limit_seconds * 1_000_000), "future_dated"))
    return ticks.withColumn("_copy", F.row_number().over(copies)).select(*TICK_COLUMNS, reason.alias("reason"))


def signal_outcomes(momentum_view: DataFrame, rows_later: int = 4) -> DataFrame:
    """Per trend label: its signals, those ``rated`` by a row ``rows_later`` later, and
    how the price had changed by then.

    Every row looks back at the signal it rates, so days need only rows of earlier days.
    """
    view = momentum_view.select("timestamp", "symbol", "trend_strength", "current_price").checkpoint()
    by_symbol = Window.partitionBy("symbol", "_part").orderBy("timestamp")
    back = lambda c: F.lag(c, rows_later).over(by_symbol)
    rated = (with_history(view, rows_later).select("_halo", "current_price", back("trend_strength").alias("signal"), back("current_price").alias("then"))
             .where(~F.col("_halo") & F.col("signal").isNotNull()))
    change = (F.col("current_price") - F.col("then")) / F.col("then") * 100
    outcomes = rated.groupBy(F.col("signal").alias("trend_strength")).agg(
        F.count(F.lit(1)).alias("rated"), F.avg(change).alias("mean_change_pct"),
        (F.avg((F.col("current_price") > F.col("then")).cast("double")) * 100).alias("rise_pct"))
    signals = view.groupBy("trend_strength").agg(F.count(F.lit(1)).alias("signals"))
    return signals.join(outcomes, "trend_strength", "left").select(
        "trend_strength", "signals", F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"), "mean_change_pct", "rise_pct")


def market_alpha(ticks: DataFrame, least_hours: int = 3) -> DataFrame:
    """Per symbol, the line that best gives its hourly returns from the market's.

    A return needs a price in the hour directly before.  The market's is the mean
    of all symbols' returns for the hour.  Only one row per symbol and hour is
    shuffled after the first aggregate.
    """
    hours = ticks.groupBy("symbol", F.window("timestamp", "1 hour").start.alias("hour")).agg(F.max_by("price", tick_order()).cast("double").alias("price")).checkpoint()
    before = hours.select("symbol", (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"), F.col("price").alias("before"))
    returns = hours.join(before, ["symbol", "hour"]).select("symbol", "hour", (F.col("price") / F.col("before") - 1).alias("own"))
    market = returns.groupBy("hour").agg(F.avg("own").alias("market"))
    varies = lambda c: F.min(c) < F.max(c)
    fitted = returns.join(market, "hour").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("hours"), F.regr_slope("own", "market").alias("beta"), F.regr_intercept("own", "market").alias("alpha"),
        # NULL for constant returns, where F.corr fails.
        F.try_divide(F.covar_pop("own", "market"), F.stddev_pop("own") * F.stddev_pop("market")).alias("correlation"),
        varies("market").alias("_line"), (varies("market") & varies("own")).alias("_both"))
    enough = F.col("hours") >= least_hours
    line = lambda c, known: F.round(F.when(enough & F.col(known), F.col(c)), 12).alias(c)
    return hours.select("symbol").distinct().join(fitted, "symbol", "left").select(
        "symbol", F.coalesce("hours", F.lit(0)).cast("bigint").alias("hours"), line("beta", "_line"), line("alpha", "_line"), line("correlation", "_both"))


def missing_buckets(buckets: DataFrame, width: int) -> DataFrame:
    """Unbroken runs of missing buckets between each symbol's first and last one.

    ``buckets`` holds a rollup's ``timestamp`` and ``symbol``.  ``silent_buckets`` are those
    in which no symbol at all has a row.  They are counted by the ranks of the
    buckets at both ends of a gap, so no gap is ever written out bucket by bucket.
    """
    day = F.to_date("timestamp")
    used = buckets.select("timestamp").distinct()
    days = used.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    days = days.select("_day", F.coalesce(F.sum("_n").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    in_day = F.row_number().over(Window.partitionBy("_day").orderBy("timestamp"))
    ranks = used.withColumn("_day", day).withColumn("_in_day", in_day).join(days, "_day").select("timestamp", (F.col("_in_day") + F.col("_before")).alias("rank"))
    rows = buckets.join(ranks, "timestamp").select("timestamp", "symbol", "rank").checkpoint()
    by_symbol = Window.partitionBy("symbol", "_part").orderBy("timestamp")
    ends = with_history(rows, 1).select("*", F.lag("timestamp").over(by_symbol).alias("last"), F.lag("rank").over(by_symbol).alias("last_rank")).where(~F.col("_halo"))
    step = F.make_dt_interval(secs=F.lit(width))
    missing = (F.unix_seconds("timestamp") - F.unix_seconds("last")) / width - 1
    return ends.withColumn("missing_buckets", missing.cast("bigint")).where("missing_buckets > 0").select(
        "symbol", (F.col("last") + step).alias("gap_start"), (F.col("timestamp") - step).alias("gap_end"), "missing_buckets",
        (F.col("missing_buckets") - (F.col("rank") - F.col("last_rank") - 1)).cast("bigint").alias("silent_buckets"))

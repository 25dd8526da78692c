"""The four dashboard analytics views over the rollups.

Every view orders a symbol's buckets by time (NULL symbol is one partition)
and looks back by *rows*, not by time: after an empty bucket "one minute
ago" spans more than a minute, and gaps are never filled.  Moving means
include the current row and start short.

All lags and frames of one view share one window specification partitioned
by (symbol, day), so Catalyst plans a single sort per view; ``with_history``
gives every day the preceding rows its lags need, so a window task never
holds a symbol's whole history.  Each view reads its rollup several times,
so callers should pass a stored (checkpointed) rollup.

Labels compare exact values.  Means over a frame are never divided out for a
comparison: ``x > 1.5 * sum / n`` is evaluated as ``2 * x * n > 3 * sum`` in
integer or decimal arithmetic, so a value sitting exactly on a threshold is
classified the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.functions.columns import pct, ratio6, round6, to_double

_WIDE = T.DecimalType(38, 0)


def _by_symbol() -> Window:
    return Window.partitionBy("symbol", "_part").orderBy("timestamp")


def _frame(rows_back: int) -> Window:
    return _by_symbol().rowsBetween(-rows_back, Window.currentRow)


def with_history(rollup: DataFrame, lookback: int, running: list[str] = ()) -> DataFrame:
    """Rows of ``rollup`` laid out for windows partitioned by (symbol, day).

    Each row gets ``_part`` (its UTC day) and ``_halo = false``.  Every day
    also receives, as ``_halo = true`` rows, copies of the ``lookback`` rows of
    the symbol that precede it -- however many earlier days they come from --
    so lags and frames of up to ``lookback`` rows computed within (symbol,
    day) equal those over the whole history.  For each column in ``running``
    a ``_before_<col>`` holds the symbol's total over all earlier days, to
    offset running sums.

    A window task then holds one symbol-day plus ``lookback`` rows, never a
    symbol's whole history.  One aggregate per (symbol, day) yields the day's
    row count, its totals and its last ``lookback`` rows; the halos are built
    from that small table alone, so the rollup rows themselves are shuffled
    once, into the final window.
    """
    cols = rollup.columns
    r = rollup.withColumn("_day", F.to_date("timestamp"))
    rows = F.struct(*[F.col(c) for c in cols])
    days = r.groupBy(F.col("symbol").alias("_sym"), F.col("_day").alias("_d")).agg(
        F.count(F.lit(1)).alias("_cnt"),
        # The day's last rows, newest first: ``timestamp`` leads the struct
        # and is unique within a symbol.
        F.slice(F.sort_array(F.collect_list(rows), asc=False), 1, lookback).alias("_tail"),
        *[F.sum(c).alias(f"_tot_{c}") for c in running])
    order = Window.partitionBy("_sym").orderBy("_d")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "_sym", "_d", "_cnt", "_tail",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in running])
    # Each day can feed the halos of the next ``lookback`` days at most,
    # since every day holds at least one row.
    days = days.withColumn("_next", F.collect_list(F.struct(F.col("_d").alias("d"), F.col("_before").alias("b")))
                           .over(order.rowsBetween(1, lookback)))
    # Row i (0 = newest) of a day's tail has index _before + _cnt - 1 - i
    # within the symbol; a later day needs it when that index falls in the
    # day's ``lookback`` preceding rows.
    tail = days.select("_before", "_cnt", "_next", F.posexplode("_tail").alias("_i", "_row"))
    halo = (tail.select("*", F.explode("_next").alias("_t"))
            .where(F.col("_before") + F.col("_cnt") - 1 - F.col("_i") >= F.col("_t.b") - F.lit(lookback))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols],
                    F.col("_t.d").alias("_part"), F.lit(True).alias("_halo")))
    own = r.select(*cols, F.col("_day").alias("_part"), F.lit(False).alias("_halo"))
    ext = own.unionByName(halo)
    if not running:
        return ext
    offsets = days.select("_sym", "_d", *[f"_before_{c}" for c in running])
    joined = ext.join(offsets, ext["symbol"].eqNullSafe(offsets["_sym"]) & (ext["_part"] == offsets["_d"]), "left")
    return joined.select(*cols, "_part", "_halo", *[F.col(f"_before_{c}") for c in running])


def _above(x: Column, num: int, den: int, total: Column, n: Column) -> Column:
    """``x > (num/den) * (total / n)`` without division (``n > 0``)."""
    return x * n * F.lit(den) > total * F.lit(num)


def _below(x: Column, num: int, den: int, total: Column, n: Column) -> Column:
    return x * n * F.lit(den) < total * F.lit(num)


def trade_analytics(trade_rollup_exact: DataFrame) -> DataFrame:
    """Trade growth, momentum and activity per symbol over the trade rollup."""
    w = _by_symbol()
    t = F.col("trades_30sec")
    ext = with_history(trade_rollup_exact, 4, running=["trades_30sec"])
    own_t = F.when(~F.col("_halo"), t)
    df = ext.select(
        "*",
        (F.col("_before_trades_30sec")
         + F.sum(own_t).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("cumulative_trades"),
        F.lag(t, 1).over(w).alias("_t1"),
        F.lag(t, 2).over(w).alias("_t2"),
        F.sum(t).over(_frame(4)).alias("_s5"),
        F.count(t).over(_frame(4)).alias("_n5"),
    )
    t1, t2, s5, n5 = F.col("_t1"), F.col("_t2"), F.col("_s5"), F.col("_n5")
    out = df.where(~F.col("_halo")).select(
        "timestamp", "symbol", "trades_30sec", "cumulative_trades", "avg_trades_per_tick", "volume_30sec",
        ratio6(s5.cast(_WIDE), n5).alias("avg_trades_150sec"),
        F.coalesce(t - t1, F.lit(0).cast("bigint")).alias("trade_growth_30sec"),
        pct(t.cast(_WIDE), t1.cast(_WIDE)).alias("trade_growth_pct"),
        F.when((t1 > t2) & (t > t1), "ACCELERATING")
         .when(t > t1, "GROWING")
         .when(t < t1, "DECLINING")
         .otherwise("STABLE").alias("trade_momentum"),
        F.when(_above(t, 3, 2, s5, n5), "HIGH_ACTIVITY")
         .when(_above(t, 6, 5, s5, n5), "ELEVATED_ACTIVITY")
         .when(_below(t, 4, 5, s5, n5), "LOW_ACTIVITY")
         .otherwise("NORMAL_ACTIVITY").alias("activity_level"),
    )
    return to_double(out)


def price_analytics(price_rollup_exact: DataFrame) -> DataFrame:
    """Price changes over five horizons and price versus VWAP."""
    w = _by_symbol()
    p = F.col("current_price")
    lags = {n: F.lag(p, n).over(w) for n in (1, 6, 18, 30)}
    df = with_history(price_rollup_exact, 30).select(
        "*", *[lags[n].alias(f"_p{n}") for n in lags]).where(~F.col("_halo"))
    o = F.col("open_price")
    out = df.select(
        "timestamp", "symbol", "current_price", "open_price", "high_price", "low_price",
        "volume_10sec", "trades_10sec", "price_range_10sec", "vwap_10sec",
        ratio6(F.col("price_range_10sec") * F.lit(100), o).alias("volatility_pct_period"),
        (p - o).alias("price_change_period"),
        (p - F.col("_p1")).alias("price_change_10sec"),
        (p - F.col("_p6")).alias("price_change_1min"),
        (p - F.col("_p18")).alias("price_change_3min"),
        (p - F.col("_p30")).alias("price_change_5min"),
        pct(p, o).alias("pct_change_period"),
        pct(p, F.col("_p1")).alias("pct_change_10sec"),
        pct(p, F.col("_p6")).alias("pct_change_1min"),
        pct(p, F.col("_p18")).alias("pct_change_3min"),
        pct(p, F.col("_p30")).alias("pct_change_5min"),
        pct(p, F.col("vwap_10sec")).alias("price_vs_vwap_pct"),
    )
    return to_double(out)


def risk_analytics(risk_rollup_exact: DataFrame) -> DataFrame:
    """Risk level and volatility trend per symbol."""
    w = _by_symbol()
    v = F.col("volatility_pct_20sec")
    df = with_history(risk_rollup_exact, 4).select(
        "*",
        F.lag(v, 1).over(w).alias("_v1"),
        F.sum(v).over(_frame(4)).alias("_s5"),
        F.count(v).over(_frame(4)).alias("_n5"),
    ).where(~F.col("_halo"))
    v1, s5, n5 = F.col("_v1"), F.col("_s5"), F.col("_n5")
    out = df.select(
        "timestamp", "symbol", "current_price", "volatility_pct_20sec", "price_stddev_20sec", "vwap_20sec",
        "price_updates_20sec", "volume_20sec",
        ratio6(s5, n5).alias("avg_volatility_100sec"),
        (v - F.coalesce(v1, F.lit(0))).alias("volatility_change"),
        pct(F.col("current_price"), F.col("vwap_20sec")).alias("price_vs_vwap_pct"),
        F.when(_above(v, 3, 2, s5, n5), "HIGH_RISK")
         .when(_above(v, 6, 5, s5, n5), "ELEVATED_RISK")
         .when(_below(v, 1, 2, s5, n5), "LOW_RISK")
         .otherwise("NORMAL_RISK").alias("risk_level"),
        F.when(v * F.lit(10) > v1 * F.lit(11), "INCREASING_VOLATILITY")
         .when(v * F.lit(10) < v1 * F.lit(9), "DECREASING_VOLATILITY")
         .otherwise("STABLE_VOLATILITY").alias("volatility_trend"),
    )
    return to_double(out)


def momentum_analytics(momentum_rollup_exact: DataFrame) -> DataFrame:
    """Price and volume momentum, trend strength and volume class."""
    w = _by_symbol()
    p, u = F.col("current_price"), F.col("volume_15sec")
    df = with_history(momentum_rollup_exact, 3).select(
        "*",
        F.lag(p, 1).over(w).alias("_p1"),
        F.lag(u, 1).over(w).alias("_u1"),
        F.sum(p).over(_frame(3)).alias("_sp"),
        F.sum(u).over(_frame(3)).alias("_su"),
        F.count(F.lit(1)).over(_frame(3)).alias("_n"),
    ).where(~F.col("_halo"))
    p1, u1, sp, su, n = F.col("_p1"), F.col("_u1"), F.col("_sp"), F.col("_su"), F.col("_n")
    hi, lo = F.col("high_15sec"), F.col("low_15sec")
    strong = _above(u, 6, 5, su, n)
    out = df.select(
        "timestamp", "symbol", "current_price", "high_15sec", "low_15sec", "volume_15sec", "trades_15sec",
        "price_spread", "tick_count_15sec", "avg_volume_per_trade",
        (p - F.col("period_open")).alias("price_momentum"),
        pct(p, F.col("period_open")).alias("momentum_pct"),
        (u - F.coalesce(u1, F.lit(0).cast("bigint"))).alias("volume_momentum"),
        # u / mean(u) == u * n / sum(u); NULL when the mean is 0.
        ratio6(u.cast(_WIDE) * n, su.cast(_WIDE)).alias("volume_vs_avg_ratio"),
        # pct(p, mean(p)) == (p * n - sum) * 100 / sum when sum > 0.
        F.when(sp > 0, round6((p * n - sp) * F.lit(100) / sp)).otherwise(F.lit(0)).alias("price_vs_avg_pct"),
        F.when(hi == lo, F.lit(50)).otherwise(round6((p - lo) * F.lit(100) / (hi - lo))).alias("price_position_pct"),
        F.when(p > p1, F.when(strong, "STRONG_BULLISH").otherwise("BULLISH"))
         .when(p < p1, F.when(strong, "STRONG_BEARISH").otherwise("BEARISH"))
         .otherwise("NEUTRAL").alias("trend_strength"),
        F.when(_above(u, 3, 2, su, n), "HIGH_VOLUME")
         .when(strong, "ELEVATED_VOLUME")
         .when(_below(u, 4, 5, su, n), "LOW_VOLUME")
         .otherwise("NORMAL_VOLUME").alias("volume_classification"),
    )
    return to_double(out)

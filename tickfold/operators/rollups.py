"""Time-bucket rollups of the tick table: trade, price, risk and momentum.

Each rollup groups ticks by (bucket start, symbol) with half-open buckets
aligned to 1970-01-01 UTC; empty buckets produce no row and a NULL symbol is
a group of its own.  Output column names stay fixed whatever the width.

Plan shape: one scan (only the columns used), a map-side partial aggregate,
one hash exchange on (bucket, symbol) and the final aggregate.  A hot symbol
is spread over its many buckets, and the partial aggregate collapses each
task's ticks of a bucket into one row before the shuffle, so the exchange
carries at most one row per bucket and map task.

First and last prices use ``max_by``/``min_by`` over the full tick order
(timestamp, seq, ingested_at, price), never ``first``/``last``.

With ``exact=True`` prices and ratios stay DECIMAL (already rounded to six
places) for the analytics views, which compare them exactly; otherwise they
are returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.functions.columns import ratio6, tick_order, to_double

TRADE_WIDTH = 30
PRICE_WIDTH = 10
RISK_WIDTH = 20
MOMENTUM_WIDTH = 15

_WIDE = T.DecimalType(38, 0)


def _grouped(ticks: DataFrame, width: int):
    # Group by the window struct itself (not its start): on a stream the
    # struct carries the event-time watermark, so finished buckets leave state.
    return ticks.groupBy(F.window("timestamp", f"{int(width)} seconds").alias("_w"), F.col("symbol"))


def _vwap_parts() -> list[Column]:
    return [
        F.sum(F.col("volume").cast(_WIDE) * F.col("price")).alias("_pv"),
        F.sum("volume").alias("_v"),
    ]


def _vwap() -> Column:
    # sum(volume * price) / sum(volume), exact in decimal; NULL at zero volume.
    return ratio6(F.col("_pv"), F.col("_v").cast(_WIDE))


def _finish(df: DataFrame, exact: bool) -> DataFrame:
    return df if exact else to_double(df)


def trade_rollup(ticks: DataFrame, width: int = TRADE_WIDTH, exact: bool = False) -> DataFrame:
    """Per (bucket, symbol): total and mean trade_count, tick count, volume."""
    agg = _grouped(ticks, width).agg(
        F.sum("trade_count").alias("trades_30sec"),
        F.count(F.lit(1)).alias("ticks_30sec"),
        F.sum("volume").alias("volume_30sec"),
    )
    return trade_columns(agg, exact)


def trade_columns(agg: DataFrame, exact: bool = False) -> DataFrame:
    """The trade rollup of buckets whose sums and extremes are known."""
    out = agg.select(
        F.col("_w.start").alias("timestamp"), "symbol", "trades_30sec", "ticks_30sec",
        ratio6(F.col("trades_30sec").cast(_WIDE), F.col("ticks_30sec")).alias("avg_trades_per_tick"),
        "volume_30sec",
    )
    return _finish(out, exact)


def price_rollup(ticks: DataFrame, width: int = PRICE_WIDTH, exact: bool = False) -> DataFrame:
    """Per (bucket, symbol): OHLC from ``price``, volume, trades, ticks, range,
    mean price and VWAP.  The tick's own bar columns are not used."""
    order = tick_order()
    agg = _grouped(ticks, width).agg(
        F.max_by("price", order).alias("current_price"),
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("volume").alias("volume_10sec"),
        F.sum("trade_count").alias("trades_10sec"),
        F.count(F.lit(1)).alias("tick_count"),
        F.sum("price").alias("_sp"),
        *_vwap_parts(),
    )
    return price_columns(agg, exact)


def price_columns(agg: DataFrame, exact: bool = False) -> DataFrame:
    """The price rollup of buckets whose sums and extremes are known."""
    out = agg.select(
        F.col("_w.start").alias("timestamp"), "symbol", "current_price", "open_price", "high_price", "low_price",
        "volume_10sec", "trades_10sec", "tick_count",
        (F.col("high_price") - F.col("low_price")).alias("price_range_10sec"),
        ratio6(F.col("_sp"), F.col("tick_count")).alias("avg_price_10sec"),
        _vwap().alias("vwap_10sec"),
    )
    return _finish(out, exact)


def risk_rollup(ticks: DataFrame, width: int = RISK_WIDTH, exact: bool = False) -> DataFrame:
    """Per (bucket, symbol): latest and mean price, sample deviation, high,
    low, updates, volume, range-based volatility percent and VWAP."""
    order = tick_order()
    agg = _grouped(ticks, width).agg(
        F.max_by("price", order).alias("current_price"),
        F.sum("price").alias("_sp"),
        F.stddev_samp(F.col("price").cast("double")).alias("_sd"),
        F.max("price").alias("high_20sec"),
        F.min("price").alias("low_20sec"),
        F.count(F.lit(1)).alias("price_updates_20sec"),
        *_vwap_parts(),
    )
    return risk_columns(agg, exact)


def risk_columns(agg: DataFrame, exact: bool = False) -> DataFrame:
    """The risk rollup of buckets whose sums and extremes are known."""
    out = agg.select(
        F.col("_w.start").alias("timestamp"), "symbol", "current_price",
        ratio6(F.col("_sp"), F.col("price_updates_20sec")).alias("avg_price_20sec"),
        F.round(F.col("_sd"), 6).cast(T.DecimalType(38, 6)).alias("price_stddev_20sec"),
        "high_20sec", "low_20sec", "price_updates_20sec",
        F.col("_v").alias("volume_20sec"),
        # (high - low) / mean * 100 == (high - low) * 100 * n / sum; NULL at zero mean.
        ratio6((F.col("high_20sec") - F.col("low_20sec")) * F.lit(100) * F.col("price_updates_20sec").cast(_WIDE),
               F.col("_sp")).alias("volatility_pct_20sec"),
        _vwap().alias("vwap_20sec"),
    )
    return _finish(out, exact)


def momentum_rollup(ticks: DataFrame, width: int = MOMENTUM_WIDTH, exact: bool = False) -> DataFrame:
    """Per (bucket, symbol): first and last price, high, low, volume, trades,
    ticks, mean volume per tick, exact distinct price count and spread."""
    order = tick_order()
    agg = _grouped(ticks, width).agg(
        F.max_by("price", order).alias("current_price"),
        F.min_by("price", order).alias("period_open"),
        F.max("price").alias("high_15sec"),
        F.min("price").alias("low_15sec"),
        F.sum("volume").alias("volume_15sec"),
        F.sum("trade_count").alias("trades_15sec"),
        F.count(F.lit(1)).alias("tick_count_15sec"),
        # collect_set keeps the distinct prices of one bucket only, so it is
        # bounded by the bucket, and it works on streams where COUNT DISTINCT
        # does not.
        F.size(F.collect_set("price")).cast("bigint").alias("unique_prices"),
    )
    return momentum_columns(agg, exact)


def momentum_columns(agg: DataFrame, exact: bool = False) -> DataFrame:
    """The momentum rollup of buckets whose sums and extremes are known."""
    out = agg.select(
        F.col("_w.start").alias("timestamp"), "symbol", "current_price", "period_open", "high_15sec", "low_15sec",
        "volume_15sec", "trades_15sec", "tick_count_15sec",
        ratio6(F.col("volume_15sec").cast(_WIDE), F.col("tick_count_15sec")).alias("avg_volume_per_trade"),
        "unique_prices",
        (F.col("high_15sec") - F.col("low_15sec")).alias("price_spread"),
    )
    return _finish(out, exact)


ROLLUPS = {
    "trade": (trade_rollup, TRADE_WIDTH, "volume_30sec"),
    "price": (price_rollup, PRICE_WIDTH, "volume_10sec"),
    "risk": (risk_rollup, RISK_WIDTH, "volume_20sec"),
    "momentum": (momentum_rollup, MOMENTUM_WIDTH, "volume_15sec"),
}

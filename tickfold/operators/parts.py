"""Ticks summed up in 5-second parts, from which all four rollups follow.

Every rollup's buckets are made of whole parts, so one scan of the ticks serves
them all.  Parts can be merged: those of one bucket may come from several
batches of ticks, in any order, and give the same rollup as all ticks at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.functions.columns import tick_order
from tickfold.operators import rollups as R

WIDTH = 5
_SUM = "decimal(28,6)"


def tick_parts(ticks: DataFrame) -> DataFrame:
    """One row per symbol and 5 seconds with ticks: ``part`` (its start), ``symbol``, sums
    and extremes.  A NULL symbol is one of its own."""
    price, n = F.col("price").cast("double"), F.count(F.lit(1))
    return ticks.groupBy(F.window("timestamp", f"{WIDTH} seconds").start.alias("part"), "symbol").agg(
        n.alias("n"), F.sum("trade_count").alias("trades"), F.sum("volume").alias("volume"), F.sum("price").alias("price_sum"),
        F.sum(F.col("volume").cast("decimal(38,0)") * F.col("price")).alias("value"),
        F.min("price").alias("low"), F.max("price").alias("high"), F.min(tick_order()).alias("first"), F.max(tick_order()).alias("last"),
        F.struct(n.alias("n"), F.avg(price).alias("mean"), (F.var_pop(price) * n).alias("squares")).alias("spread"),
        F.collect_set("price").alias("prices"))


def _deviation():
    """Sample deviation over the ``spread`` of the at most four parts of a bucket."""
    parts = F.collect_list("spread")
    total = lambda value: F.aggregate(parts, F.lit(0.0), lambda sum_, p: sum_ + value(p))
    n = F.sum("n")
    mean = total(lambda p: p["n"] * p["mean"]) / n
    squares = total(lambda p: p["squares"] + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
    return F.when(n > 1, F.sqrt(squares / (n - 1)))


def _merged(parts: DataFrame, width: int, columns: dict) -> DataFrame:
    return parts.groupBy(F.window("part", f"{width} seconds").alias("_w"), "symbol").agg(*[c.alias(name) for name, c in columns.items()])


def rollups_of_parts(parts: DataFrame) -> dict[str, DataFrame]:
    """The four exact rollups (``trade``, ``price``, ``risk``, ``momentum``) of ``parts``."""
    n, trades, volume = F.sum("n"), F.sum("trades"), F.sum("volume")
    current, opening = F.max("last")["price"], F.min("first")["price"]
    sums = {"_sp": F.sum("price_sum").cast(_SUM)}
    vwap = {"_pv": F.sum("value"), "_v": volume}
    return {
        "trade": R.trade_columns(_merged(parts, R.TRADE_WIDTH, {"trades_30sec": trades, "ticks_30sec": n, "volume_30sec": volume}), exact=True),
        "price": R.price_columns(_merged(parts, R.PRICE_WIDTH, {
            "current_price": current, "open_price": opening, "high_price": F.max("high"), "low_price": F.min("low"),
            "volume_10sec": volume, "trades_10sec": trades, "tick_count": n} | sums | vwap), exact=True),
        "risk": R.risk_columns(_merged(parts, R.RISK_WIDTH, {
            "current_price": current, "_sd": _deviation(), "high_20sec": F.max("high"), "low_20sec": F.min("low"),
            "price_updates_20sec": n} | sums | vwap), exact=True),
        "momentum": R.momentum_columns(_merged(parts, R.MOMENTUM_WIDTH, {
            "current_price": current, "period_open": opening, "high_15sec": F.max("high"), "low_15sec": F.min("low"),
            "volume_15sec": volume, "trades_15sec": trades, "tick_count_15sec": n,
            "unique_prices": F.size(F.array_distinct(F.flatten(F.collect_list("prices")))).cast("bigint")}), exact=True),
    }

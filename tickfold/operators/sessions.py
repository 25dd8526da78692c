"""Per-symbol, per-day and per-session views of the tick table.

Market sessions follow US/Eastern local time (daylight saving included):
weekend on Saturday and Sunday, pre-market before the open hour (09:00 by
default, a parameter), after-hours from 16:00, otherwise open.  Holidays are
not considered.  Calendar days are UTC dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.functions.columns import pct, tick_order, to_double, utc_day
from tickfold.functions.joins import bounded_broadcast
from tickfold.sources.tables import watchlist_symbols

EASTERN = "America/New_York"
OPEN_HOUR = 9
CLOSE_HOUR = 16

SESSION_LISTS = {"weekend": "weekend", "pre-market": "off_hours", "after-hours": "off_hours", "open": "open"}


def session_label(ts: Column, open_hour: int = OPEN_HOUR, close_hour: int = CLOSE_HOUR,
                  zone: str = EASTERN) -> Column:
    """Market session of a UTC timestamp (the session zone must be UTC)."""
    local = F.from_utc_timestamp(ts, zone)
    dow = F.dayofweek(local)  # 1 = Sunday ... 7 = Saturday
    hour = F.hour(local)
    return (F.when(dow.isin(1, 7), "weekend")
            .when(hour < open_hour, "pre-market")
            .when(hour >= close_hour, "after-hours")
            .otherwise("open"))


def market_session(ticks: DataFrame, open_hour: int = OPEN_HOUR) -> DataFrame:
    """Each tick with its US/Eastern market session."""
    return ticks.select("timestamp", "symbol", "seq", "ingested_at",
                        session_label(F.col("timestamp"), open_hour).alias("session"))


def filter_watchlist(ticks: DataFrame, watchlist: DataFrame, list_name: str = "default") -> DataFrame:
    """Ticks whose symbol is on one watchlist (exact match, no duplication)."""
    wanted = bounded_broadcast(watchlist_symbols(watchlist, list_name).select("symbol"))
    return ticks.join(wanted, on="symbol", how="left_semi").select(*ticks.columns)


def filter_session_watchlist(ticks: DataFrame, watchlist: DataFrame, open_hour: int = OPEN_HOUR) -> DataFrame:
    """Ticks whose symbol is on the list that applies to their session:
    'weekend' on weekends, 'off_hours' pre-market and after hours, 'open'
    while the market is open."""
    mapping = F.create_map(*[F.lit(x) for kv in SESSION_LISTS.items() for x in kv])
    labelled = market_session(ticks, open_hour).withColumn("_list", mapping[F.col("session")])
    lists = bounded_broadcast(
        watchlist.select(F.col("list_name").alias("_list"), "symbol").distinct())
    return (labelled.join(lists, on=["_list", "symbol"], how="left_semi")
            .select("timestamp", "symbol", "seq", "ingested_at", "session"))


def _daily_ends(ticks: DataFrame) -> DataFrame:
    """Per (symbol, UTC day): first and last tick in tick order."""
    order = tick_order()
    return (ticks.groupBy("symbol", utc_day("timestamp").alias("day"))
            .agg(F.min_by("price", order).alias("open_price"), F.max_by("price", order).alias("last_price")))


def session_summary(ticks: DataFrame, exact: bool = False) -> DataFrame:
    """Per symbol and UTC day: first price, last price, change and change %."""
    d = _daily_ends(ticks)
    out = d.select(
        "symbol", "day", "open_price", "last_price",
        (F.col("last_price") - F.col("open_price")).alias("change"),
        pct(F.col("last_price"), F.col("open_price")).alias("change_pct"),
    )
    return out if exact else to_double(out)


def top_daily_movers(ticks: DataFrame, top: int = 5) -> DataFrame:
    """Per UTC day, the ``top`` symbols with the largest absolute percentage
    move from the day's first tick to its last (ties by symbol).

    The ranking window is partitioned by day over the per-(symbol, day)
    summary, so each partition holds one row per symbol of that day.
    """
    d = _daily_ends(ticks).where(F.col("symbol").isNotNull())
    o, last = F.col("open_price"), F.col("last_price")
    # |change| / open, unrounded (19 decimal places), for the ranking only.
    move = F.when(o > 0, F.abs(last - o) / o).otherwise(F.lit(0))
    w = Window.partitionBy("day").orderBy(move.desc(), F.col("symbol").asc())
    ranked = d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return to_double(ranked.select(
        "day", F.col("rank").cast("int").alias("rank"), "symbol", "open_price", "last_price",
        pct(last, o).alias("change_pct")))


def session_running_totals(ticks: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """For every tick, the running day high, day low, day volume and day
    trade count of its symbol up to and including that tick.

    Scales past a hot symbol: a symbol-day is cut into time chunks
    (``chunk_seconds``), the running values are computed within each chunk
    in parallel, and each chunk is offset by the totals of the earlier chunks
    of its day, which come from a small per-chunk summary.  No task ever holds
    more than one chunk of one symbol.  Window and join share their keys, so the
    ticks are shuffled once.
    """
    day = utc_day("timestamp")
    chunk = F.floor(F.unix_micros("timestamp") / F.lit(chunk_seconds * 1_000_000)).cast("bigint")
    base = ticks.select("timestamp", "symbol", "seq", "ingested_at", "price", "volume", "trade_count",
                        # NULL symbols form a group of their own; keys without NULLs can be joined as they are.
                        F.coalesce("symbol", F.lit("")).alias("_sym"), F.col("symbol").isNull().alias("_nosym"),
                        day.alias("_day"), chunk.alias("_chunk"))
    keys = ["_sym", "_nosym", "_day", "_chunk"]
    within = (Window.partitionBy(*keys)
              .orderBy("timestamp", "seq", "ingested_at", "price", "volume", "trade_count")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = base.select(
        "timestamp", "symbol", "seq", "ingested_at", *keys,
        F.max("price").over(within).alias("_hi"),
        F.min("price").over(within).alias("_lo"),
        F.sum("volume").over(within).alias("_vol"),
        F.sum("trade_count").over(within).alias("_trd"),
    )
    chunks = base.groupBy(*keys).agg(
        F.max("price").alias("_chi"), F.min("price").alias("_clo"),
        F.sum("volume").alias("_cvol"), F.sum("trade_count").alias("_ctrd"))
    earlier = Window.partitionBy("_sym", "_nosym", "_day").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        *keys,
        F.max("_chi").over(earlier).alias("_phi"), F.min("_clo").over(earlier).alias("_plo"),
        F.sum("_cvol").over(earlier).alias("_pvol"), F.sum("_ctrd").over(earlier).alias("_ptrd"))
    joined = running.join(offsets, keys, "left")
    return joined.select(
        "timestamp", "symbol", "seq", "ingested_at",
        F.greatest("_phi", "_hi").alias("day_high"),
        F.least("_plo", "_lo").alias("day_low"),
        (F.coalesce("_pvol", F.lit(0)) + F.col("_vol")).cast("bigint").alias("day_volume"),
        (F.coalesce("_ptrd", F.lit(0)) + F.col("_trd")).cast("bigint").alias("day_trades"),
    )


def typical_price(ticks: DataFrame) -> DataFrame:
    """(high + low + close) / 3 of each stored bar, exact, to two places
    (halves away from zero)."""
    tp = F.round((F.col("high_price") + F.col("low_price") + F.col("close_price")) / F.lit(3), 2)
    return ticks.select("timestamp", "symbol", "seq", "ingested_at",
                        tp.cast(T.DecimalType(18, 2)).alias("typical_price"))


def latest_prices(ticks: DataFrame) -> DataFrame:
    """Latest price and its time for every symbol (NULL is one group).

    ``max`` over the tick-order struct is partially aggregated on the map
    side, so even a hot symbol ships one row per task to the final stage.
    """
    last = F.max(tick_order()).alias("_last")
    return (ticks.groupBy("symbol").agg(last)
            .select("symbol", F.col("_last.timestamp").alias("timestamp"), F.col("_last.price").alias("price")))


def watchlist_snapshot(ticks: DataFrame, watchlist: DataFrame, list_name: str = "default") -> DataFrame:
    """For each symbol of a watchlist: latest price and time, that UTC day's
    first price, the change since then, and the tick count.

    Ticks are first reduced to one row per (symbol, day) -- first tick, last
    tick, count -- and the per-symbol answer comes from that small table.
    """
    wl = watchlist_symbols(watchlist, list_name)
    wanted = bounded_broadcast(wl.select("symbol"))
    order = tick_order()
    daily = (ticks.join(wanted, "symbol", "left_semi")
             .groupBy("symbol", utc_day("timestamp").alias("day"))
             .agg(F.min(order).alias("_first"), F.max(order).alias("_last"), F.count(F.lit(1)).alias("_n")))
    per_symbol = daily.groupBy("symbol").agg(
        F.max_by(F.struct("_first", "_last"), F.col("day")).alias("_d"),
        F.sum("_n").alias("_n"))
    last_price, day_open = F.col("_d._last.price"), F.col("_d._first.price")
    snap = per_symbol.select(
        "symbol",
        F.col("_d._last.timestamp").alias("last_timestamp"),
        last_price.alias("last_price"),
        day_open.alias("day_open"),
        pct(last_price, day_open).alias("change_pct"),
        F.col("_n").alias("tick_count"))
    out = wl.join(snap, "symbol", "left").select(
        "symbol", "position", "last_timestamp", "last_price", "day_open",
        F.when(F.col("last_timestamp").isNotNull(), F.col("change_pct")).alias("change_pct"),
        F.coalesce(F.col("tick_count"), F.lit(0)).cast("bigint").alias("tick_count"))
    return to_double(out)

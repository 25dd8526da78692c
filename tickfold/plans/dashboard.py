"""Dashboard jobs over a data folder: rollups, analytics views, alerts,
samples, price history, combined alerts and the watchlist snapshot.

Each job takes ``(spark, folder)`` plus its parameters and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickfold.operators import analytics as A
from tickfold.operators import dashboard as D
from tickfold.operators import rollups as R
from tickfold.operators import sessions as S
from tickfold.operators.monitoring import view_row_counts
from tickfold.plans.catalog import Catalog
from tickfold.plans.views import VIEW_NAMES, register_views


def trade_rollup(spark: SparkSession, folder: str, width: int = R.TRADE_WIDTH) -> DataFrame:
    return R.trade_rollup(Catalog(spark, folder).ticks(), width)


def price_rollup(spark: SparkSession, folder: str, width: int = R.PRICE_WIDTH) -> DataFrame:
    return R.price_rollup(Catalog(spark, folder).ticks(), width)


def risk_rollup(spark: SparkSession, folder: str, width: int = R.RISK_WIDTH) -> DataFrame:
    return R.risk_rollup(Catalog(spark, folder).ticks(), width)


def momentum_rollup(spark: SparkSession, folder: str, width: int = R.MOMENTUM_WIDTH) -> DataFrame:
    return R.momentum_rollup(Catalog(spark, folder).ticks(), width)


def stored_rollup(spark: SparkSession, folder: str, kind: str, symbol: str | None = None) -> DataFrame:
    """The exact rollup of ``kind``, computed once and checkpointed to the
    shared ``spark.checkpoint.dir``.

    The analytics views read their rollup several times (own rows, the
    per-day table, the halo rows); reading a stored rollup keeps the tick
    table to a single scan and a single aggregation.  With ``symbol`` only
    that symbol's ticks are rolled up -- every view partitions by symbol, so
    its rows are the same as in the unfiltered view.
    """
    fn, width, _ = R.ROLLUPS[kind]
    ticks = Catalog(spark, folder).ticks()
    if symbol is not None:
        ticks = ticks.where(F.col("symbol") == F.lit(symbol))
    return fn(ticks, width, exact=True).checkpoint(eager=True)


def trade_view(spark: SparkSession, folder: str) -> DataFrame:
    return A.trade_analytics(stored_rollup(spark, folder, "trade"))


def price_view(spark: SparkSession, folder: str) -> DataFrame:
    return A.price_analytics(stored_rollup(spark, folder, "price"))


def risk_view(spark: SparkSession, folder: str) -> DataFrame:
    return A.risk_analytics(stored_rollup(spark, folder, "risk"))


def momentum_view(spark: SparkSession, folder: str) -> DataFrame:
    return A.momentum_analytics(stored_rollup(spark, folder, "momentum"))


def price_history(spark: SparkSession, folder: str, symbol: str = "KVX") -> DataFrame:
    """One symbol's price history, newest first (only its ticks are read)."""
    return D.price_history(A.price_analytics(stored_rollup(spark, folder, "price", symbol)), symbol)


def trade_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.trade_alerts(trade_view(spark, folder))


def risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.risk_alerts(risk_view(spark, folder))


def bullish_signals(spark: SparkSession, folder: str) -> DataFrame:
    return D.bullish_signals(momentum_view(spark, folder))


def latest_trade_sample(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_row(trade_view(spark, folder), D.SAMPLE_COLUMNS["trade_analytics"])


def latest_price_sample(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_row(price_view(spark, folder), D.SAMPLE_COLUMNS["price_analytics"])


def latest_risk_sample(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_row(risk_view(spark, folder), D.SAMPLE_COLUMNS["risk_analytics"])


def latest_momentum_sample(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_row(momentum_view(spark, folder), D.SAMPLE_COLUMNS["momentum_analytics"])


def combined_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return D.combined_alerts(trade_view(spark, folder), risk_view(spark, folder), momentum_view(spark, folder))


def watchlist_snapshot(spark: SparkSession, folder: str, list_name: str = "default") -> DataFrame:
    cat = Catalog(spark, folder)
    return S.watchlist_snapshot(cat.ticks(), cat.watchlist(), list_name)


def setup_dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and register the eight views; report each view's row count."""
    stored = {kind: stored_rollup(spark, folder, kind) for kind in R.ROLLUPS}
    views = register_views(stored)
    return view_row_counts({name: spark.table(name) for name in VIEW_NAMES if name in views})


def rollup_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four rollups under their view names, as DOUBLE columns."""
    ticks = Catalog(spark, folder).ticks()
    return {
        "base_trade_metrics": R.trade_rollup(ticks),
        "base_price_metrics": R.price_rollup(ticks),
        "base_risk_metrics": R.risk_rollup(ticks),
        "base_momentum_metrics": R.momentum_rollup(ticks),
    }

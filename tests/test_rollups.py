"""Rollups and views on a hand-worked symbol, and the laws of the
maintenance jobs on whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickfold.functions.columns import to_double
from tickfold.operators import analytics as A
from tickfold.operators import rollups as R
from tickfold.plans import ticks as jobs
from tickfold.schemas import TICK_SCHEMA

T0 = dt.datetime(2024, 1, 2, 14, 30, 0)

# Made-up ticks of one symbol: a bucket edge (9.999999 s vs 10 s), a
# zero-volume bucket, a timestamp tie broken by seq, gaps, and a volume that
# sits exactly on the 1.2x threshold.
WORKED = [
    (1, 0.0, "100", 100, 10), (2, 4.0, "102", 300, 20), (3, 9.999999, "101", 100, 10),
    (4, 10.0, "104", 0, 5), (5, 31.0, "98", 200, 30), (6, 31.0, "99", 200, 30), (7, 65.0, "99", 600, 90),
]


@pytest.fixture(scope="module")
def worked(spark):
    z = Decimal(0)
    rows = [(T0 + dt.timedelta(seconds=off), "S", Decimal(p), v, z, z, z, z, z, 0, tc, "aggregate", seq,
             T0 + dt.timedelta(seconds=off, milliseconds=5)) for seq, off, p, v, tc in WORKED]
    return spark.createDataFrame(rows, TICK_SCHEMA)


def _rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def _by_offset(df):
    return {int((r["timestamp"] - T0).total_seconds()): r for r in df.collect()}


def test_price_rollup_and_view(worked):
    p = _by_offset(A.price_analytics(R.price_rollup(worked, exact=True)))
    assert sorted(p) == [0, 10, 30, 60]
    assert (p[0].open_price, p[0].high_price, p[0].low_price, p[0].current_price) == (100, 102, 100, 101)
    assert (p[0].volume_10sec, p[0].vwap_10sec, p[0].price_vs_vwap_pct) == (500, 101.4, -0.394477)
    assert (p[10].vwap_10sec, p[10].price_change_10sec, p[10].pct_change_10sec) == (None, 3.0, 2.970297)
    assert (p[30].open_price, p[30].current_price, p[30].pct_change_10sec) == (98, 99, -4.807692)
    assert all(r.price_change_1min is None and r.pct_change_1min == 0 for r in p.values())


def test_trade_rollup_and_view(worked):
    t = _by_offset(A.trade_analytics(R.trade_rollup(worked, exact=True)))
    assert [(t[o].trades_30sec, t[o].cumulative_trades, t[o].avg_trades_150sec) for o in (0, 30, 60)] == \
        [(45, 45, 45.0), (60, 105, 52.5), (90, 195, 65.0)]
    assert [(t[o].trade_momentum, t[o].activity_level) for o in (0, 30, 60)] == \
        [("STABLE", "NORMAL_ACTIVITY"), ("GROWING", "NORMAL_ACTIVITY"), ("ACCELERATING", "ELEVATED_ACTIVITY")]
    assert t[30].trade_growth_pct == 33.333333


def test_risk_rollup_and_view(worked):
    r = _by_offset(A.risk_analytics(R.risk_rollup(worked, exact=True)))
    assert [(r[o].price_stddev_20sec, r[o].volatility_pct_20sec) for o in (0, 20, 60)] == \
        [(1.707825, 3.931204), (0.707107, 1.015228), (None, 0.0)]
    assert [(r[o].risk_level, r[o].volatility_trend) for o in (0, 20, 60)] == \
        [("NORMAL_RISK", "STABLE_VOLATILITY"), ("LOW_RISK", "DECREASING_VOLATILITY"),
         ("LOW_RISK", "DECREASING_VOLATILITY")]
    assert r[20].avg_volatility_100sec == 2.473216


def test_momentum_rollup_and_view(worked):
    roll = _by_offset(to_double(R.momentum_rollup(worked, exact=True)))
    assert [roll[o].unique_prices for o in (0, 30, 60)] == [4, 2, 1]
    m = _by_offset(A.momentum_analytics(R.momentum_rollup(worked, exact=True)))
    assert [(m[o].momentum_pct, m[o].volume_momentum, m[o].volume_vs_avg_ratio) for o in (0, 30, 60)] == \
        [(4.0, 500, 1.0), (1.020408, -100, 0.888889), (0.0, 200, 1.2)]
    assert [(m[o].trend_strength, m[o].volume_classification) for o in (0, 30, 60)] == \
        [("NEUTRAL", "NORMAL_VOLUME"), ("BEARISH", "NORMAL_VOLUME"), ("NEUTRAL", "NORMAL_VOLUME")]
    assert [m[o].price_position_pct for o in (0, 30, 60)] == [100.0, 100.0, 50.0]


def test_input_order_does_not_matter(worked):
    a = _rows(R.price_rollup(worked))
    b = _rows(R.price_rollup(worked.orderBy(F.desc("seq")).repartition(3)))
    assert a == b


def test_reconciliation_is_consistent_everywhere(spark, sf001):
    assert jobs.rollup_reconciliation(spark, sf001).where(~F.col("consistent")).count() == 0

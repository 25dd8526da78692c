"""Source and sink options, schemas and scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from tickfold.plans import ticks
from tickfold.sources.tables import scan_ticks


def _formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_pushes_time_and_symbol_filters_to_parquet(spark, sf001):
    df = scan_ticks(spark, f"{sf001}/stock_prices.parquet", "2031-03-05 14:30:00", "2031-03-05 21:00:00",
                    ["KVX", "QZA"])
    plan = _formatted_plan(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")][0]
    assert "In(symbol" in pushed and "GreaterThanOrEqual(timestamp" in pushed and "LessThan(timestamp" in pushed
    rows = df.collect()
    assert rows and all(r.symbol in ("KVX", "QZA") for r in rows)
    assert all(dt.datetime(2031, 3, 5, 14, 30) <= r.timestamp < dt.datetime(2031, 3, 5, 21) for r in rows)
    assert len(rows) == ticks.scan_ticks(spark, sf001).count()


def test_rollup_plans_read_only_the_columns_they_use(spark, sf001):
    from tickfold.plans import dashboard
    plan = _formatted_plan(dashboard.trade_rollup(spark, sf001))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "open_price" not in read and "event_type" not in read and "trade_count" in read


def test_appended_ticks_round_trip_and_prune_by_date(spark, sf001):
    from tickfold.plans.catalog import Catalog
    from tickfold.session import job_dir
    from tickfold.sources.tables import append_ticks, read_ticks

    source = Catalog(spark, sf001).ticks()
    path = job_dir(spark, "tick-table")
    append_ticks(source, path)
    back = read_ticks(spark, path)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    scan = scan_ticks(spark, path, "2031-03-05 14:30:00", "2031-03-05 21:00:00", ["KVX", "QZA"])
    assert "PartitionFilters: [isnotnull(date" in _formatted_plan(scan)
    assert scan.count() == ticks.scan_ticks(spark, sf001).count()


def test_feed_reads_as_table_and_as_stream(spark, sf001):
    from tickfold.sources.feed import read_feed

    batch = read_feed(spark, f"{sf001}/feed_frames.parquet")
    stream = read_feed(spark, f"{sf001}/feed_frames.parquet", streaming=True)
    assert stream.isStreaming and not batch.isStreaming
    assert batch.count() > 0 and stream.columns == batch.columns

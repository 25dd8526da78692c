"""Streaming jobs replayed over whole tables equal their batch twins.

Each replay feeds the table in arrival order in several slices, one
``availableNow`` run per slice, so every test also restarts the query from
its checkpoint several times.
"""

from __future__ import annotations

import pandas as pd
import pytest

from tests.compare import assert_same_rows
from tickfold.plans import ingest, streams, ticks

HOUR_US = 3_600_000_000


def test_latest_prices_stream_equals_batch(spark, sf001):
    assert_same_rows([tuple(r) for r in streams.latest_prices_stream(spark, sf001).collect()],
                     [tuple(r) for r in ticks.latest_prices(spark, sf001).collect()], ["symbol", "timestamp", "price"])


def test_ingest_stream_equals_batch_decode_of_distinct_records(spark, sf001):
    got = streams.ingest_tick_stream(spark, sf001)
    want = ingest.decode_ticks(spark, sf001).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_stats_stream_equals_batch(spark, sf001):
    got = streams.ingest_stats_stream(spark, sf001).collect()
    want = ingest.ingest_stats(spark, sf001).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in want], ["m", "s", "e", "p", "r"])


def _made_up_records(offsets):
    arrival = pd.Timestamp("2024-01-02 15:00").to_pydatetime()
    return [(b"AAA", b'{"symbol":"AAA","price":1}', "t", 0, o, arrival, 0) for o in offsets]


def test_larger_captures_get_more_state_partitions(spark, monkeypatch):
    monkeypatch.setattr(streams, "STATE_ROWS", 10)
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before, found = spark.conf.get(key), []
    for n in (0, 40 * (cores + 5), 400 * (cores + 5)):
        with streams.state_partitions(spark.range(n), 4):
            found.append(int(spark.conf.get(key)))
    assert found == [cores, cores + 5, 10 * (cores + 5)]
    assert spark.conf.get(key) == before

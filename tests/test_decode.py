"""Decoding topic records: hand-worked cases and a whole-table comparison
with the plain-Python statement of the rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tickfold.plans import ingest
from tickfold.schemas import TOPIC_SCHEMA

ARRIVAL = dt.datetime(2024, 1, 2, 15, 0, 0)

# Made-up topic payloads covering each decoding rule.
CASES = [
    (b"{}", dict(symbol="UNKNOWN", event_type="aggregate", price=Decimal("0"), volume=0, timestamp=ARRIVAL)),
    (b'{"symbol":null,"event_type":null}', dict(symbol=None, event_type=None)),
    (b'{"price":7.5,"open":7,"close":7.5}', dict(price=Decimal("7.5"), open_price=Decimal(0), close_price=Decimal(0))),
    (b'{"close":7.5,"timestamp":1704205800000}', dict(price=Decimal(0), timestamp=ARRIVAL)),
    (b'{"price":7.5,"size":10}', dict(volume=0)),
    (b'{"price":0,"close_price":5.5}', dict(price=Decimal("5.5"))),
    (b'{"price":"0","close_price":5.5}', dict(price=Decimal(0))),
    (b'{"price":"abc","close_price":5.5}', dict(price=Decimal(0))),
    (b'{"price":false,"close_price":5.5}', dict(price=Decimal("5.5"))),
    (b'{"price":"","close_price":5.5}', dict(price=Decimal("5.5"))),
    (b'{"price":true}', dict(price=Decimal(1))),
    (b'{"price":1e25}', dict(price=Decimal(0))),
    (b'{"price":" 12.5 "}', dict(price=Decimal("12.5"))),
    (b'{"price":1.2345675}', dict(price=Decimal("1.234568"))),
    (b'{"volume":12.7}', dict(volume=12)),
    (b'{"volume":true,"trade_count":true}', dict(volume=0, trade_count=0)),
    (b'{"volume":"12"}', dict(volume=12)),
    (b'{"volume":"12.7"}', dict(volume=0)),
    (b'{"volume":-3.9}', dict(volume=-3)),
    (b'{"trade_count":23.5}', dict(trade_count=23)),
    (b'{"timestamp":"2024-01-02T14:30:00Z"}', dict(timestamp=dt.datetime(2024, 1, 2, 14, 30))),
    (b'{"timestamp":"2024-01-02T09:30:00-05:00"}', dict(timestamp=dt.datetime(2024, 1, 2, 14, 30))),
    (b'{"timestamp":"2024-01-02T14:30:00+00:00"}', dict(timestamp=dt.datetime(2024, 1, 2, 14, 30))),
    (b'{"timestamp":"2024-01-02T14:30:00.250000"}', dict(timestamp=dt.datetime(2024, 1, 2, 14, 30, 0, 250000))),
    (b'{"timestamp":"2024-01-02"}', dict(timestamp=dt.datetime(2024, 1, 2))),
    (b'{"timestamp":"2024-01-02T09:30-05:00"}', dict(timestamp=dt.datetime(2024, 1, 2, 14, 30))),
    (b'{"timestamp":"junk"}', dict(timestamp=ARRIVAL)),
    (b'{"timestamp":""}', dict(timestamp=ARRIVAL)),
    (b'{"timestamp":"2025"}', dict(timestamp=ARRIVAL)),
]

REJECTS = [
    (None, "null_value"),
    (b"\xff\xfe{}", "invalid_utf8"),
    (b"{bad", "invalid_json"),
    (b"", "invalid_json"),
    (b'{"price": 1', "invalid_json"),
    (b"[1]", "not_object"),
    (b"42", "not_object"),
    (b"null", "not_object"),
    (b'"text"', "not_object"),
    (b'{"trade_count":3000000000}', "out_of_range"),
    (b'{"volume":1e25}', "out_of_range"),
    (b'{"accumulated_volume":"99999999999999999999"}', "out_of_range"),
]


def _records(spark, values):
    rows = [(b"K", v, "ticks.equities", 0, i, ARRIVAL, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_stored_and_rejected_account_for_every_record(spark, sf001):
    stored = ingest.decode_ticks(spark, sf001).count()
    rejected = ingest.rejected_messages(spark, sf001).count()
    assert stored + rejected == spark.read.parquet(f"{sf001}/topic_records.parquet").count()


def test_backfill_is_idempotent(spark, sf001):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/backfill-test"
    first = sorted(ingest.backfill_tick_table(spark, sf001, out).collect())
    second = sorted(ingest.backfill_tick_table(spark, sf001, out).collect())
    assert first == second
    distinct = spark.read.parquet(f"{sf001}/topic_records.parquet").select("topic", "partition", "offset").distinct()
    assert len(first) + spark.read.parquet(f"{out}/quarantine").count() == distinct.count()

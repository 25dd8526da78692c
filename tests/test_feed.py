"""Feed frames: message explosion, kind dispatch, normalised fields, the
per-key throttle and the feed reports, checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tickfold.operators import feed as Fd
from tickfold.schemas import FRAME_SCHEMA

T0 = dt.datetime(2024, 1, 2, 14, 30, 0)


def _frames(spark, payloads, step_ms=100):
    rows = [(i, 1, T0 + dt.timedelta(milliseconds=step_ms * i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def _micros(t: dt.datetime) -> int:
    return int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)


@pytest.fixture(scope="module")
def frames_rows(spark, sf001):
    return spark.read.parquet(f"{sf001}/feed_frames.parquet").collect()


def test_normalised_fields_of_made_up_messages(spark):
    # Made-up feed frames, one per message shape.
    payloads = [
        json.dumps([{"event_type": "A", "symbol": "AB", "start_timestamp": 1704205800000, "end_timestamp": 1704205801000,
                     "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5, "volume": 10, "vwap": 1.2,
                     "accumulated_volume": None, "average_size": 3.5, "otc": False}]),
        json.dumps({"ev": "A", "sym": None, "symbol": "XY", "s": 1704205800000, "o": 1, "h": 2, "l": 1, "c": 2,
                    "v": 5, "n": 7, "vw": 1.5}),
        json.dumps([{"ev": "T", "symbol": "AB", "t": 1704205800123, "p": 9.5, "s": 100, "x": 4, "c": [12, 37],
                     "i": 123456}]),
        json.dumps([{"ev": "Q", "sym": "AB", "t": 1704205800456, "bp": 9.4, "bs": 2, "ap": 9.6, "as": 3,
                     "bx": 11, "ax": 12}]),
        json.dumps([{"ev": "LULD", "s": 1704205800000}, {"ev": "NOI", "sym": "ZZ", "t": 1704205800789}]),
        json.dumps([{"ev": "status", "message": "authenticated"}, {"Status": "connected"},
                    {"note": "link STATUS fine"}, {"note": "plain"}, 42]),
        "[]",
        "{broken",
        '\n\t[{"ev": "T", "sym": "CD", "t": 1704205800000}]\n',
    ]
    rows = {(r["frame_id"], r["position"]): r for r in Fd.normalize_feed(_frames(spark, payloads)).collect()}
    bar = rows[(0, 0)]
    assert (bar.kind, bar.event_type, bar.symbol, bar.price, bar.trade_count, bar.accumulated_volume) == \
        ("bar", "aggregate", "AB", 1.5, 3.5, None)
    assert bar.timestamp == dt.datetime(2024, 1, 2, 14, 30)
    short = rows[(1, 0)]
    assert (short.kind, short.symbol, short.close, short.trade_count, short.price) == ("short_bar", None, 2.0, 7.0, None)
    trade = rows[(2, 0)]
    assert (trade.kind, trade.symbol, trade.size, trade.exchange, trade.conditions, trade.trade_id) == \
        ("trade", "AB", 100.0, 4, [12, 37], "123456")
    quote = rows[(3, 0)]
    assert (quote.kind, quote.bid_price, quote.ask_size, quote.bid_exchange) == ("quote", 9.4, 3.0, 11)
    luld, noi = rows[(4, 0)], rows[(4, 1)]
    assert (luld.kind, luld.event_type, luld.symbol, luld.timestamp) == ("other", "LULD", "unknown",
                                                                        dt.datetime(2024, 1, 2, 14, 30))
    assert (noi.symbol, noi.timestamp) == ("ZZ", dt.datetime(2024, 1, 2, 14, 30, 0, 789000))
    # Status messages (typed, keyed or mentioned in any case) are dropped.
    assert (5, 0) not in rows and (5, 1) not in rows and (5, 2) not in rows
    plain, scalar = rows[(5, 3)], rows[(5, 4)]
    assert (plain.kind, plain.event_type, plain.symbol) == ("unknown", "unknown", None)
    assert plain.timestamp == T0 + dt.timedelta(milliseconds=500)
    assert (scalar.kind, json.loads(scalar.raw_data)) == ("unknown", 42)
    assert (rows[(8, 0)].kind, rows[(8, 0)].symbol) == ("trade", "CD")
    bad = {r["frame_id"]: r["reason"] for r in Fd.bad_frames(_frames(spark, payloads)).collect()}
    assert bad == {7: "invalid_json"}


# Made-up messages, each with whether it is a status message.
MIXED = [
    ('{"ev":"status","message":"connected"}', True),
    ('{"status":"ok"}', True),
    ('{"note":"New STATUS soon"}', True),
    ('{"ev":"NOI","note":"status"}', False),
    ('{"event_type":"A","symbol":"K","note":"status"}', False),
    ('{"ev":null,"sym":"K","s":1704205800000}', False),
    ('{"ev":"LULD","symbol":"K","t":1704205801000,"s":5}', False),
    ('{"note":"plain"}', False),
]


def test_status_messages_are_dropped_and_all_others_kept(spark):
    kept = Fd.drop_status_messages(_frames(spark, [m for m, _ in MIXED])).collect()
    assert {r["frame_id"]: json.loads(r["message"]) for r in kept} == {i: json.loads(m) for i, (m, is_status) in enumerate(MIXED) if not is_status}
    assert len(kept) == 5


def test_other_messages_keep_their_basic_facts(spark):
    found = Fd.normalize_other(_frames(spark, [m for m, _ in MIXED], step_ms=1000))
    rows = {r["frame_id"]: r for r in found.collect()}
    start = dt.datetime(2024, 1, 2, 14, 30)
    assert {i: (r["event_type"], r["symbol"], r["timestamp"]) for i, r in rows.items()} == {
        3: ("NOI", "unknown", None),
        5: (None, "K", start),
        6: ("LULD", "K", start + dt.timedelta(seconds=1)),
        7: ("unknown", None, start + dt.timedelta(seconds=7)),
    }
    assert all(json.loads(r["raw_data"]) == json.loads(MIXED[i][0]) for i, r in rows.items())

"""Plain-Python statements of the decoding, feed and throttle rules, applied
row by row.  Slow and obvious on purpose: the Spark jobs are compared with
them over whole tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
NUM_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$")
DEC_MAX = Decimal("999999999999.999999")
Q6 = Decimal("0.000001")
I64 = (-(2 ** 63), 2 ** 63 - 1)
I32 = (-(2 ** 31), 2 ** 31 - 1)


class Reject(Exception):
    pass


def _strict_pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def parse_json(text: str):
    def bad_constant(name):
        raise ValueError(name)
    return json.loads(text, parse_float=Decimal, parse_int=int, object_pairs_hook=_strict_pairs,
                      parse_constant=bad_constant)


def to_decimal(v) -> Decimal:
    if isinstance(v, bool):
        d = Decimal(1) if v else Decimal(0)
    elif isinstance(v, (int, Decimal)):
        d = Decimal(v)
    elif isinstance(v, str) and NUM_TEXT.match(v):
        d = Decimal(v.strip())
    else:
        return Decimal(0)
    try:
        d = d.quantize(Q6, rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return d if abs(d) <= DEC_MAX else Decimal(0)


def to_int(v, bounds) -> int:
    if v is None:
        return 0
    if isinstance(v, bool):
        n = int(v)
    elif isinstance(v, int):
        n = v
    elif isinstance(v, Decimal):
        n = int(v)  # truncates toward zero
    elif isinstance(v, str) and INT_TEXT.match(v):
        n = int(v.strip())
    else:
        return 0
    if not bounds[0] <= n <= bounds[1]:
        raise Reject("out_of_range")
    return n


def falsy(obj: dict, key: str) -> bool:
    if key not in obj:
        return True
    v = obj[key]
    return v is None or v is False or v == "" or (isinstance(v, (int, Decimal)) and not isinstance(v, bool) and v == 0)


def iso_time(v):
    if not isinstance(v, str):
        return None
    m = ISO.match(v)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                        int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def decode(value: bytes | None, received: dt.datetime, repair: bool = False):
    """(reason, row) for one record; row is the twelve decoded columns."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8", None
    try:
        obj = parse_json(text)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None

    def pick(long, short):
        if repair and obj.get(long) is None:
            return obj.get(short)
        return obj.get(long)

    ts = iso_time(obj.get("timestamp"))
    if ts is None and repair and isinstance(obj.get("timestamp"), int) and not isinstance(obj.get("timestamp"), bool):
        ts = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=obj["timestamp"])
    if ts is None:
        ts = received
    if not falsy(obj, "price"):
        price = to_decimal(obj["price"])
    elif not repair or not falsy(obj, "close_price"):
        price = to_decimal(obj.get("close_price"))
    else:
        price = to_decimal(obj.get("close"))
    vol = obj.get("volume") if ("volume" in obj or not repair) else obj.get("size")
    try:
        row = (ts, obj.get("symbol", "UNKNOWN") if not isinstance(obj.get("symbol"), (int, Decimal)) else str(obj["symbol"]),
               price, to_int(vol, I64),
               to_decimal(pick("open_price", "open")), to_decimal(pick("high_price", "high")),
               to_decimal(pick("low_price", "low")), to_decimal(pick("close_price", "close")),
               to_decimal(obj.get("vwap")), to_int(obj.get("accumulated_volume"), I64),
               to_int(obj.get("trade_count"), I32), obj.get("event_type", "aggregate"))
    except Reject:
        return "out_of_range", None
    return None, row


# -- feed -------------------------------------------------------------------

def frame_messages(payload: str):
    """Messages of one frame payload, or None for a bad frame."""
    try:
        v = json.loads(payload, object_pairs_hook=_strict_pairs, parse_constant=lambda n: (_ for _ in ()).throw(ValueError(n)))
    except ValueError:
        return None
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return [v]
    return None


def kind(msg) -> str | None:
    obj = msg if isinstance(msg, dict) else None
    if obj is not None and obj.get("event_type") == "A":
        return "bar"
    if obj is not None and "ev" in obj:
        ev = obj["ev"]
        return {"A": "short_bar", "T": "trade", "Q": "quote", "status": None}.get(ev, "other") \
            if isinstance(ev, str) else "other"
    text = json.dumps(msg, ensure_ascii=False)
    if (obj is not None and "status" in obj) or "status" in text.lower():
        return None
    return "unknown"


def throttle(rows, interval_us: int = 1_000_000):
    """rows: iterable of (key, t_us, frame_id, position); returns kept set."""
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    kept = set()
    for _, rs in by_key.items():
        last = None
        for key, t, fid, pos in sorted(rs, key=lambda r: (r[1], r[2], r[3])):
            if last is None or t - last >= interval_us:
                kept.add((fid, pos))
                last = t
    return kept

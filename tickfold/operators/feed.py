"""Market-data feed frames -> messages -> normalised tick messages -> topic records.

A frame is the JSON text received on the market-data connection, normally an
array of messages.  ``feed_messages`` parses each frame once into VARIANT and
explodes it; every normaliser below is a projection over those messages, and
``normalize_feed`` dispatches all kinds in one pass with one ``when`` chain,
so the whole path is JVM-side and streams as well as it batches.

Message kinds (first match wins):

* ``bar``       -- ``event_type`` is the string ``A`` (long field names).
* ``short_bar`` -- ``ev`` is ``A`` (one-letter keys ``s,o,h,l,c,v,n,vw``).
* ``trade``     -- ``ev`` is ``T``.
* ``quote``     -- ``ev`` is ``Q``.
* status        -- ``ev`` is ``status``, or no ``ev`` and a ``status`` key or
                   the word "status" in any case: dropped.
* ``other``     -- any other ``ev``.
* ``unknown``   -- everything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickfold.functions.json import epoch_millis, parse_json

KINDS = ["bar", "short_bar", "trade", "quote", "other", "unknown"]

WIDE_COLUMNS = [
    ("event_type", T.StringType()), ("symbol", T.StringType()), ("timestamp", T.TimestampType()),
    ("price", T.DoubleType()), ("open", T.DoubleType()), ("high", T.DoubleType()), ("low", T.DoubleType()),
    ("close", T.DoubleType()), ("volume", T.DoubleType()), ("vwap", T.DoubleType()),
    ("accumulated_volume", T.DoubleType()), ("trade_count", T.DoubleType()), ("size", T.DoubleType()),
    ("exchange", T.LongType()), ("conditions", T.ArrayType(T.IntegerType())), ("trade_id", T.StringType()),
    ("bid_price", T.DoubleType()), ("bid_size", T.DoubleType()), ("ask_price", T.DoubleType()),
    ("ask_size", T.DoubleType()), ("bid_exchange", T.LongType()), ("ask_exchange", T.LongType()),
    ("raw_data", T.StringType()),
]

# Keys each kind writes to the topic, in the order the producer wrote them.
ENCODED_KEYS = {
    "bar": ["event_type", "symbol", "timestamp", "price", "open", "high", "low", "close", "volume", "vwap",
            "accumulated_volume", "trade_count"],
    "short_bar": ["event_type", "symbol", "timestamp", "open", "high", "low", "close", "volume", "trade_count",
                  "vwap"],
    "trade": ["event_type", "symbol", "timestamp", "price", "size", "exchange", "conditions", "trade_id"],
    "quote": ["event_type", "symbol", "timestamp", "bid_price", "bid_size", "ask_price", "ask_size",
              "bid_exchange", "ask_exchange"],
    "other": ["event_type", "symbol", "timestamp", "raw_data"],
    "unknown": ["event_type", "raw_data", "timestamp"],
}

def _m() -> Column:
    return F.col("msg")


def _f(name: str) -> Column:
    return F.variant_get(_m(), f"$.{name}", "variant")


def _has(name: str) -> Column:
    return _f(name).isNotNull()


def _str(name: str) -> Column:
    return F.try_variant_get(_m(), f"$.{name}", "string")


def _dbl(name: str) -> Column:
    return F.try_variant_get(_m(), f"$.{name}", "double")


def _long(name: str) -> Column:
    return F.try_variant_get(_m(), f"$.{name}", "bigint")


def _millis(name: str) -> Column:
    return epoch_millis(_long(name))


def _sym_or_symbol(default: Column) -> Column:
    return F.when(_has("sym"), _str("sym")).when(_has("symbol"), _str("symbol")).otherwise(default)


def _first_char(text: Column) -> Column:
    """First character after leading white space (spaces, tabs, newlines)."""
    return F.regexp_extract(text, r"^\s*(\S)", 1)


def feed_messages(frames: DataFrame) -> DataFrame:
    """One row per message with its frame, arrival time, 0-based position, its
    JSON text ``message`` and the parsed ``msg`` (VARIANT).

    An array frame gives one message per element (of any JSON type), an
    object frame one message at position 0; empty arrays give nothing, and
    frames that are not JSON or are a bare scalar give nothing (see
    ``bad_frames``).
    """
    v = parse_json(F.col("payload"))
    parsed = frames.select("frame_id", "connection_id", "received_at", v.alias("_v"),
                           _first_char(F.col("payload")).alias("_first"))
    items = (F.when(F.col("_first") == "[", F.try_variant_get(F.col("_v"), "$", "array<variant>"))
             .when(F.col("_first") == "{", F.array(F.col("_v"))))
    exploded = parsed.select("frame_id", "connection_id", "received_at",
                             F.posexplode(items).alias("position", "msg"))
    return exploded.select("frame_id", "connection_id", "received_at",
                           F.col("position").cast("int").alias("position"),
                           F.to_json(F.col("msg")).alias("message"), "msg")


def message_count(frames: DataFrame) -> Column:
    """Number of messages in each frame's payload (0 for an empty array, a
    bare scalar or invalid JSON), without exploding the frame."""
    v = parse_json(F.col("payload"))
    first = _first_char(F.col("payload"))
    return (F.when(v.isNull(), F.lit(0))
            .when(first == "[", F.size(F.try_variant_get(v, "$", "array<variant>")))
            .when(first == "{", F.lit(1))
            .otherwise(F.lit(0))).cast("bigint")


def read_feed_messages(frames: DataFrame) -> DataFrame:
    """Feed messages without the parsed column."""
    return feed_messages(frames).drop("msg")


def bad_frames(frames: DataFrame) -> DataFrame:
    """Frames that are not valid JSON or are a bare scalar, to report them."""
    v = parse_json(F.col("payload"))
    first = _first_char(F.col("payload"))
    return frames.where(v.isNull() | ~first.isin("[", "{")).select(
        "frame_id", "connection_id", "received_at", "payload",
        F.when(v.isNull(), "invalid_json").otherwise("not_array_or_object").alias("reason"))


def _is_object() -> Column:
    # ``message`` is re-serialised JSON, so an object always starts with "{".
    return F.col("message").startswith("{")


def _kind() -> Column:
    is_bar = _is_object() & (_str("event_type") == "A")
    ev = _str("ev")
    status = (F.col("message").startswith("{") & _has("status")) | F.lower(F.col("message")).contains("status")
    return (F.when(is_bar, "bar")
            .when(_has("ev") & (ev == "A"), "short_bar")
            .when(_has("ev") & (ev == "T"), "trade")
            .when(_has("ev") & (ev == "Q"), "quote")
            .when(_has("ev") & (ev == "status"), F.lit(None))
            .when(_has("ev"), "other")
            .when(status, F.lit(None))
            .otherwise("unknown"))


def _wide_values(kind: str) -> dict[str, Column]:
    """Column values of one kind; missing columns are NULL."""
    received = F.col("received_at")
    if kind == "bar":
        return {"event_type": F.lit("aggregate"), "symbol": _str("symbol"), "timestamp": _millis("start_timestamp"),
                "price": _dbl("close"), "open": _dbl("open"), "high": _dbl("high"), "low": _dbl("low"),
                "close": _dbl("close"), "volume": _dbl("volume"), "vwap": _dbl("vwap"),
                "accumulated_volume": _dbl("accumulated_volume"), "trade_count": _dbl("average_size")}
    if kind == "short_bar":
        return {"event_type": F.lit("aggregate"), "symbol": _sym_or_symbol(F.lit(None)), "timestamp": _millis("s"),
                "open": _dbl("o"), "high": _dbl("h"), "low": _dbl("l"), "close": _dbl("c"), "volume": _dbl("v"),
                "trade_count": _dbl("n"), "vwap": _dbl("vw")}
    if kind == "trade":
        return {"event_type": F.lit("trade"), "symbol": _sym_or_symbol(F.lit(None)), "timestamp": _millis("t"),
                "price": _dbl("p"), "size": _dbl("s"), "exchange": _long("x"),
                "conditions": F.try_variant_get(_m(), "$.c", "array<int>"), "trade_id": _str("i")}
    if kind == "quote":
        return {"event_type": F.lit("quote"), "symbol": _sym_or_symbol(F.lit(None)), "timestamp": _millis("t"),
                "bid_price": _dbl("bp"), "bid_size": _dbl("bs"), "ask_price": _dbl("ap"), "ask_size": _dbl("as"),
                "bid_exchange": _long("bx"), "ask_exchange": _long("ax")}
    if kind == "other":
        return {"event_type": _str("ev"), "symbol": _sym_or_symbol(F.lit("unknown")),
                "timestamp": F.when(_has("t"), _millis("t")).otherwise(_millis("s")),
                "raw_data": F.col("message")}
    if kind == "unknown":
        return {"event_type": F.lit("unknown"), "symbol": F.lit(None), "timestamp": received,
                "raw_data": F.col("message")}
    raise ValueError(kind)


def normalize_messages(messages: DataFrame, kinds: list[str] | None = None, keep_status: bool = False) -> DataFrame:
    """Normalise feed messages (from ``feed_messages``) into the wide schema
    with a ``kind`` column; status messages are dropped (or kept with a NULL
    ``kind`` and NULL values when ``keep_status``).  ``kinds`` keeps only
    those kinds.  One projection, one pass."""
    kinds = kinds or KINDS
    per_kind = {k: _wide_values(k) for k in kinds}
    typed = messages.select("frame_id", "position", "received_at", "message", _kind().alias("kind"), "msg")
    wanted = F.col("kind").isin(kinds)
    typed = typed.where(wanted | F.col("kind").isNull() if keep_status else wanted)
    cols = []
    for name, dtype in WIDE_COLUMNS:
        expr = None
        for k in kinds:
            if name in per_kind[k]:
                val = per_kind[k][name].cast(dtype)
                expr = F.when(F.col("kind") == k, val) if expr is None else expr.when(F.col("kind") == k, val)
        cols.append((expr if expr is not None else F.lit(None)).cast(dtype).alias(name))
    return typed.select("frame_id", "position", "received_at", "kind", *cols)


def normalize_feed(frames: DataFrame) -> DataFrame:
    """Every non-status message of the frames in the wide schema."""
    return normalize_messages(feed_messages(frames))


def _kind_view(frames: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    return normalize_messages(feed_messages(frames), [kind]).select(
        "frame_id", "position", "received_at", *columns)


def normalize_bars(frames: DataFrame) -> DataFrame:
    """Long-name bars (event type A); price is the close."""
    return _kind_view(frames, "bar", ["event_type", "symbol", "timestamp", "price", "open", "high", "low", "close",
                                      "volume", "vwap", "accumulated_volume", "trade_count"])


def normalize_short_bars(frames: DataFrame) -> DataFrame:
    """Short-key bars (ev A) with long field names; no price column."""
    return _kind_view(frames, "short_bar", ["event_type", "symbol", "timestamp", "open", "high", "low", "close",
                                            "volume", "trade_count", "vwap"])


def normalize_trades(frames: DataFrame) -> DataFrame:
    """Trades (ev T)."""
    return _kind_view(frames, "trade", ["event_type", "symbol", "timestamp", "price", "size", "exchange",
                                        "conditions", "trade_id"])


def normalize_quotes(frames: DataFrame) -> DataFrame:
    """Quotes (ev Q)."""
    return _kind_view(frames, "quote", ["event_type", "symbol", "timestamp", "bid_price", "bid_size", "ask_price",
                                        "ask_size", "bid_exchange", "ask_exchange"])


def normalize_other(frames: DataFrame) -> DataFrame:
    """Other ``ev`` types and untyped messages: basic facts and raw text."""
    return (normalize_messages(feed_messages(frames), ["other", "unknown"])
            .select("frame_id", "position", "received_at", "event_type", "symbol", "timestamp", "raw_data"))


def drop_status(messages: DataFrame) -> DataFrame:
    """Feed messages (from ``feed_messages``) without status messages."""
    return messages.where(_kind().isNotNull())


def drop_status_messages(frames: DataFrame) -> DataFrame:
    return drop_status(feed_messages(frames)).select("frame_id", "position", "received_at", "message")


def throttle_key(normalized: DataFrame) -> Column:
    """The per-symbol throttle key: the symbol; 'unknown' for untyped messages."""
    return F.when(F.col("kind") == "unknown", F.lit("unknown")).otherwise(F.col("symbol"))


def _iso_utc(ts: Column) -> Column:
    """ISO-8601 text without zone; fraction only when it is not zero."""
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
                    .otherwise(F.lit("")))


def encode_messages(normalized: DataFrame) -> DataFrame:
    """Topic records of normalised messages: key = throttle key (UTF-8), value =
    JSON object of that kind's keys, nulls written as null.  A bar's time is
    ISO text, every other time epoch milliseconds."""
    opts = {"ignoreNullFields": "false"}
    value = None
    for kind, keys in ENCODED_KEYS.items():
        fields = []
        for k in keys:
            c = F.col(k)
            if k == "timestamp":
                c = _iso_utc(c) if kind == "bar" else F.unix_millis(c)
            fields.append(c.alias(k))
        js = F.to_json(F.struct(*fields), opts)
        cond = F.col("kind") == kind
        value = F.when(cond, js) if value is None else value.when(cond, js)
    return normalized.select("frame_id", "position", F.encode(throttle_key(normalized), "UTF-8").alias("key"),
                             F.encode(value, "UTF-8").alias("value"), *[c for c in normalized.columns
                                                                         if c not in ("frame_id", "position")])


def encode_ticks(frames: DataFrame) -> DataFrame:
    return encode_messages(normalize_feed(frames)).select("frame_id", "position", "key", "value")

"""Declared schemas of the tables and streams the library reads and writes.

Sources are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 6)

# The stored tick table: one row per decoded topic message.  ``seq`` is the
# topic offset of the message and breaks timestamp ties; ``ingested_at`` is
# when the row was stored.
TICK_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("open_price", PRICE),
    T.StructField("high_price", PRICE),
    T.StructField("low_price", PRICE),
    T.StructField("close_price", PRICE),
    T.StructField("vwap", PRICE),
    T.StructField("accumulated_volume", T.LongType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TICK_COLUMNS = [f.name for f in TICK_SCHEMA.fields]

# The twelve columns the decoder produces from one topic message, in order.
DECODED_COLUMNS = [
    "timestamp", "symbol", "price", "volume", "open_price", "high_price",
    "low_price", "close_price", "vwap", "accumulated_volume", "trade_count",
    "event_type",
]

# Records of the tick topic, in the shape of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Captured market-data frames: one row per frame received on a connection.
FRAME_SCHEMA = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("connection_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

WATCHLIST_SCHEMA = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

"""Captured market-data frames as feed messages, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickfold.operators.feed import feed_messages
from tickfold.sources.tables import read_frames
from tickfold.streaming.sources import frame_file_stream


def read_feed(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Feed messages of the frames stored at ``path``: one row per message
    with its frame, arrival time, position, JSON text and parsed value.
    With ``streaming`` the frames are read as a file stream of the same
    declared schema, so the result feeds the streaming jobs."""
    frames = frame_file_stream(spark, path) if streaming else read_frames(spark, path)
    return feed_messages(frames)

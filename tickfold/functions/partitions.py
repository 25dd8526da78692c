"""Partition sizing for CPU-heavy projections."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over every core when it has fewer input partitions than
    cores.

    JSON parsing is CPU-bound, and a small capture in one Parquet row group
    would otherwise be parsed by a single task.  Large inputs already have at
    least one split per core and are returned untouched, so the extra
    round-robin shuffle happens only when the data is small.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

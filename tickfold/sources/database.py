"""Append decoded ticks to a table in a SQL database over JDBC.

Reruns must not write a record twice, and plain JDBC appends are not
idempotent, so the writer first reads back only the key columns (partition,
seq) of rows already stored and appends the anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

KEYS = ["partition", "seq"]


def append_ticks_jdbc(ticks: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                      batch_size: int = 10_000, create: bool = False) -> None:
    """Append ``ticks`` (decoded rows with ``partition`` and ``seq``) to
    ``table`` at ``url``, skipping keys the table already holds.

    ``create`` says that the table doesn't exist yet.  Otherwise a failed read
    fails the job, so that an outage never leads to duplicates."""
    spark = ticks.sparkSession
    props = dict(properties or {})
    fresh = ticks
    if not create:
        stored = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
                  .options(**props).load().select(*KEYS))
        fresh = ticks.join(stored, KEYS, "left_anti")
    (fresh.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**props).save())

"""tickfold: market-tick analytics on Apache Spark.

The library turns raw market-data feed frames and tick-topic records into a
date-partitioned tick table, keeps time-bucketed rollups (OHLC, VWAP,
volatility, trade activity, momentum) current in batch and in Structured
Streaming, and derives dashboard views, alerts and feed-health reports from
them.  Every transform is a ``DataFrame -> DataFrame`` function built from
Spark's own operators, so Catalyst plans and distributes the work.

Packages:

* ``tickfold.sources``    -- readers and writers: tick table, topic, feed frames, JDBC.
* ``tickfold.functions``  -- column expressions shared by the operators.
* ``tickfold.operators``  -- decoding, feed normalisation, rollups, analytics, dashboards.
* ``tickfold.plans``      -- whole jobs: view registration, backfill, refresh.
* ``tickfold.streaming``  -- the continuous versions of ingest, publish and rollups.
"""

__version__ = "0.1.0"

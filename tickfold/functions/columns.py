"""Reusable column expressions: bucketing, tick order, exact ratios, rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prices and ratios are computed in decimal and only turned into doubles,
# rounded to six places, when a result leaves the library.
SCALE = 6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the tumbling bucket of ``seconds`` holding ``ts``.

    Buckets are half-open and aligned to 1970-01-01 00:00 UTC.  Built on
    ``window()`` so a streaming plan keeps the event-time watermark on the
    grouping key and can evict finished buckets from state.
    """
    return F.window(_col(ts), f"{int(seconds)} seconds").start


def utc_day(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in the session zone (the jobs run in UTC)."""
    return F.to_date(_col(ts))


def tick_order(*extra: str) -> Column:
    """The total order of ticks: (timestamp, seq, ingested_at, price, ...).

    ``seq`` (the topic offset) breaks timestamp ties; ``ingested_at`` and
    ``price`` settle the remaining ties between replayed copies.  Used as the
    ordering of ``max_by``/``min_by`` so first and last prices never depend on
    the physical row order.
    """
    return F.struct(*[F.col(c) for c in ("timestamp", "seq", "ingested_at", "price", *extra)])


def round6(x: Column | str) -> Column:
    """Round a decimal (half away from zero) to six places."""
    return F.round(_col(x), SCALE)


def exact_ratio(num: Column, den: Column) -> Column:
    """``num / den`` in decimal arithmetic, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num / den)


def ratio6(num: Column, den: Column) -> Column:
    """``num / den`` rounded to six places; NULL when ``den`` is 0 or NULL."""
    return round6(exact_ratio(num, den))


def pct(a: Column, b: Column) -> Column:
    """Percentage change from ``b`` to ``a``: ``(a - b) / b * 100`` when
    ``b > 0``, else 0 (also when ``b`` is NULL).  Exact, rounded to 6 places."""
    return F.when(b > 0, round6((a - b) * F.lit(100) / b)).otherwise(F.lit(0))


def to_double(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast decimal columns (all of them, or ``columns``) to DOUBLE in place."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.DecimalType)}
    return df.select([
        F.col(f.name).cast("double").alias(f.name) if f.name in targets else F.col(f.name)
        for f in df.schema.fields
    ])

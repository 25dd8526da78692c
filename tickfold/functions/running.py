"""Running totals over a global order without a single-partition window.

A window with no ``partitionBy`` moves every row into one task.  Instead the
ordered rows are cut into blocks: each block's totals form a small table
whose prefix sums give each block an offset, and the rows' running totals
are computed within their block and shifted by that offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cumulative_sums(df: DataFrame, order_col: str, columns: list[str], block: int = 4096,
                    suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>``: the running sum of each of ``columns`` over rows
    ordered by the integer ``order_col`` (unique per row), including the row.

    Rows are grouped into blocks of ``block`` consecutive ``order_col``
    values; only the per-block totals are ordered globally, and there are
    ``1/block`` as many of them as rows.
    """
    blk = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    staged = df.withColumn("_blk", blk)
    totals = staged.groupBy("_blk").agg(*[F.sum(c).alias(f"_bt_{c}") for c in columns])
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", *[F.coalesce(F.sum(f"_bt_{c}").over(before), F.lit(0)).alias(f"_off_{c}")
                                      for c in columns])
    within = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    withrun = staged.select("*", *[F.sum(c).over(within).alias(f"_in_{c}") for c in columns])
    joined = withrun.join(offsets, "_blk", "left")
    new = {f"{c}{suffix}": (F.col(f"_off_{c}") + F.col(f"_in_{c}")) for c in columns}
    return joined.select(*[c for c in df.columns if c not in new],
                         *[expr.alias(name) for name, expr in new.items()])

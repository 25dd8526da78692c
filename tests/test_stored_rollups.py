"""Rollups built from mergeable parts, kept in tables, refreshed and served."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickfold.operators import rollups as R
from tickfold.operators.parts import rollups_of_parts, tick_parts
from tickfold.plans import stored
from tickfold.plans.catalog import Catalog


@pytest.mark.parametrize("kind", sorted(R.ROLLUPS))
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_rollups_of_parts_equal_rollups_of_ticks(spark, data_root, kind, table):
    """The parts come from three batches that share buckets."""
    ticks = Catalog(spark, f"{data_root}/{table}").ticks()
    batch = F.pmod(F.xxhash64("seq", "ingested_at"), F.lit(3))
    parts = tick_parts(ticks.where(batch == 0)).unionAll(tick_parts(ticks.where(batch == 1))).unionAll(tick_parts(ticks.where(batch == 2)))
    found, wanted = rollups_of_parts(parts)[kind], R.ROLLUPS[kind][0](ticks, exact=True)
    assert found.schema.names == wanted.schema.names
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in wanted.collect()], wanted.columns)


def test_refresh_replaces_the_range_in_all_rollups_and_nothing_else(spark, sf001):
    ticks = Catalog(spark, sf001).ticks()
    found = stored.refresh_all_rollups(spark, sf001)
    inside = F.col("timestamp").between("2031-03-12 16:00:00", "2031-03-12 18:59:59")
    for kind, (rollup, _, _) in R.ROLLUPS.items():
        old, new = rollup(ticks.where("ingested_at < '2031-03-12 17:00:00'")), rollup(ticks)
        wanted = old.where(~inside).unionAll(new.where(inside))
        got = found.where(F.col("view_name") == f"base_{kind}_metrics").select(*wanted.columns)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in wanted.collect()], wanted.columns)


def test_a_second_refresh_changes_nothing_and_empty_buckets_go(spark, sf001):
    ticks, folder = Catalog(spark, sf001).ticks(), f"{spark.conf.get('spark.checkpoint.dir')}/refreshed"
    stored.store_rollups(ticks, folder)
    fewer = ticks.where("symbol <> 'KVX'")
    rows = []
    for _ in range(2):
        stored.refresh_stored_rollups(spark, folder, fewer, "2031-03-12 15:00:00", "2031-03-12 16:00:00")
        rows.append(sorted(map(tuple, stored.stored_rollups(spark, folder)["trade"].where("timestamp >= '2031-03-12 15:00:00' and timestamp < '2031-03-12 16:00:00'").collect()), key=str))
    assert rows[0] == rows[1] and rows[0] and all(r[1] != "KVX" for r in rows[0])

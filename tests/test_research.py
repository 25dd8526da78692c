"""Research jobs against DuckDB statements and a plain list of buckets."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tickfold.operators import rollups as R
from tickfold.operators.duckdb_sql import statement
from tickfold.operators.research import judged_ticks, market_alpha
from tickfold.plans import research
from tickfold.plans.catalog import Catalog
from tickfold.schemas import TICK_SCHEMA

JOBS = {"clean_tick_table": research.clean_tick_table, "signal_backtest": research.signal_backtest, "market_alpha": research.market_alpha}


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, data_root, name, table):
    folder = f"{data_root}/{table}"
    assert_matches_sql(JOBS[name](spark, folder), folder, statement(name))


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_every_tick_is_judged_once_and_clean_ones_stay_clean(spark, data_root, table):
    ticks = Catalog(spark, f"{data_root}/{table}").ticks()
    judged = judged_ticks(ticks)
    assert judged.drop("reason").exceptAll(ticks).count() == 0 and judged.count() == ticks.count()
    clean = judged.where("reason is null").drop("reason")
    assert judged_ticks(clean).where("reason is not null").count() == 0


def test_a_price_that_never_changes_has_no_correlation(spark):
    # Made-up hourly prices: one symbol stands still, the other doesn't.
    blank = dict.fromkeys(TICK_SCHEMA.fieldNames())
    ticks = [blank | {"symbol": s, "seq": h, "timestamp": datetime(2024, 1, 2, h), "ingested_at": datetime(2024, 1, 2, h), "price": Decimal(p)}
             for s, prices in (("AAA", (5, 5, 5, 5, 5)), ("BBB", (5, 6, 5, 8, 7))) for h, p in enumerate(prices)]
    found = {r["symbol"]: r for r in market_alpha(spark.createDataFrame(ticks, TICK_SCHEMA)).collect()}
    assert (found["AAA"]["hours"], found["AAA"]["beta"], found["AAA"]["correlation"]) == (4, 0, None)
    assert found["BBB"]["correlation"] == 1


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_gaps_match_a_list_of_all_buckets(spark, data_root, table):
    folder = f"{data_root}/{table}"
    # A few symbols keep the plain list short; silence depends on all.
    found = defaultdict(list)
    for r in research.rollup_gap_fill(spark, folder).withColumns({c: F.unix_seconds(c) for c in ("gap_start", "gap_end")}).collect():
        found[r["view_name"], r["symbol"]].append((r["gap_start"], r["gap_end"], r["missing_buckets"], r["silent_buckets"]))
    for kind, (rollup, width, _) in R.ROLLUPS.items():
        own = defaultdict(set)
        for symbol, at in rollup(Catalog(spark, folder).ticks()).select("symbol", F.unix_seconds("timestamp")).collect():
            own[symbol].add(at)
        used = set().union(*own.values())
        for symbol in [None, "KVX", *sorted(s for s in own if s)[:3]]:
            runs: list[list[int]] = []
            for at in range(min(own[symbol], default=0), max(own[symbol], default=0), width):
                if at not in own[symbol]:
                    if not runs or runs[-1][1] != at - width:
                        runs.append([at, at, 0, 0])
                    runs[-1][1:] = [at, runs[-1][2] + 1, runs[-1][3] + (at not in used)]
            assert sorted(found[f"base_{kind}_metrics", symbol]) == [tuple(r) for r in runs]

"""Each tick-table job equals the DuckDB statement that defines it."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tickfold.operators.duckdb_sql import statement
from tickfold.plans import dashboard, ticks


def test_price_history_is_newest_first(spark, sf001):
    assert_matches_sql(dashboard.price_history(spark, sf001), sf001, statement("price_history"), ordered=True)

"""Staged series against their equivalent SQL, on the small and the odd tables."""

import pytest

from helpers import assert_same_rows, duckdb_frame, spark_frame
from wattgrid.plans import market, supply
from wattgrid.sources.tables import MarketReports


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_supply_curve_matches_equivalent_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = spark_frame(supply.supply_curve(MarketReports.from_dir(spark, data_dir)))
    assert_same_rows(got, duckdb_frame(supply.SUPPLY_CURVE_SQL, data_dir), keys=["timestamp", "price"])

"""Exploration queries against equivalent SQL over the same raw tables."""

import pytest

from helpers import assert_same_rows, duckdb_frame, spark_frame
from wattgrid.plans import explore, market, modeling
from wattgrid.sources.tables import MarketReports

CASES = [
    ("market_profile", explore.market_profile, explore.MARKET_PROFILE_SQL),
    ("wind_price_duration_curve", explore.wind_price_duration_curve,
     explore.WIND_PRICE_DURATION_CURVE_SQL),
    ("pairwise_fits", explore.pairwise_fits, explore.PAIRWISE_FITS_SQL),
    ("offer_price_series", explore.offer_price_series, explore.OFFER_PRICE_SERIES_SQL),
    ("peak_offpeak_summary", explore.peak_offpeak_summary, explore.PEAK_OFFPEAK_SUMMARY_SQL),
    ("hourly_profile", explore.hourly_profile, explore.HOURLY_PROFILE_SQL),
    ("monthly_summary", explore.monthly_summary, explore.MONTHLY_SUMMARY_SQL),
    ("wind_share_stats", explore.wind_share_stats, explore.WIND_SHARE_STATS_SQL),
]


@pytest.fixture(scope="module")
def markets(spark, sf_small, odd_dir):
    return {d: market.market_hourly(MarketReports.from_dir(spark, d)).cache()
            for d in (sf_small, odd_dir)}


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_equivalent_sql(request, markets, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    got = spark_frame(build(markets[data_dir]))
    want = duckdb_frame(explore.over_market(sql, market.MARKET_HOURLY_SQL), data_dir)
    assert_same_rows(got, want, rtol=1e-7, atol=1e-7)


def test_market_table_matches_sql_columns(spark, sf_small, markets):
    got = spark_frame(markets[sf_small])
    want = duckdb_frame(market.MARKET_HOURLY_SQL, sf_small)
    assert sorted(got.columns) == sorted(want.columns)
    assert_same_rows(got, want[list(got.columns)], rtol=1e-9, atol=1e-9)


def test_profile_approx_within_rank_tolerance(spark, sf_small, markets):
    mh = markets[sf_small]
    exact = {r["column_name"]: r for r in explore.market_profile(mh).collect()}
    approx = {r["column_name"]: r for r in explore.market_profile(mh, exact=False).collect()}
    assert exact.keys() == approx.keys()
    pdf = spark_frame(mh)
    for name, row in approx.items():
        assert row["count"] == exact[name]["count"]
        values = sorted(pdf[name].dropna().astype(float))
        n = len(values)
        for q, label in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            if n == 0:
                assert row[label] is None
                continue
            ranks = [i for i, v in enumerate(values) if v == row[label]]
            assert ranks and min(abs(r - q * (n - 1)) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("name,build,sql", [
    ("centered_trend", modeling.wind_price_trend, modeling.CENTERED_TREND_SQL),
    ("seasonal_decompose", modeling.wind_price_decomposition, modeling.SEASONAL_DECOMPOSE_SQL),
])
def test_series_models_match_equivalent_sql(sf_small, markets, name, build, sql):
    got = spark_frame(build(markets[sf_small]))
    want = duckdb_frame(explore.over_market(sql, market.MARKET_HOURLY_SQL), sf_small)
    assert_same_rows(got, want, rtol=1e-7, atol=1e-7)

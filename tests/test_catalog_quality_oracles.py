"""Catalogue, quality and single-series statistics against equivalent SQL."""

import pytest

from helpers import assert_same_rows, duckdb_frame, spark_frame
from wattgrid.plans import catalog, quality, series_stats, staging
from wattgrid.sources.tables import MarketReports

CASES = [
    ("date_spine", catalog.date_spine, catalog.DATE_SPINE_SQL),
    ("distinct_years", catalog.distinct_years, catalog.DISTINCT_YEARS_SQL),
    ("report_manifest", catalog.report_manifest, catalog.REPORT_MANIFEST_SQL),
    ("report_status", catalog.report_status, catalog.REPORT_STATUS_SQL),
    ("late_landings", catalog.late_landings, catalog.LATE_LANDINGS_SQL),
    ("time_bounds", quality.time_bounds, quality.TIME_BOUNDS_SQL),
    ("mix_source_overlap", quality.mix_source_overlap, quality.MIX_SOURCE_OVERLAP_SQL),
    ("forecast_error_stats", series_stats.forecast_error_stats, series_stats.FORECAST_ERROR_STATS_SQL),
    ("hub_spread", series_stats.hub_spread, series_stats.HUB_SPREAD_SQL),
    ("price_spike_hours", series_stats.price_spike_hours, series_stats.PRICE_SPIKE_HOURS_SQL),
    ("node_prices", series_stats.node_prices, series_stats.NODE_PRICES_SQL),
    ("node_price_stats", lambda r: series_stats.node_price_stats(series_stats.node_prices(r)),
     series_stats.NODE_PRICE_STATS_SQL),
    ("negative_offer_share", series_stats.negative_offer_share, series_stats.NEGATIVE_OFFER_SHARE_SQL),
    ("capacity_by_type_daily", series_stats.capacity_by_type_daily,
     series_stats.CAPACITY_BY_TYPE_DAILY_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_matches_equivalent_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    got = spark_frame(build(MarketReports.from_dir(spark, data_dir)))
    want = duckdb_frame(sql, data_dir)
    assert_same_rows(got, want, rtol=1e-9, atol=1e-9)


MORE = [
    ("missing_hours", quality.missing_hours, quality.MISSING_HOURS_SQL),
    ("clip_to_common_range", quality.clip_to_common_range, quality.CLIP_TO_COMMON_RANGE_SQL),
    ("duplicate_hours", quality.duplicate_hours, quality.DUPLICATE_HOURS_SQL),
]


@pytest.mark.parametrize("name,build,sql", MORE, ids=[c[0] for c in MORE])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quality_views_match_equivalent_sql(spark, request, which, name, build, sql):
    data_dir = request.getfixturevalue(which)
    got = spark_frame(build(MarketReports.from_dir(spark, data_dir)))
    want = duckdb_frame(sql, data_dir)
    assert_same_rows(got, want)


def test_hub_quantiles_within_rank_tolerance(spark, sf_small):
    reports = MarketReports.from_dir(spark, sf_small)
    prices = spark_frame(staging.hub_prices(reports))
    prices = prices.dropna(subset=["lmp"])
    prices["month"] = prices.timestamp.dt.to_period("M").dt.start_time.dt.date
    groups = {k: sorted(g.lmp) for k, g in prices.groupby(["node", "month"])}
    got = spark_frame(series_stats.lmp_quantiles_approx(reports))
    assert len(got) == len(groups)
    for r in got.itertuples():
        values = groups[(r.node, r.month)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - q * (n - 1)) for i in ranks) <= max(1, 0.01 * n)

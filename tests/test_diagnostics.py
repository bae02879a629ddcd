"""Bands around fitted lines, normality tests and singular values against NumPy versions."""

import math

import numpy as np
import pytest

from wattgrid.operators import linalg
from wattgrid.operators.bootstrap import line_bands
from wattgrid.operators.stats import pairwise_fit
from wattgrid.plans import modeling


def test_bands_agree_with_resampled_rows(spark):
    random = np.random.default_rng(5)
    n = 400
    x, z = random.normal(50, 10, n), random.exponential(3, n)
    y = 2 * x + random.standard_t(4, n) * (1 + z)
    rows = [(float(a), None if k % 7 == 0 else float(b), float(c), 1.0) for k, (a, b, c) in enumerate(zip(x, z, y))]
    table = spark.createDataFrame([*rows, (5000.0, 1e6, None, 1.0)], "x double, z double, y double, flat double").repartition(3)
    fits = pairwise_fit(table, ["x", "z", "y", "flat"], "y")
    found = line_bands(table, fits, "y", points=5).collect()
    assert {(r.feature, r.point) for r in found} == {(f, p) for f in ("x", "z", "y") for p in range(1, 6)}
    for name, k in (("x", 0), ("z", 1), ("y", 2)):
        own = np.array([(r[k], r[2]) for r in rows if r[k] is not None])
        places = np.linspace(own[:, 0].min(), own[:, 0].max(), 5)
        lines = [np.polyfit(*own[random.integers(0, len(own), len(own))].T, 1) for _ in range(3000)]
        low, high = np.percentile([np.polyval(line, places) for line in lines], [2.5, 97.5], axis=0)
        got = sorted((r for r in found if r.feature == name), key=lambda r: r.point)
        assert np.allclose([r.x for r in got], places) and {r.n for r in got} == {len(own)}
        assert np.allclose([r.fitted for r in got], np.polyval(np.polyfit(*own.T, 1), places))
        allowed = np.maximum(0.15 * (high - low), 1e-6)
        assert (abs(np.array([r.low for r in got]) - low) < allowed).all() and (abs(np.array([r.high for r in got]) - high) < allowed).all()


def test_normality_scores():
    # published values for the numbers 1 to 8 and 0 to 19
    assert linalg.skewness_z(0.0, 8) == 0.0
    flat = np.arange(20) - 9.5
    assert linalg.kurtosis_z((flat ** 4).mean() / (flat ** 2).mean() ** 2, 20) == pytest.approx(-1.7058104152122062)
    lopsided = np.array([2, 8, 0, 4, 1, 9, 9, 0.0])
    lopsided -= lopsided.mean()
    assert linalg.skewness_z((lopsided ** 3).mean() / (lopsided ** 2).mean() ** 1.5, 8) == pytest.approx(0.44626385374196975)


def test_diagnostics_of_a_fit(spark):
    random = np.random.default_rng(8)
    x = random.normal(0, 1, (300, 3)) * [1, 1e5, 1e-3] + [0, 3e5, 0]
    x = np.column_stack([x, x[:, 0] + 2 * x[:, 2]])  # the last feature depends on others
    y = x[:, 0] + random.exponential(1, 300)
    frame = spark.createDataFrame([(k, float(b), [float(v) for v in a]) for k, (a, b) in enumerate(zip(x, y))],
                                  "timestamp long, label double, x array<double>").repartition(5)
    found = modeling.ols_diagnostics(modeling.ModelRows(frame, ["a", "b", "c", "d"])).first()
    e = y - x[:, :3] @ np.linalg.lstsq(x[:, :3], y)[0]
    e -= e.mean()
    skew, kurtosis = (e ** 3).mean() / (e ** 2).mean() ** 1.5, (e ** 4).mean() / (e ** 2).mean() ** 2
    bera = 300 / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4)
    omnibus = linalg.skewness_z(skew, 300) ** 2 + linalg.kurtosis_z(kurtosis, 300) ** 2
    values = np.linalg.svd(x[:, :3], compute_uv=False)
    assert tuple(found) == pytest.approx((300, omnibus, math.exp(-omnibus / 2), bera, math.exp(-bera / 2), values[0] / values[-1]), rel=1e-6)
    few = modeling.ols_diagnostics(modeling.ModelRows(frame.where("timestamp < 6"), ["a", "b", "c", "d"])).first()
    assert few.n == 6 and few.omnibus is None and few.jarque_bera is not None

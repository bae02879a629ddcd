"""Model fits against brute-force NumPy versions on rows the tests build."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.operators import linalg
from wattgrid.operators.arma import fit_ma1_regression, ma1_errors
from wattgrid.operators.stats import pairwise_fit
from wattgrid.plans import modeling

START = dt.datetime(2015, 1, 1)


def _rows(spark, X, y, step_hours=1):
    data = [(START + dt.timedelta(hours=i * step_hours), float(y[i]), [float(v) for v in X[i]])
            for i in range(len(y))]
    frame = spark.createDataFrame(data, "timestamp timestamp_ntz, label double, x array<double>")
    return frame.repartition(5)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(3)
    n = 240
    X = rng.normal(size=(n, 4)) * [1.0, 50.0, 0.01, 3.0]
    X[::7, 0] = X[0, 0]  # repeated values
    X = np.column_stack([X, X[:, 0] - X[:, 1], np.ones(n)])  # dependent column, constant column
    y = 3.0 + 2.0 * X[:, 0] - 0.05 * X[:, 1] + 40 * X[:, 2] + rng.normal(scale=0.5, size=n)
    names = ["a", "b", "c", "d", "a_minus_b", "one"]
    return modeling.ModelRows(_rows(spark, X, y), names), X, y


def test_linear_fit_matches_numpy(planted):
    rows, X, y = planted
    got = {r["term"]: r for r in modeling.linear_fit(rows, rows.frame).collect()}
    keep = [0, 1, 2, 3]
    A = np.column_stack([np.ones(len(y)), X[:, keep]])
    coef = np.linalg.lstsq(A, y, rcond=None)[0]
    assert got["(intercept)"]["coefficient"] == pytest.approx(coef[0], rel=1e-8)
    for j, name in zip(keep, ["a", "b", "c", "d"]):
        assert got[name]["coefficient"] == pytest.approx(coef[1 + keep.index(j)], rel=1e-7, abs=1e-9)
        assert got[name]["dependent"] is False
    assert got["a_minus_b"]["dependent"] is True and got["a_minus_b"]["coefficient"] is None
    assert got["one"]["dependent"] is True


def test_ols_summary_and_fit_stats_match_numpy(planted):
    rows, X, y = planted
    keep = [0, 1, 2, 3, 5]  # no intercept: the constant column is kept, the difference is not
    A = X[:, keep]
    beta = np.linalg.lstsq(A, y, rcond=None)[0]
    e = y - A @ beta
    n, k = len(y), len(keep)
    sigma2 = e @ e / (n - k)
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(A.T @ A)))
    got = {r["feature"]: r for r in modeling.ols_summary(rows).collect()}
    for j, name in zip(keep, ["a", "b", "c", "d", "one"]):
        i = keep.index(j)
        assert got[name]["coefficient"] == pytest.approx(beta[i], rel=1e-7)
        assert got[name]["std_error"] == pytest.approx(se[i], rel=1e-6)
        assert got[name]["t_value"] == pytest.approx(beta[i] / se[i], rel=1e-6)
    assert got["a_minus_b"]["dependent"] is True
    stats = modeling.ols_fit_stats(rows).first()
    assert stats["n"] == n and stats["k"] == k
    assert stats["r2"] == pytest.approx(1 - e @ e / (y @ y), rel=1e-9)
    assert stats["durbin_watson"] == pytest.approx(np.sum(np.diff(e) ** 2) / (e @ e), rel=1e-7)
    c = e - e.mean()
    assert stats["skew"] == pytest.approx(np.mean(c ** 3) / np.mean(c ** 2) ** 1.5, rel=1e-6, abs=1e-9)
    assert stats["kurtosis"] == pytest.approx(np.mean(c ** 4) / np.mean(c ** 2) ** 2, rel=1e-6)
    ll = -n / 2 * (math.log(2 * math.pi * (e @ e) / n) + 1)
    assert stats["log_likelihood"] == pytest.approx(ll, rel=1e-9)


def test_distribution_functions_match_tables():
    assert linalg.t_two_sided_p(2.228, 10) == pytest.approx(0.05, abs=2e-4)
    assert linalg.t_quantile(0.975, 10) == pytest.approx(2.228, abs=1e-3)
    assert linalg.t_quantile(0.975, 1e7) == pytest.approx(1.95996, abs=1e-4)
    assert linalg.f_survival(3.33, 5, 10) == pytest.approx(0.05, abs=1e-3)


def _ridge_loo_brute(X, y, alpha):
    n = len(y)
    errs = []
    for i in range(n):
        m = np.ones(n, bool)
        m[i] = False
        Xt, yt = X[m], y[m]
        mu, ym = Xt.mean(0), yt.mean()
        Xc = Xt - mu
        norms = np.sqrt((Xc ** 2).sum(0))
        norms[norms == 0] = 1
        Z = Xc / norms
        b = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ (yt - ym))
        pred = ym + ((X[i] - mu) / norms) @ b
        errs.append((y[i] - pred) ** 2)
    return np.mean(errs)


def test_ridge_loo_error_matches_refits(spark):
    # Leave-one-out with the normalisation fixed on all rows equals the hat-matrix
    # shortcut; the refits here keep the full-row normalisation to match it.
    rng = np.random.default_rng(5)
    n = 60
    X = rng.normal(size=(n, 3)) * [1, 10, 100]
    y = X @ [1.0, -0.2, 0.03] + rng.normal(size=n)
    rows = modeling.ModelRows(_rows(spark, X, y), ["p", "q", "r"])
    m = linalg.moments(rows.frame, "x", "label", 3)[None]
    alphas = np.array([1e-3, 1e-1, 1.0, 10.0])
    res = linalg.ridge_loo(rows.frame, "x", "label", m, alphas)
    mu = X.mean(0)
    norms = np.sqrt(((X - mu) ** 2).sum(0))
    Z = (X - mu) / norms
    for a, alpha in enumerate(alphas):
        H = np.ones((n, n)) / n + Z @ np.linalg.solve(Z.T @ Z + alpha * np.eye(3), Z.T)
        e = y - H @ y
        want = np.mean((e / (1 - np.diag(H))) ** 2)
        assert res["loo"][a] == pytest.approx(want, rel=1e-8)
    assert res["alpha"] == alphas[int(np.argmin(res["loo"]))]


def _cd_lasso(X, y, alpha, iters=20000):
    mu, ym = X.mean(0), y.mean()
    Xc = X - mu
    norms = np.sqrt((Xc ** 2).sum(0))
    norms[norms == 0] = 1
    Z = Xc / norms
    yc = y - ym
    m = len(y)
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        old = b.copy()
        for j in range(len(b)):
            r = yc - Z @ b + Z[:, j] * b[j]
            rho = Z[:, j] @ r
            b[j] = np.sign(rho) * max(abs(rho) - m * alpha, 0) / (Z[:, j] @ Z[:, j])
        if np.abs(b - old).max() < 1e-13:
            break
    beta = b / norms
    return beta, ym - mu @ beta


def test_lasso_cv_matches_direct_coordinate_descent(spark):
    rng = np.random.default_rng(11)
    n = 91
    X = rng.normal(size=(n, 3)) * [1, 5, 0.5]
    y = X @ [2.0, 0.0, -1.0] + rng.normal(scale=0.3, size=n)
    rows = modeling.ModelRows(_rows(spark, X, y), ["p", "q", "r"])
    got = {r["term"]: r for r in modeling.lasso_cv(rows, rows.frame).collect()}
    sizes = [31, 30, 30]
    edges = np.cumsum([0] + sizes)
    best, best_err = None, None
    for alpha in 10.0 ** np.arange(-15, 15):
        err = 0.0
        for f in range(3):
            test = np.zeros(n, bool)
            test[edges[f]:edges[f + 1]] = True
            beta, icpt = _cd_lasso(X[~test], y[~test], alpha)
            err += np.mean((y[test] - icpt - X[test] @ beta) ** 2)
        if best_err is None or err / 3 < best_err - 1e-12:
            best, best_err = alpha, err / 3
    assert got["p"]["alpha"] == pytest.approx(best)
    beta, icpt = _cd_lasso(X, y, best)
    assert got["(intercept)"]["coefficient"] == pytest.approx(icpt, rel=1e-6, abs=1e-8)
    for name, b in zip(["p", "q", "r"], beta):
        assert got[name]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-8)


def _css_sse(y, Z, theta):
    u = np.zeros_like(np.column_stack([y, Z]))
    prev = np.zeros(u.shape[1])
    full = np.column_stack([y, Z])
    for t in range(len(y)):
        prev = full[t] - theta * prev
        u[t] = prev
    beta = np.linalg.lstsq(u[:, 1:], u[:, 0], rcond=None)[0]
    r = u[:, 0] - u[:, 1:] @ beta
    return r @ r, beta


@pytest.mark.parametrize("parts", [1, 7])
def test_ma1_regression_recovers_planted_parameters(spark, parts):
    rng = np.random.default_rng(21)
    n = 3000
    x = rng.normal(size=n)
    e = rng.normal(size=n + 1)
    y = 1.0 + 2.0 * x + e[1:] + 0.6 * e[:-1]
    frame = _rows(spark, x[:, None], y, step_hours=2)
    fit = fit_ma1_regression(frame, 1, num_partitions=parts)
    assert fit["theta"] == pytest.approx(0.6, abs=0.05)
    assert fit["beta"][1] == pytest.approx(2.0, abs=0.05)
    sse, beta = _css_sse(y, np.column_stack([np.ones(n), x]), fit["theta"])
    assert fit["sse"] == pytest.approx(sse, rel=1e-9)
    assert np.allclose(fit["beta"], beta, rtol=1e-8)
    grid = np.linspace(-0.99, 0.99, 199)
    assert fit["sse"] <= min(_css_sse(y, np.column_stack([np.ones(n), x]), t)[0] for t in grid) + 1e-6


def test_random_split_is_seeded_md5_rank(spark, planted):
    rows, _, y = planted
    split = {r["timestamp"]: r["split"] for r in modeling.random_split(rows.frame).collect()}
    again = {r["timestamp"]: r["split"]
             for r in modeling.random_split(rows.frame.repartition(3).orderBy(F.rand(1))).collect()}
    assert split == again
    ts = sorted(split)
    digest = sorted(ts, key=lambda t: hashlib.md5(f"7|{t:%Y-%m-%d %H:%M:%S}".encode()).hexdigest())
    n_test = math.ceil(0.25 * len(ts))
    assert {t for t in ts if split[t] == "test"} == set(digest[:n_test])


def test_time_split_puts_cut_day_in_test(spark):
    data = [(dt.datetime(2016, 6, 30) + dt.timedelta(hours=h), 1.0, [1.0]) for h in range(72)]
    frame = spark.createDataFrame(data, "timestamp timestamp_ntz, label double, x array<double>")
    counts = {r["split"]: r["count"] for r in modeling.time_split(frame).groupBy("split").count().collect()}
    assert counts == {"train": 24, "test": 48}


def test_regression_metrics_match_numpy(spark):
    rng = np.random.default_rng(2)
    y, p = rng.normal(size=50), rng.normal(size=50)
    split = ["train" if i % 3 else "test" for i in range(50)]
    data = [("m", START + dt.timedelta(hours=i), split[i], float(y[i]), float(p[i])) for i in range(50)]
    preds = spark.createDataFrame(data, "model string, timestamp timestamp_ntz, split string, "
                                        "label double, prediction double")
    got = {r["subset"]: r for r in modeling.regression_metrics(preds).collect()}
    for subset, mask in [("all", np.ones(50, bool)), ("train", np.array([s == "train" for s in split]))]:
        yy, pp = y[mask], p[mask]
        assert got[subset]["rmse"] == pytest.approx(np.sqrt(np.mean((yy - pp) ** 2)), rel=1e-9)
        assert got[subset]["r2"] == pytest.approx(
            1 - np.sum((yy - pp) ** 2) / np.sum((yy - yy.mean()) ** 2), rel=1e-9)


def test_empty_rows_give_null_fits(spark):
    frame = spark.createDataFrame([], "timestamp timestamp_ntz, label double, x array<double>")
    rows = modeling.ModelRows(frame, ["a", "b"])
    assert all(r["coefficient"] is None for r in modeling.linear_fit(rows, frame).collect())
    assert all(r["coefficient"] is None for r in modeling.ridge_cv(rows, frame).collect())
    assert modeling.ols_fit_stats(rows).first()["n"] == 0


def test_forecast_runs_on_from_the_training_errors(spark):
    rng = np.random.default_rng(4)
    X, y = rng.normal(size=(50, 2)), rng.normal(size=50)
    rows = modeling.ModelRows(_rows(spark, X, y), ["a", "b"])
    fit = spark.createDataFrame([("const", 0.3), ("a", 1.5), ("ma_l1", -0.7)], "term string, estimate double")
    got = modeling.armax_forecast(rows, fit, cut="2015-01-02 06:00:00").orderBy("timestamp").collect()
    error, want = 0.0, []
    for x, label in zip(X, y):
        want.append(0.3 + 1.5 * x[0] - 0.7 * error)
        error = label - want[-1]
    assert [r["prediction"] for r in got] == pytest.approx(want[30:])
    apart = ma1_errors(rows.frame.select("timestamp", "label", (F.col("label") * 1).alias("rest")), 0.4, block=7)
    error, errors = 0.0, []
    for label in y:
        error = label - 0.4 * error
        errors.append(error)
    assert [r["error"] for r in apart.orderBy("timestamp").collect()] == pytest.approx(errors)
    nothing = fit.withColumn("estimate", F.lit(None).cast("double"))
    assert {r["prediction"] for r in modeling.armax_forecast(rows, nothing, cut="2015-01-02").collect()} == {None}


def test_moving_average_fit_is_the_same_for_any_blocks(spark):
    rng = np.random.default_rng(11)
    n = 900
    X, noise = rng.normal(size=(n, 2)), rng.normal(scale=0.3, size=n)
    y = 1.0 + 2.0 * X[:, 0] - X[:, 1] + noise + 0.6 * np.concatenate([[0.0], noise[:-1]])
    frame = _rows(spark, X, y)
    whole = fit_ma1_regression(frame, 2)
    many = fit_ma1_regression(frame, 2, block=20)  # 45 blocks, joined in two levels

    # the filter written out, at the estimate
    columns = np.column_stack([y, np.ones(n), X])
    for t in range(1, n):
        columns[t] -= whole["theta"] * columns[t - 1]
    beta, sse, *_ = np.linalg.lstsq(columns[:, 1:], columns[:, 0], rcond=None)
    for fit in (whole, many):
        assert fit["theta"] == pytest.approx(whole["theta"], abs=1e-6) and abs(fit["theta"] - 0.6) < 0.1
        assert fit["beta"] == pytest.approx(beta, abs=1e-6) and fit["sse"] == pytest.approx(float(sse[0]))
        assert fit["n"] == n


def test_pairwise_fit_keeps_features_without_values(spark):
    frame = spark.createDataFrame([(float(k), None, 2.0 * k + 1) for k in range(5)], "a double, b double, y double")
    got = {r["feature"]: r for r in pairwise_fit(frame, ["a", "b"], "y").collect()}
    assert got["a"]["slope"] == pytest.approx(2) and got["a"]["n"] == 5
    assert got["b"]["n"] == 0 and got["b"]["slope"] is None and got["b"]["mean_x"] is None


def test_absent_offers_count_as_zero(spark):
    base = {n: 1.0 for n in modeling.BASE_FEATURES if n not in ("hour", "month")}
    hours = [dict(base, timestamp=START + dt.timedelta(hours=k), wind_wavg_price=5.0, coal_unit_wavg_price=None,
                  coal_unit_economic_max=None) for k in range(3)]
    hours[0]["coal_unit_wavg_price"], hours[1]["lmp"] = 7.0, None
    schema = ", ".join(f"{n} {'timestamp_ntz' if n == 'timestamp' else 'double'}" for n in hours[0])
    market = spark.createDataFrame([tuple(h.values()) for h in hours], schema)
    got = {r["timestamp"].hour: r["features"] for r in modeling.feature_matrix(market).collect()}
    assert set(got) == {0, 2} and got[0]["coal_unit_wavg_price"] == 7 and got[2]["coal_unit_wavg_price"] == 0
    assert "coal_unit_economic_max" not in got[0]

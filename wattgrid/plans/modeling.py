"""Models of the wind offer price on the hourly market table.

Model rows carry the feature values as one array column in a fixed feature
order; fits reduce them to Gram aggregates (see :mod:`wattgrid.operators.linalg`)
or hand them to MLlib, so only small per-feature results reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from wattgrid.operators import linalg
from wattgrid.operators.frames import kept
from wattgrid.operators.ordered import global_positions, time_positions
from wattgrid.operators.series import centered_trend, seasonal_decompose

TARGET = "wind_wavg_price"
BASE_FEATURES = ["actual_load", "forecast_load", "forecast_error", "coal", "gas", "hydro",
                 "nuclear", "wind", "other", "hh_price", "peak", "hour", "month", "lmp"]
# Technologies left out of the price features (the target's own and two others)
# and out of the capacity features.
PRICE_EXCLUDED = ["run_of_river", "wind", "combined_cycle_aggregate"]
CAPACITY_EXCLUDED = ["run_of_river"]
SPLIT_SEED = 7
TEST_FRACTION = 0.25
TIME_CUT = "2016-07-01 00:00:00"
PERIOD = 720
# Least rows per task of a forest fit.
FOREST_TASK_ROWS = 4_000


@dataclass
class ModelRows:
    """Complete model rows: ``timestamp``, ``label`` and the ``x`` array in ``names`` order."""

    frame: DataFrame
    names: list[str]

    def features_map(self) -> DataFrame:
        pairs = [x for i, n in enumerate(self.names) for x in (F.lit(n), F.col("x")[i])]
        return self.frame.select("timestamp", "label", F.create_map(*pairs).alias("features"))

    def subset(self, names: list[str]) -> "ModelRows":
        idx = [self.names.index(n) for n in names]
        arr = F.array(*[F.col("x")[i] for i in idx])
        return ModelRows(self.frame.withColumn("x", arr), list(names))


def candidate_features(market: DataFrame) -> list[str]:
    """The feature order: base columns, offer prices, then economic max and min capacities."""
    cols = market.columns
    prices = [c for c in cols if c.endswith("_wavg_price")
              and c[: -len("_wavg_price")] not in PRICE_EXCLUDED]
    caps_max = [c for c in cols if c.endswith("_economic_max")
                and c[: -len("_economic_max")] not in CAPACITY_EXCLUDED]
    caps_min = [c for c in cols if c.endswith("_economic_min")
                and c[: -len("_economic_min")] not in CAPACITY_EXCLUDED]
    return BASE_FEATURES + prices + caps_max + caps_min


def model_rows(market: DataFrame) -> ModelRows:
    """Label and features of every hour with a wind offer price.

    Feature columns that are NULL in every row are left out (one aggregate
    pass).  A technology that cleared nothing in an hour offers 0 there; rows
    with a NULL label or another NULL feature are dropped.
    """
    base = market.select("*", F.hour("timestamp").alias("hour"), F.month("timestamp").alias("month"))
    names = candidate_features(base)
    counts = base.agg(*[F.count(F.col(f"`{n}`")).alias(f"c{i}") for i, n in enumerate(names)]).first()
    kept = [n for i, n in enumerate(names) if counts[f"c{i}"] > 0]
    label = F.col(TARGET).cast("double") if TARGET in base.columns else F.lit(None).cast("double")

    def value(name: str):
        column = F.col(f"`{name}`").cast("double")
        return column if name in BASE_FEATURES else F.coalesce(column, F.lit(0.0))

    rows = base.select("timestamp", label.alias("label"), *[value(n).alias(f"_f{i}") for i, n in enumerate(kept)])
    complete = rows.na.drop(how="any")
    frame = complete.select("timestamp", "label",
                            F.array(*[F.col(f"_f{i}") for i in range(len(kept))]).alias("x"))
    return ModelRows(frame, kept)


def feature_matrix(market: DataFrame) -> DataFrame:
    return model_rows(market).features_map()


def split_hash(ts: str = "timestamp", seed: int = SPLIT_SEED):
    return F.md5(F.concat(F.lit(f"{seed}|"), F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss")))


def random_split(rows: DataFrame, seed: int = SPLIT_SEED,
                 test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Seeded 75/25 split: the ceil(fraction * n) rows with the smallest seeded hash are test.

    The hash order is numbered with a distributed range sort, so the split
    does not depend on row order or partitioning.
    """
    hashed = kept(rows.withColumn("_h", split_hash(seed=seed)))
    numbered, n = global_positions(hashed, [F.col("_h"), F.col("timestamp")], "_r")
    n_test = math.ceil(test_fraction * n)
    return numbered.withColumn("split", F.when(F.col("_r") < n_test, "test").otherwise("train")) \
        .drop("_h", "_r")


def time_split(rows: DataFrame, cut: str = TIME_CUT) -> DataFrame:
    """Hours before ``cut`` train, the rest (the cut day included) test."""
    return rows.withColumn("split", F.when(F.col("timestamp") < F.lit(cut).cast("timestamp_ntz"),
                                           "train").otherwise("test"))


# ---------------------------------------------------------------- linear models

def _fit_moments(frame: DataFrame, names: list[str], minimum: int = 2):
    """Moments of the rows, or None when there are too few rows to fit."""
    m = linalg.moments(frame, "x", "label", len(names)).get(None)
    return m if m is not None and m.n >= minimum else None

def linear_fit(rows: ModelRows, train: DataFrame) -> DataFrame:
    """Least squares with intercept on train rows; dependent features flagged, left out."""
    m = _fit_moments(train, rows.names)
    spark = train.sparkSession
    schema = "term string, coefficient double, dependent boolean"
    if m is None:
        return spark.createDataFrame([(t, None, None) for t in ["(intercept)"] + rows.names], schema)
    fit = linalg.least_squares(m, intercept=True)
    data = [("(intercept)", float(fit["intercept"]), False)]
    for name, b, k in zip(rows.names, fit["beta"], fit["kept"]):
        data.append((name, None if not k else float(b), not k))
    return spark.createDataFrame(data, schema)


def _ols(rows: ModelRows):
    m = _fit_moments(rows.frame, rows.names)
    return (None, None) if m is None else (linalg.least_squares(m, intercept=False), m)


def _prediction(names: list[str], coefs: dict[str, float], intercept: float = 0.0):
    expr = F.lit(float(intercept))
    for i, n in enumerate(names):
        c = coefs.get(n)
        if c is not None and not math.isnan(c):
            expr = expr + F.lit(float(c)) * F.col("x")[i]
    return expr


def ols_summary(rows: ModelRows) -> DataFrame:
    """No-intercept least squares on all rows with standard errors, t, p and 95% intervals."""
    schema = ("feature string, coefficient double, std_error double, t_value double, "
              "p_value double, ci_low double, ci_high double, dependent boolean")
    spark = rows.frame.sparkSession
    fit, m = _ols(rows)
    if fit is None:
        return spark.createDataFrame([(n,) + (None,) * 7 for n in rows.names], schema)
    n, idx = m.n, fit["idx"]
    k = len(idx)
    dof = n - k
    sigma2 = fit["sse"] / dof if dof > 0 else float("nan")
    cov = sigma2 * np.linalg.inv(fit["gram"]) if k else np.zeros((0, 0))
    tq = linalg.t_quantile(0.975, dof) if dof > 0 else float("nan")
    data = []
    pos = {j: i for i, j in enumerate(idx)}
    for j, name in enumerate(rows.names):
        if j not in pos:
            data.append((name, None, None, None, None, None, None, True))
            continue
        b = float(fit["beta"][j])
        se = float(math.sqrt(max(cov[pos[j], pos[j]], 0.0)))
        t = b / se if se > 0 else float("nan")
        p = linalg.t_two_sided_p(t, dof)
        data.append((name, b, se, t, p, b - tq * se, b + tq * se, False))
    return spark.createDataFrame(data, schema)


def _shape(resid: DataFrame) -> tuple[float, float]:
    """Skewness and kurtosis of column ``e``, from moments about its mean."""
    mu = resid.agg(F.avg("e")).first()[0]
    m2, m3, m4 = resid.agg(*[F.avg((F.col("e") - F.lit(mu)) ** p) for p in (2, 3, 4)]).first()
    return m3 / m2 ** 1.5, m4 / m2 ** 2


def ols_diagnostics(rows: ModelRows) -> DataFrame:
    """Normality tests of the no-intercept model's residuals, and the condition number of its features.

    One row: n, the omnibus (D'Agostino-Pearson) and Jarque-Bera statistics with
    their p values, and the largest singular value of the kept features over the
    smallest.  The omnibus test needs 8 rows; without a fit all but n is NULL.
    """
    schema = ("n bigint, omnibus double, omnibus_p_value double, jarque_bera double, jarque_bera_p_value double, "
              "condition_number double")
    spark = rows.frame.sparkSession
    fit, m = _ols(rows)
    if fit is None:
        return spark.createDataFrame([(rows.frame.count(),) + (None,) * 5], schema)
    coefs = {name: float(b) for name, b, kk in zip(rows.names, fit["beta"], fit["kept"]) if kk}
    resid = kept(rows.frame.select((F.col("label") - _prediction(rows.names, coefs)).alias("e")))
    skew, kurtosis = _shape(resid)
    omnibus = linalg.skewness_z(skew, m.n) ** 2 + linalg.kurtosis_z(kurtosis, m.n) ** 2 if m.n >= 8 else None
    bera = m.n / 6 * (skew ** 2 + (kurtosis - 3) ** 2 / 4)
    values = linalg.singular_values(rows.frame, "x", [int(k) for k in fit["idx"]])
    return spark.createDataFrame([(int(m.n), omnibus, None if omnibus is None else math.exp(-omnibus / 2), float(bera),
                                   math.exp(-bera / 2), float(values[0] / values[-1]))], schema)


def ols_fit_stats(rows: ModelRows) -> DataFrame:
    """Fit statistics and residual diagnostics of the no-intercept least-squares model.

    Residuals are formed on the executors; their moments and the Durbin-Watson
    sum of successive differences (time order, via halo blocks) are aggregates.
    """
    from wattgrid.operators.ordered import with_neighbours
    schema = ("n bigint, k int, r2 double, adj_r2 double, f_stat double, f_p_value double, "
              "log_likelihood double, aic double, bic double, durbin_watson double, "
              "skew double, kurtosis double")
    spark = rows.frame.sparkSession
    fit, m = _ols(rows)
    if fit is None:
        n = rows.frame.count()
        return spark.createDataFrame([(n, 0) + (None,) * 10], schema)
    n, k = m.n, len(fit["idx"])
    coefs = {name: float(b) for name, b, kk in zip(rows.names, fit["beta"], fit["kept"]) if kk}
    resid = kept(rows.frame.select("timestamp", (F.col("label") - _prediction(rows.names, coefs)).alias("e")))
    mom = resid.agg(F.sum(F.col("e") ** 2).alias("sse")).first()
    skew, kurtosis = _shape(resid)
    numbered, total = time_positions(resid, "timestamp", "_p")
    prev = with_neighbours(numbered, "_p", total, {"_prev": ("e", -1)})
    dw_num = prev.agg(F.sum((F.col("e") - F.col("_prev")) ** 2)).first()[0] or 0.0
    sse = mom["sse"]
    yy = m.raw()[2]
    r2 = 1 - sse / yy
    dof = n - k
    adj = 1 - (n / dof) * (1 - r2) if dof > 0 else float("nan")
    f_stat = ((yy - sse) / k) / (sse / dof) if k and dof > 0 and sse > 0 else float("nan")
    f_p = linalg.f_survival(f_stat, k, dof) if not math.isnan(f_stat) else float("nan")
    ll = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    data = [(int(n), int(k)) + tuple(float(v) for v in (
        r2, adj, f_stat, f_p, ll, 2 * k - 2 * ll, k * math.log(n) - 2 * ll,
        dw_num / sse, skew, kurtosis))]
    return spark.createDataFrame(data, schema)


def ridge_cv(rows: ModelRows, train: DataFrame) -> DataFrame:
    """Ridge with the penalty of least leave-one-out error on the train rows."""
    schema = "term string, coefficient double, alpha double, loo_mse double"
    m = _fit_moments(train, rows.names, minimum=3)
    if m is None:
        return train.sparkSession.createDataFrame(
            [(t, None, None, None) for t in ["(intercept)"] + rows.names], schema)
    res = linalg.ridge_loo(train, "x", "label", m, linalg.alpha_grid())
    data = [("(intercept)", res["intercept"], res["alpha"], res["loo_mse"])]
    data += [(n, float(b), res["alpha"], res["loo_mse"]) for n, b in zip(rows.names, res["beta"])]
    return train.sparkSession.createDataFrame(data, schema)


def _folds(train: DataFrame, folds: int = 3) -> DataFrame:
    numbered, n = time_positions(train, "timestamp", "_p")
    q, r = divmod(n, folds)
    sizes = [q + 1 if i < r else q for i in range(folds)]
    bounds, acc = [], 0
    for s in sizes:
        acc += s
        bounds.append(acc)
    fold = F.lit(folds - 1)
    for i in reversed(range(folds - 1)):
        fold = F.when(F.col("_p") < bounds[i], F.lit(i)).otherwise(fold)
    return numbered.withColumn("fold", fold).drop("_p")


def lasso_cv(rows: ModelRows, train: DataFrame, folds: int = 3) -> DataFrame:
    """Lasso with the penalty of least three-fold (contiguous in time) CV error, refitted on all train rows.

    One pass builds moments per fold; every fit and held-out error follows
    from merged fold moments.
    """
    k = len(rows.names)
    schema = "term string, coefficient double, alpha double"
    per_fold = linalg.moments(_folds(train, folds), "x", "label", k, group="fold")
    keys = sorted(per_fold)
    if len(keys) < folds or min(m.n for m in per_fold.values()) < 1:
        return train.sparkSession.createDataFrame(
            [(t, None, None) for t in ["(intercept)"] + rows.names], schema)
    alphas = linalg.alpha_grid()
    cv = np.zeros(len(alphas))
    for h in keys:
        fit_m = None
        for g in keys:
            if g != h:
                fit_m = per_fold[g] if fit_m is None else fit_m.merge(per_fold[g])
        zz, zy, norms = linalg.normalised(fit_m)
        path = linalg.lasso_path(zz, zy, fit_m.n, alphas)
        for a, alpha in enumerate(alphas):
            beta = path[alpha] / norms
            cv[a] += linalg.held_out_sse(fit_m, per_fold[h], beta) / per_fold[h].n
    cv /= len(keys)
    best = int(np.argmin(cv))
    alpha = float(alphas[best])
    full = per_fold[keys[0]]
    for g in keys[1:]:
        full = full.merge(per_fold[g])
    zz, zy, norms = linalg.normalised(full)
    beta = linalg.lasso_path(zz, zy, full.n, alphas[alphas >= alpha])[alpha] / norms
    data = [("(intercept)", float(full.mean_y - full.mean_x @ beta), alpha)]
    data += [(n, float(b), alpha) for n, b in zip(rows.names, beta)]
    return train.sparkSession.createDataFrame(data, schema)


def model_predictions(rows: ModelRows, split: DataFrame, fits: dict[str, DataFrame]) -> DataFrame:
    """Predictions of each coefficient table for every model row, with its split and label."""
    parts = []
    for model, table in fits.items():
        coefs = {r["term"]: r["coefficient"] for r in table.select("term", "coefficient").collect()}
        icpt = coefs.pop("(intercept)", None)
        pred = _prediction(rows.names, coefs, icpt) if icpt is not None else F.lit(None)
        parts.append(split.select(F.lit(model).alias("model"), "timestamp", "split", "label",
                                  pred.cast("double").alias("prediction")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE and R-squared per model on train, test and all rows."""
    err = (F.col("label") - F.col("prediction")) ** 2
    both = predictions.withColumn("subset", F.col("split")).unionByName(
        predictions.withColumn("subset", F.lit("all")))
    agg = both.groupBy("model", "subset").agg(
        F.count(F.lit(1)).alias("n"), F.sum(err).alias("_sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("_sst"))
    return agg.select("model", "subset", "n", F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
                      F.when(F.col("_sst") != 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"))


# ---------------------------------------------------------------- forest

def random_forest(rows: ModelRows, split: DataFrame, trees: int = 20, seed: int = 1, max_depth: int = 20,
                  max_bins: int = 32, leaf_rows: int = 20, memory_mb: int = 128):
    """MLlib regression forest on the train rows: bootstrapped trees, all features per split.

    Rows remember the tree node they have reached, so a pass over the data does
    not walk down the trees again, and every tenth pass is checkpointed.
    ``leaf_rows`` keeps leaves from holding single hours, which costs most of
    the passes and helps the accuracy.  Each task holds histograms of up to
    ``memory_mb`` in a pass and sends them on, so small data gets few tasks.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import RandomForestRegressor
    data = split.withColumn("features", array_to_vector("x"))
    train = data.filter(F.col("split") == "train").select("label", "features")
    train = kept(train.coalesce(train.count() // FOREST_TASK_ROWS + 1))
    model = RandomForestRegressor(
        numTrees=trees, seed=seed, featureSubsetStrategy="all", bootstrap=True, maxDepth=max_depth, maxBins=max_bins,
        minInstancesPerNode=leaf_rows, cacheNodeIds=True, checkpointInterval=10, maxMemoryInMB=memory_mb,
        labelCol="label", featuresCol="features",
    ).fit(train)
    return model, data


def has_train_rows(split: DataFrame) -> bool:
    return not split.filter(F.col("split") == "train").isEmpty()


def random_forest_fit(rows: ModelRows, split: DataFrame, model=None, **options) -> DataFrame:
    """Predictions for every row by a forest fitted on the train rows, or by ``model`` if it is given."""
    from pyspark.ml.functions import array_to_vector
    if not has_train_rows(split):
        return split.select("timestamp", "split", "label", F.lit(None).cast("double").alias("prediction"))
    model = model or random_forest(rows, split, **options)[0]
    return model.transform(split.withColumn("features", array_to_vector("x"))).select("timestamp", "split", "label", "prediction")


def feature_importance(rows: ModelRows, split: DataFrame, top: int = 15, model=None, **options) -> DataFrame:
    """The ``top`` features by normalised impurity importance, ties by name."""
    if not has_train_rows(split):
        return split.sparkSession.createDataFrame([], "rank int, feature string, importance double")
    model = model or random_forest(rows, split, **options)[0]
    imp = model.featureImportances.toArray()
    ranked = sorted(zip(rows.names, imp), key=lambda p: (-p[1], p[0]))[:top]
    data = [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]
    return split.sparkSession.createDataFrame(data, "rank int, feature string, importance double")


# ---------------------------------------------------------------- series models

def wind_price_trend(market: DataFrame, period: int = PERIOD) -> DataFrame:
    trended, _ = centered_trend(market, "timestamp", TARGET, period)
    return trended.select("timestamp", "value", "trend")


def wind_price_decomposition(market: DataFrame, period: int = PERIOD) -> DataFrame:
    return seasonal_decompose(market, "timestamp", TARGET, period)


ARMAX_EXCLUDED = ["hour", "month"]


def armax_fit(rows: ModelRows, cut: str = TIME_CUT) -> DataFrame:
    """Wind offer price on the features with MA(1) errors, by conditional sum of squares.

    Hours before ``cut``, consecutive rows adjacent even across gaps; hour and
    month are not regressors, and features dependent on the constant and
    earlier ones are dropped.
    """
    from wattgrid.operators.arma import fit_ma1_regression
    names = [n for n in rows.names if n not in ARMAX_EXCLUDED]
    sub = rows.subset(names)
    train = kept(sub.frame.filter(F.col("timestamp") < F.lit(cut).cast("timestamp_ntz")))
    schema = ("term string, estimate double, std_error double, sigma2 double, "
              "log_likelihood double, aic double, bic double")
    m = linalg.moments(train, "x", "label", len(names)).get(None)
    used = [] if m is None else [n for n, f in zip(names, linalg.independent_columns(m.sxx)) if f]
    if m is None or m.n < len(used) + 3:
        return rows.frame.sparkSession.createDataFrame(
            [(t,) + (None,) * 6 for t in ["const"] + names + ["ma_l1"]], schema)
    final = sub.subset(used) if used != names else sub
    data = final.frame.filter(F.col("timestamp") < F.lit(cut).cast("timestamp_ntz"))
    fit = fit_ma1_regression(data, len(used))
    n = fit["n"]
    sigma2 = fit["sse"] / n
    ll = -n / 2 * (math.log(2 * math.pi * sigma2) + 1)
    terms = ["const"] + used + ["ma_l1"]
    k = len(terms)
    aic, bic = 2 * (k + 1) - 2 * ll, (k + 1) * math.log(n) - 2 * ll
    est = list(fit["beta"]) + [fit["theta"]]
    se = list(fit["se"]) + [fit["theta_se"]]
    data_rows = [(t, float(e), float(s), float(sigma2), float(ll), float(aic), float(bic))
                 for t, e, s in zip(terms, est, se)]
    return rows.frame.sparkSession.createDataFrame(data_rows, schema)


def armax_forecast(rows: ModelRows, fit: DataFrame, cut: str = TIME_CUT) -> DataFrame:
    """One-step forecasts from ``cut`` on with the estimates of :func:`armax_fit`.

    Each forecast knows the errors of all hours before it; they run on from the
    training rows.  Without a fit the predictions are NULL.
    """
    from wattgrid.operators.arma import ma1_errors
    held_out = F.col("timestamp") >= F.lit(cut).cast("timestamp_ntz")
    estimates = {r["term"]: r["estimate"] for r in fit.select("term", "estimate").collect()}
    const, theta = estimates.pop("const", None), estimates.pop("ma_l1", None)
    if const is None or theta is None:
        return rows.frame.filter(held_out).select("timestamp", "label", F.lit(None).cast("double").alias("prediction"))
    plain = _prediction(rows.names, estimates, const)
    errors = ma1_errors(rows.frame.select("timestamp", "label", (F.col("label") - plain).alias("rest")), theta)
    return errors.filter(held_out).select("timestamp", "label", (F.col("label") - F.col("error")).alias("prediction"))


class WindPriceModels:
    """The modelling job over one hourly table: rows, splits and all fits, each computed once."""

    def __init__(self, market: DataFrame):
        self.market = kept(market)
        self.rows = model_rows(self.market)
        self.rows.frame = kept(self.rows.frame)
        self._done: dict[str, object] = {}

    def _once(self, name: str, compute):
        if name not in self._done:
            self._done[name] = compute()
        return self._done[name]

    @property
    def split(self) -> DataFrame:
        return self._once("split", lambda: kept(random_split(self.rows.frame)))

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("split") == "train")

    @property
    def forest(self):
        """The fitted forest, or None without train rows."""
        return self._once("forest", lambda: random_forest(self.rows, self.split)[0] if has_train_rows(self.split) else None)

    def linear(self) -> DataFrame:
        return self._once("linear", lambda: linear_fit(self.rows, self.train))

    def ridge(self) -> DataFrame:
        return self._once("ridge", lambda: ridge_cv(self.rows, self.train))

    def lasso(self) -> DataFrame:
        return self._once("lasso", lambda: lasso_cv(self.rows, self.train))

    def predictions(self) -> DataFrame:
        return self._once("predictions", lambda: kept(model_predictions(self.rows, self.split, {
            "linear": self.linear(), "ridge": self.ridge(), "lasso": self.lasso()})))

    def run(self) -> dict[str, DataFrame]:
        """Every result of the modelling job, by name."""
        return {
            "feature_matrix": self.rows.features_map(),
            "random_split": self.split.select("timestamp", "split"),
            "time_split": time_split(self.rows.frame).select("timestamp", "split"),
            "random_forest_fit": random_forest_fit(self.rows, self.split, self.forest),
            "feature_importance": feature_importance(self.rows, self.split, model=self.forest),
            "linear_fit": self.linear(),
            "ols_summary": ols_summary(self.rows),
            "ols_fit_stats": ols_fit_stats(self.rows),
            "ols_diagnostics": ols_diagnostics(self.rows),
            "ridge_cv": self.ridge(),
            "lasso_cv": self.lasso(),
            "model_predictions": self.predictions(),
            "regression_metrics": regression_metrics(self.predictions()),
            "centered_trend": wind_price_trend(self.market),
            "seasonal_decompose": wind_price_decomposition(self.market),
            "armax_fit": armax_fit(self.rows),
        }


# ---------------------------------------------------------------- equivalent SQL
# DuckDB statements over a view ``market_hourly`` of the hourly table (period 720 rows).

CENTERED_TREND_SQL = """
WITH v AS (
  SELECT timestamp, wind_wavg_price AS value, row_number() OVER (ORDER BY timestamp) - 1 AS pos,
         count(*) OVER () AS n
  FROM market_hourly WHERE wind_wavg_price IS NOT NULL)
SELECT timestamp, value,
       CASE WHEN pos >= 360 AND pos < n - 360 THEN
         (sum(value) OVER (ORDER BY pos ROWS BETWEEN 360 PRECEDING AND 360 FOLLOWING)
          - 0.5 * lag(value, 360) OVER (ORDER BY pos) - 0.5 * lead(value, 360) OVER (ORDER BY pos)) / 720
       END AS trend
FROM v
"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH t AS (
  SELECT *, row_number() OVER (ORDER BY timestamp) - 1 AS pos, count(*) OVER () AS n
  FROM ({CENTERED_TREND_SQL})),
s AS (SELECT pos % 720 AS j, avg(value - trend) AS s FROM t WHERE trend IS NOT NULL GROUP BY 1),
c AS (SELECT j, s - avg(s) OVER () AS seasonal FROM s)
SELECT timestamp, value, trend, seasonal, value - trend - seasonal AS residual
FROM t JOIN c ON c.j = t.pos % 720 WHERE n >= 1440
"""


def target_split_series(rows: ModelRows, cut: str = TIME_CUT) -> DataFrame:
    """Long (timestamp, series, value) rows of the wind offer price, 'train' before ``cut``, 'test' after."""
    split = time_split(rows.frame, cut)
    return split.select("timestamp", F.col("split").alias("series"), F.col("label").alias("value"))

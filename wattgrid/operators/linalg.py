"""Linear models fitted from Gram aggregates.

Executors reduce the rows to cross-product sums (one small matrix per group,
sized by the feature count); the driver solves the small systems.  Rows are
never collected.  Centred cross-products are computed around per-group means
from a first pass, which keeps the sums well conditioned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

DEPENDENCE_TOL = 1e-9


@dataclass
class Moments:
    """Count, means and centred cross-products of features ``x`` and label ``y``."""

    n: int
    mean_x: np.ndarray
    mean_y: float
    sxx: np.ndarray
    sxy: np.ndarray
    syy: float

    def merge(self, other: "Moments") -> "Moments":
        if self.n == 0:
            return other
        if other.n == 0:
            return self
        n = self.n + other.n
        dx = other.mean_x - self.mean_x
        dy = other.mean_y - self.mean_y
        f = self.n * other.n / n
        return Moments(
            n=n,
            mean_x=self.mean_x + dx * other.n / n,
            mean_y=self.mean_y + dy * other.n / n,
            sxx=self.sxx + other.sxx + f * np.outer(dx, dx),
            sxy=self.sxy + other.sxy + f * dx * dy,
            syy=self.syy + other.syy + f * dy * dy,
        )

    def raw(self) -> tuple[np.ndarray, np.ndarray, float]:
        """Uncentred sums X'X, X'y and y'y."""
        return (self.sxx + self.n * np.outer(self.mean_x, self.mean_x),
                self.sxy + self.n * self.mean_x * self.mean_y,
                self.syy + self.n * self.mean_y ** 2)


def moments(df: DataFrame, x: str, y: str, k: int, group: str | None = None) -> dict:
    """Per-group :class:`Moments` of the ``k``-element array column ``x`` and column ``y``.

    Two distributed passes: means (JVM aggregates), then centred products
    from a vectorised per-partition step whose partial sums Spark adds up by
    (group, i, j).  Only the summed k-by-k matrices reach the driver.  Group
    keys are returned as text (None without a group).
    """
    gcol = F.col(group).cast("string") if group else F.lit(None).cast("string")
    rows = df.select(F.col(x).alias("_x"), F.col(y).cast("double").alias("_y"), gcol.alias("_g"))
    first = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_my"),
        *[F.avg(F.col("_x")[i]).alias(f"_m{i}") for i in range(k)]).collect()
    means = {r["_g"]: (r["_n"], np.array([r[f"_m{i}"] for i in range(k)], dtype=float), r["_my"])
             for r in first}
    if not means:
        return {}
    shift = {g: (m[1], m[2]) for g, m in means.items()}
    schema = "_g string, _i int, _j int, _v double"

    def partial(batches):
        acc = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", dropna=False, sort=False):
                key = None if (isinstance(g, float) and math.isnan(g)) or g is None else g
                mx, my = shift[key]
                X = np.vstack(part["_x"].to_numpy()).astype(float) - mx
                e = part["_y"].to_numpy(dtype=float) - my
                Z = np.column_stack([X, e])
                acc[key] = acc.get(key, 0) + Z.T @ Z
        for g, m in acc.items():
            iu, ju = np.triu_indices(m.shape[0])
            yield pd.DataFrame({"_g": pd.Series([g] * len(iu), dtype=object),
                                "_i": iu.astype("int32"), "_j": ju.astype("int32"),
                                "_v": m[iu, ju]})

    sums = (rows.mapInPandas(partial, schema)
            .groupBy("_g", "_i", "_j").agg(F.sum("_v").alias("_v")).collect())
    mats = {}
    for r in sums:
        mat = mats.setdefault(r["_g"], np.zeros((k + 1, k + 1)))
        mat[r["_i"], r["_j"]] = r["_v"]
        mat[r["_j"], r["_i"]] = r["_v"]
    out = {}
    for g, (n, mx, my) in means.items():
        mat = mats.get(g, np.zeros((k + 1, k + 1)))
        out[g] = Moments(n=n, mean_x=mx, mean_y=my, sxx=mat[:k, :k], sxy=mat[:k, k], syy=mat[k, k])
    return out


def singular_values(df: DataFrame, x: str, columns: list[int]) -> np.ndarray:
    """Singular values of the matrix whose rows are the ``columns`` of array column ``x``, largest first.

    Each task reduces its rows to a triangular factor with the same singular
    values, and a second round joins those, so a few small matrices reach the
    driver.  Unlike a Gram matrix this keeps small values exact.
    """
    k = len(columns)

    def factor(batches):
        left = np.zeros((0, k))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
            left = np.linalg.qr(np.vstack([left, rows if rows.shape[1] == k else rows[:, columns]]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(left), pa.list_(pa.float64()))], names=["r"])

    first = df.select(x).mapInArrow(factor, "r array<double>")
    rows = first.repartition(8).mapInArrow(factor, "r array<double>").toArrow()["r"].to_pylist()
    return np.linalg.svd(np.array(rows).reshape(-1, k), compute_uv=False)


def skewness_z(skew: float, n: int) -> float:
    """D'Agostino's z score of a sample's skewness under normality."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    beta = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = math.sqrt(2 * (beta - 1)) - 1
    return math.asinh(y / math.sqrt(2 / (w2 - 1))) / math.sqrt(0.5 * math.log(w2))


def kurtosis_z(kurtosis: float, n: int) -> float:
    """The Anscombe-Glynn z score of a sample's kurtosis (3 for a normal one)."""
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    x = (kurtosis - mean) / math.sqrt(variance)
    root = 6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / root * (2 / root + math.sqrt(1 + 4 / root ** 2))
    inner = (1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4)))
    return (1 - 2 / (9 * a) - math.copysign(abs(inner) ** (1 / 3), inner)) / math.sqrt(2 / (9 * a))


def independent_columns(gram: np.ndarray, tol: float = DEPENDENCE_TOL) -> list[bool]:
    """Flags, in column order, of columns that are not linear combinations of earlier kept ones.

    Sequential Gram-Schmidt on the scaled Gram matrix: a column is dependent
    when its residual after projecting on the kept columns is below ``tol``
    of its own length (zero-length columns are dependent).
    """
    k = gram.shape[0]
    d = np.sqrt(np.clip(np.diag(gram), 0, None))
    keep: list[int] = []
    flags = []
    for j in range(k):
        if d[j] == 0:
            flags.append(False)
            continue
        if keep:
            s = np.outer(d[keep], d[keep])
            gkk = gram[np.ix_(keep, keep)] / s
            gkj = gram[keep, j] / (d[keep] * d[j])
            coef = np.linalg.solve(gkk, gkj)
            resid = 1.0 - gkj @ coef
        else:
            resid = 1.0
        if resid > tol:
            keep.append(j)
            flags.append(True)
        else:
            flags.append(False)
    return flags


def least_squares(m: Moments, intercept: bool = True) -> dict:
    """Least squares from moments, leaving out dependent features.

    Returns kept flags, coefficients (NaN where dependent), the intercept,
    the residual sum of squares and the kept Gram matrix (for inference).
    """
    if intercept:
        gram, cross, yy = m.sxx, m.sxy, m.syy
    else:
        gram, cross, yy = m.raw()
    kept = independent_columns(gram)
    idx = [i for i, f in enumerate(kept) if f]
    beta = np.full(len(kept), np.nan)
    g = gram[np.ix_(idx, idx)]
    b = np.linalg.solve(g, cross[idx]) if idx else np.zeros(0)
    beta[idx] = b
    sse = max(yy - b @ cross[idx], 0.0) if idx else yy
    icpt = m.mean_y - m.mean_x[idx] @ b if intercept else 0.0
    return {"kept": kept, "beta": beta, "intercept": icpt, "sse": sse, "gram": g, "idx": idx}


def normalised(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centred features scaled to unit L2 norm: (Z'Z, Z'y, norms); zero norms become 1."""
    norms = np.sqrt(np.clip(np.diag(m.sxx), 0, None))
    norms[norms == 0] = 1.0
    return m.sxx / np.outer(norms, norms), m.sxy / norms, norms


def alpha_grid() -> np.ndarray:
    """The penalty grid 10^j for j = -15..14."""
    return 10.0 ** np.arange(-15, 15)


def ridge_loo(df: DataFrame, x: str, y: str, m: Moments, alphas: np.ndarray) -> dict:
    """Ridge on normalised features with leave-one-out error for every penalty.

    One eigendecomposition of Z'Z serves all penalties; one distributed pass
    sums (e_i / (1 - h_i))^2 for every penalty at once.  Directions with a
    numerically zero eigenvalue carry no signal and are dropped exactly.
    """
    zz, zy, norms = normalised(m)
    lam, vec = np.linalg.eigh(zz)
    live = lam > max(lam.max(), 0) * 1e-12
    lam, vec = lam[live], vec[:, live]
    c = vec.T @ zy
    n = m.n
    mx, my = m.mean_x, m.mean_y
    schema = "a int, s double"

    def partial(batches):
        tot = np.zeros(len(alphas))
        for pdf in batches:
            if not len(pdf):
                continue
            X = (np.vstack(pdf["_x"].to_numpy()).astype(float) - mx) / norms
            yc = pdf["_y"].to_numpy(dtype=float) - my
            q = X @ vec
            for a, alpha in enumerate(alphas):
                inv = 1.0 / (lam + alpha)
                e = yc - q @ (c * inv)
                h = 1.0 / n + (q * q) @ inv
                tot[a] += np.sum((e / (1.0 - h)) ** 2)
        yield pd.DataFrame({"a": np.arange(len(alphas), dtype="int32"), "s": tot})

    rows = (df.select(F.col(x).alias("_x"), F.col(y).cast("double").alias("_y"))
            .mapInPandas(partial, schema).groupBy("a").agg(F.sum("s").alias("s")).collect())
    loo = np.zeros(len(alphas))
    for r in rows:
        loo[r["a"]] = r["s"] / n
    best = int(np.argmin(loo))
    alpha = float(alphas[best])
    b = vec @ (c / (lam + alpha))
    beta = b / norms
    return {"alpha": alpha, "loo_mse": float(loo[best]), "beta": beta,
            "intercept": float(my - mx @ beta), "loo": loo}


def lasso_path(zz: np.ndarray, zy: np.ndarray, m_rows: int, alphas: np.ndarray,
               tol: float = 1e-10, max_iter: int = 100_000) -> dict[float, np.ndarray]:
    """Coordinate descent for (1/(2m))||y - Zb||^2 + alpha ||b||_1 on Gram terms.

    Penalties are solved from the largest down, each warm-started from the last.
    """
    k = len(zy)
    b = np.zeros(k)
    out = {}
    diag = np.diag(zz).copy()
    for alpha in sorted(alphas, reverse=True):
        thresh = m_rows * alpha
        for _ in range(max_iter):
            delta = 0.0
            for j in range(k):
                if diag[j] <= 0:
                    continue
                rho = zy[j] - zz[j] @ b + diag[j] * b[j]
                new = np.sign(rho) * max(abs(rho) - thresh, 0.0) / diag[j]
                delta = max(delta, abs(new - b[j]))
                b[j] = new
            if delta < tol * max(1.0, np.abs(b).max()):
                break
        out[alpha] = b.copy()
    return out


def held_out_sse(fit: Moments, test: Moments, beta: np.ndarray) -> float:
    """Sum of squared errors on ``test`` rows of the line fitted with ``fit``'s means and ``beta``."""
    dmu = test.mean_x - fit.mean_x
    dy = test.mean_y - fit.mean_y
    sdd = test.sxx + test.n * np.outer(dmu, dmu)
    sdu = test.sxy + test.n * dmu * dy
    suu = test.syy + test.n * dy * dy
    return float(suu - 2 * beta @ sdu + beta @ sdd @ beta)


# ---------------------------------------------------------------- distributions

def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1) / (a + b + 2):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student's t with ``dof`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def t_quantile(p: float, dof: float) -> float:
    """Quantile of Student's t (bisection on the distribution function)."""
    target = 2.0 * (1.0 - p)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, dof) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, dof) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def f_survival(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))

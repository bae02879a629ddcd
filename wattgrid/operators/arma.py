"""Regression with first-order moving-average errors by conditional sum of squares.

Model: y_t = c + x_t'b + e_t + theta * e_(t-1), with e before the first row 0.
For a fixed theta the errors are the filtered series u_t = z_t - theta * u_(t-1)
applied to y, the constant and every regressor, and (c, b) is least squares
on the filtered columns.  The filter is linear, so the series is cut into
time blocks, each filtered from zero for many thetas at once.  A value carried
into a block adds (-theta)^(j+1) times itself to the block's j-th row, so the
sums of two neighbouring blocks give those of both together.  Blocks are
joined in this way, level by level, until one row of sums is left; its size
depends on the regressor count alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wattgrid.operators.frames import kept
from wattgrid.operators.ordered import partition_count, block_size_for, time_positions

#: Most rows of a block, rows filtered at a time, and neighbouring blocks joined by one task.
BLOCK_ROWS, STEP_ROWS, JOINED_BLOCKS = 50_000, 1024, 16

SUMS = "_b long, _len long, _gram array<double>, _cross array<double>, _weight array<double>, _last array<double>"


class _Sums:
    """Sums of a stretch of rows per theta, filtered from zero.

    ``gram`` holds the products of the filtered columns, ``cross`` and
    ``weight`` say what a value carried into the stretch adds to them, and
    ``last`` is the filtered last row.
    """

    def __init__(self, length: int, gram: np.ndarray, cross: np.ndarray, weight: np.ndarray, last: np.ndarray):
        self.length, self.gram, self.cross, self.weight, self.last = length, gram, cross, weight, last

    def followed_by(self, later: _Sums, thetas: np.ndarray) -> _Sums:
        """The sums of this stretch and the next one together."""
        fade, later_fade = ((-thetas) ** n for n in (self.length, later.length))
        mixed = later.cross[:, :, None] * self.last[:, None, :]
        carried = self.last[:, :, None] * self.last[:, None, :]
        return _Sums(
            self.length + later.length,
            self.gram + later.gram + mixed + mixed.transpose(0, 2, 1) + later.weight[:, None, None] * carried,
            self.cross + fade[:, None] * (later.cross + later.weight[:, None] * self.last),
            self.weight + fade ** 2 * later.weight,
            later.last + later_fade[:, None] * self.last)

    def frame(self, block: int) -> pd.DataFrame:
        return pd.DataFrame({"_b": [block], "_len": [self.length], "_gram": [self.gram.ravel()], "_cross": [self.cross.ravel()],
                             "_weight": [self.weight], "_last": [self.last.ravel()]})

    @classmethod
    def of(cls, row, m: int, p: int) -> _Sums:
        return cls(int(row["_len"]), np.array(row["_gram"]).reshape(m, p, p), np.array(row["_cross"]).reshape(m, p),
                   np.array(row["_weight"]), np.array(row["_last"]).reshape(m, p))


def _filtered(columns: np.ndarray, thetas: np.ndarray) -> _Sums:
    """The sums of a few consecutive rows."""
    rows = np.empty((len(columns), len(thetas), columns.shape[1]))
    last = np.zeros(rows.shape[1:])
    for t, row in enumerate(columns):
        last = rows[t] = row[None, :] - thetas[:, None] * last
    powers = (-thetas)[None, :] ** np.arange(1, len(columns) + 1)[:, None]
    by_theta = rows.transpose(1, 0, 2)
    return _Sums(len(columns), by_theta.transpose(0, 2, 1) @ by_theta, np.einsum("tm,tmi->mi", powers, rows),
                 (powers * powers).sum(axis=0), last)


def _grams(df: DataFrame, k: int, thetas: np.ndarray, block: int, n: int) -> np.ndarray:
    """Gram matrix of the filtered columns (label, constant, regressors) per theta, over all ``n`` rows."""
    m, p = len(thetas), k + 2

    def block_sums(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_p")
        total = None
        for start in range(0, len(rows), STEP_ROWS):
            some = rows.iloc[start:start + STEP_ROWS]
            regressors = np.vstack(some["x"].to_numpy()).astype(float) if k else np.zeros((len(some), 0))
            sums = _filtered(np.column_stack([some["label"].to_numpy(dtype=float), np.ones(len(some)), regressors]), thetas)
            total = sums if total is None else total.followed_by(sums, thetas)
        return total.frame(int(rows["_b"].iloc[0]))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        total = None
        for _, row in rows.sort_values("_b").iterrows():
            sums = _Sums.of(row, m, p)
            total = sums if total is None else total.followed_by(sums, thetas)
        return total.frame(int(rows["_b"].iloc[0]) // JOINED_BLOCKS)

    blocks = math.ceil(n / block)
    sums = df.withColumn("_b", F.floor(F.col("_p") / block).cast("bigint")).groupBy("_b").applyInPandas(block_sums, SUMS)
    while blocks > 1:
        sums = sums.groupBy(F.floor(F.col("_b") / JOINED_BLOCKS)).applyInPandas(joined, SUMS)
        blocks = math.ceil(blocks / JOINED_BLOCKS)
    return _Sums.of(sums.first(), m, p).gram


def _sse(G: np.ndarray) -> tuple[np.ndarray, list]:
    sse, coefs = [], []
    for g in G:
        gxx, gxy, gyy = g[1:, 1:], g[1:, 0], g[0, 0]
        beta = np.linalg.solve(gxx, gxy)
        sse.append(gyy - gxy @ beta)
        coefs.append(beta)
    return np.array(sse), coefs


def _block_rows(df: DataFrame, n: int, num_partitions: int | None = None) -> int:
    return min(BLOCK_ROWS, block_size_for(n, 1, partition_count(df, num_partitions)))


def fit_ma1_regression(df: DataFrame, k: int, grid: int = 41, refinements: int = 4,
                       num_partitions: int | None = None, block: int | None = None) -> dict:
    """Fit y on [1, x] with MA(1) errors; ``df`` has ``timestamp``, ``label`` and array ``x``.

    Rows are consecutive in time order.  Theta is found by a grid over
    (-1, 1) refined around the best point; every grid is one distributed pass
    over blocks of ``block`` rows, by default as many as there are tasks.
    """
    numbered, n = time_positions(df.select("timestamp", "label", "x"), "timestamp", "_p")
    numbered = kept(numbered)
    block = block or _block_rows(df, n, num_partitions)
    lo, hi = -0.999, 0.999
    best_theta, best = None, None
    for _ in range(refinements + 1):
        thetas = np.linspace(lo, hi, grid)
        G = _grams(numbered, k, thetas, block, n)
        sse, coefs = _sse(G)
        i = int(np.argmin(sse))
        best_theta, best = thetas[i], (sse[i], coefs[i], G[i])
        step = (hi - lo) / (grid - 1)
        lo, hi = max(-0.999, best_theta - step), min(0.999, best_theta + step)
    # curvature of SSE in theta for its standard error
    h = max((hi - lo) / 4, 1e-5)
    probe = np.array([best_theta - h, best_theta, best_theta + h])
    probe = np.clip(probe, -0.9999, 0.9999)
    sse_p, _ = _sse(_grams(numbered, k, probe, block, n))
    sse, beta, g = best
    sigma2 = sse / n
    curv = (sse_p[0] - 2 * sse_p[1] + sse_p[2]) / (h * h)
    cov = sigma2 * np.linalg.inv(g[1:, 1:])
    theta_se = math.sqrt(2 * sigma2 / curv) if curv > 0 else float("nan")
    return {"theta": float(best_theta), "beta": beta, "se": np.sqrt(np.clip(np.diag(cov), 0, None)),
            "theta_se": theta_se, "sse": float(sse), "n": n}


def ma1_errors(df: DataFrame, theta: float, block: int | None = None) -> DataFrame:
    """(timestamp, label, error) with error_t = rest_t - theta * error_(t-1) in time order, 0 before the first row.

    Blocks of consecutive rows are filtered apart, each from 0; what the block
    before carries over is added afterwards.  One number per block reaches the driver.
    """
    numbered, n = time_positions(df, "timestamp", "_p")
    block = block or _block_rows(df, n)

    def filtered(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_p")
        errors, last = [], 0.0
        for rest in rows["rest"].tolist():
            last = rest - theta * last
            errors.append(last)
        return rows.assign(error=errors)[["timestamp", "label", "_b", "_p", "error"]]

    blocks = numbered.withColumn("_b", F.floor(F.col("_p") / block).cast("bigint"))
    local = kept(blocks.groupBy("_b").applyInPandas(
        filtered, "timestamp timestamp_ntz, label double, _b bigint, _p bigint, error double"))
    ends = local.groupBy("_b").agg(F.max_by("error", "_p").alias("last"), F.count("*").alias("n")).orderBy("_b").collect()
    carries, carry = [], 0.0
    for end in ends:
        carries.append((end["_b"], carry))
        carry = end["last"] + (-theta) ** end["n"] * carry
    carried = df.sparkSession.createDataFrame(carries, "_b bigint, carry double")
    weight = F.pow(F.lit(-theta), F.col("_p") % block + 1)
    return local.join(carried, "_b").select("timestamp", "label", (F.col("error") + weight * F.col("carry")).alias("error"))

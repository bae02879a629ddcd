"""Bootstrap bands around straight lines, with one pass over the rows.

A draw of n rows with replacement holds each row about Poisson(1) times, and
does so independently of all others.  So every task weighs its own rows for all
draws at once and passes on sums, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from wattgrid.operators.frames import kept

#: Rows that a task weighs at a time.
BLOCK = 2048


def _weighted_sums(means_x: np.ndarray, means_y: np.ndarray, draws: int, seed: int):
    """Task function: per draw and feature the sums of weights, x, y, xx and xy about the means."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        total = np.zeros((5, draws, len(means_x)))
        for batch in batches:
            rows = batch.column("x").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, len(means_x))
            label = batch.column("y").to_numpy(zero_copy_only=False).astype(float)
            for lo in range(0, len(label), BLOCK):
                x, y = rows[lo:lo + BLOCK] - means_x, label[lo:lo + BLOCK, None] - means_y
                both = ~np.isnan(x) & ~np.isnan(y)
                x, y = np.where(both, x, 0.0), np.where(both, y, 0.0)
                weights = random.poisson(1.0, (draws, len(x))).astype(float)
                for k, part in enumerate((both.astype(float), x, y, x * x, x * y)):
                    total[k] += weights @ part
        draw, feature = np.divmod(np.arange(draws * len(means_x)), max(len(means_x), 1))
        yield pa.RecordBatch.from_pydict({"feature": pa.array(feature, pa.int32()), "draw": pa.array(draw, pa.int32()),
                                          **{name: total[k].ravel() for k, name in enumerate(("w", "sx", "sy", "sxx", "sxy"))}})
    return run


def line_bands(df: DataFrame, fits: DataFrame, target: str, points: int = 100, draws: int = 1000, level: float = 0.95,
               seed: int = 1) -> DataFrame:
    """Rows (feature, point, n, x, fitted, low, high): each line of ``fits`` with the band around it.

    ``fits`` is what :func:`wattgrid.operators.stats.pairwise_fit` gives for
    ``df``.  ``x`` runs evenly from a feature's least to its greatest value over
    the fitted rows.  The line is refitted on ``draws`` random draws of as many
    rows with replacement; ``low`` and ``high`` bound the middle ``level`` of its
    heights at x.  Features without a line give no rows.
    """
    spark = df.sparkSession
    lines = [r for r in fits.select("feature", "n", "slope", "intercept", "mean_x").collect() if r["slope"] is not None]
    schema = "feature string, point int, n bigint, x double, fitted double, low double, high double"
    if not lines:
        return spark.createDataFrame([], schema)
    values = [F.col(f"`{r['feature']}`").cast("double") for r in lines]
    rows = kept(df.select(F.array(*values).alias("x"), F.col(f"`{target}`").cast("double").alias("y")).where("y is not null"))
    ends = rows.agg(*[f(F.col("x")[k]).alias(f"{name}{k}") for k in range(len(lines)) for name, f in (("lo", F.min), ("hi", F.max))]).first()
    means_x = np.array([r["mean_x"] for r in lines])
    means_y = np.array([r["intercept"] + r["slope"] * r["mean_x"] for r in lines])
    sums = rows.mapInArrow(_weighted_sums(means_x, means_y, draws, seed),
                           "feature int, draw int, w double, sx double, sy double, sxx double, sxy double")
    sums = sums.groupBy("feature", "draw").agg(*[F.sum(c).alias(c) for c in ("w", "sx", "sy", "sxx", "sxy")]).where("w > 0")
    spread = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("w")
    slope = F.when(spread > 1e-12 * F.col("sxx"), (F.col("sxy") - F.col("sx") * F.col("sy") / F.col("w")) / spread).otherwise(0.0)
    refits = sums.select(F.col("feature").alias("k"), slope.alias("b"), (F.col("sx") / F.col("w")).alias("mx"), (F.col("sy") / F.col("w")).alias("my"))
    grid = [(k, r["feature"], p + 1, r["n"], float(x), float(r["intercept"] + r["slope"] * x), float(x - means_x[k]), float(means_y[k]))
            for k, r in enumerate(lines) for p, x in enumerate(np.linspace(ends[f"lo{k}"], ends[f"hi{k}"], points))]
    grid = spark.createDataFrame(grid, "k int, feature string, point int, n bigint, x double, fitted double, dx double, base double")
    heights = grid.join(refits, "k").withColumn("height", F.col("base") + F.col("my") + F.col("b") * (F.col("dx") - F.col("mx")))
    tails = F.percentile("height", F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2)))
    banded = heights.groupBy("feature", "point", "n", "x", "fitted").agg(tails.alias("tails"))
    return banded.select("feature", "point", "n", "x", "fitted", F.col("tails")[0].alias("low"), F.col("tails")[1].alias("high"))

"""Statistics operators: column profiles and per-feature straight-line fits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from wattgrid.operators.frames import bounded_broadcast, kept
from wattgrid.operators.ordered import global_positions

QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, columns: list[str], tiebreak: str | None = None) -> DataFrame:
    """(column_name, v[, tiebreak]) rows: one per input row and column, values as DOUBLE."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("v"))
                      for c in columns])
    keep = [tiebreak] if tiebreak else []
    return df.select(*keep, F.explode(cells).alias("_c")).select("_c.column_name", "_c.v", *keep)


def describe(df: DataFrame, columns: list[str], tiebreak: str, exact: bool = True,
             accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample stddev, min, quartiles and max of each column over non-null values.

    Exact quartiles interpolate between order statistics at ``q * (count - 1)``.
    They are read from a distributed sort (rows numbered by range partitions,
    ties split by ``tiebreak``), so no column's values gather in one task.
    The approximate mode uses mergeable quantile sketches instead.  Columns
    without values still get a row (count 0, the rest NULL).
    """
    spark = df.sparkSession
    long = kept(long_values(df, columns, tiebreak).filter(F.col("v").isNotNull()))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column_name string, _order int")
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"), F.max("v").alias("max"))
    if not exact:
        q = F.percentile_approx("v", F.array(*[F.lit(x) for x in QUARTILES]), accuracy)
        stats = basic.join(long.groupBy("column_name").agg(q.alias("_q")), "column_name")
        quart = [F.col("_q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75"])]
    else:
        stats = kept(basic)
        counts = {r["column_name"]: r["count"] for r in stats.select("column_name", "count").collect()}
        numbered, _ = global_positions(long, [F.col("column_name"), F.col("v"), F.col(tiebreak)], "_pos")
        offset, wanted = 0, []
        for c in sorted(counts):
            n = counts[c]
            for q, label in zip(QUARTILES, ["p25", "p50", "p75"]):
                h = q * (n - 1)
                lo, hi = math.floor(h), math.ceil(h)
                wanted.append((c, label, offset + lo, 1.0 - (h - lo)))
                if hi != lo:
                    wanted.append((c, label, offset + hi, h - lo))
            offset += n
        picks = spark.createDataFrame(wanted, "column_name string, label string, _pos long, w double")
        hit = numbered.select("_pos", "v").join(bounded_broadcast(picks), "_pos")
        quart_long = hit.groupBy("column_name").pivot("label", ["p25", "p50", "p75"]).agg(
            F.sum(F.col("v") * F.col("w")))
        stats = stats.join(quart_long, "column_name", "left")
        quart = [F.col(n) for n in ["p25", "p50", "p75"]]
    out = F.broadcast(names).join(stats, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "stddev",
                      "min", *quart, "max", "_order").orderBy("_order").drop("_order")


def pairwise_fit(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Least-squares line of ``target`` on each feature separately, with band terms.

    Per feature, over rows where it and the target are non-null: n, slope,
    intercept, r2, mean_x, sxx and the residual standard error
    sqrt(SSE / (n - 2)).  The fit columns are NULL when sxx is 0 or n < 3.
    Features are unpivoted and aggregated with mergeable moments; a second
    pass sums the squared residuals against the per-feature line (a table
    of one row per feature, broadcast), which keeps SSE exact for near-perfect fits.
    """
    long = long_values(df.withColumn("_y", F.col(f"`{target}`").cast("double")), features, "_y")
    # values without a partner become NULL and count nowhere, but their feature keeps its row
    pairs = kept(long.select("column_name", F.when(F.col("_y").isNotNull(), F.col("v")).alias("v"),
                             F.when(F.col("v").isNotNull(), F.col("_y")).alias("_y")))
    agg = pairs.groupBy("column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean_x"), F.avg("_y").alias("_my"),
        F.regr_sxx("_y", "v").alias("sxx"), F.regr_sxy("_y", "v").alias("_sxy"),
        F.regr_syy("_y", "v").alias("_syy"))
    ok = (F.col("sxx") != 0) & (F.col("n") >= 3)
    slope = F.col("_sxy") / F.col("sxx")
    fits = kept(agg.select(
        "column_name", "n", "mean_x", "sxx",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("mean_x")).alias("intercept"),
        F.when(ok & (F.col("_syy") != 0),
               F.col("_sxy") * F.col("_sxy") / (F.col("sxx") * F.col("_syy"))).alias("r2")))
    resid = F.col("_y") - F.col("intercept") - F.col("slope") * F.col("v")
    sse = (pairs.join(F.broadcast(fits.select("column_name", "slope", "intercept")), "column_name")
           .groupBy("column_name").agg(F.sum(resid * resid).alias("_sse")))
    names = F.array(*[F.lit(c) for c in features])
    return fits.join(sse, "column_name", "left").select(
        F.col("column_name").alias("feature"), "n", "slope", "intercept", "r2", "mean_x", "sxx",
        F.when(F.col("slope").isNotNull(), F.sqrt(F.col("_sse") / (F.col("n") - 2))).alias("resid_se"),
    ).orderBy(F.array_position(names, F.col("feature")))

"""Histograms, kernel densities and quantiles of a numeric column.

Range statistics enter the row-level expressions as scalar subqueries: one
small aggregate computed once and shipped to every task as a constant, so
no join against the statistics is needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_weights(df: DataFrame, value: str) -> DataFrame:
    """``_v, _w``: each distinct non-null value with its multiplicity.

    Partial aggregation shrinks every task's rows to one per distinct value
    before the shuffle, and all statistics below read only this table, so
    the input is computed and shuffled once.
    """
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def _stats(weights: DataFrame) -> DataFrame:
    """One row: ``lo, hi, n`` and the sample standard deviation ``s``.

    The variance is ``(n S2 - S1^2) / (n (n - 1))`` with ``S1 = sum w v`` and
    ``S2 = sum w v^2``; for integer values the sums are exact 38-digit
    decimals, so there is no cancellation error.
    """
    v = F.col("_v").cast("decimal(38,0)")
    w = F.col("_w").cast("decimal(38,0)")
    sums = weights.agg(
        F.min("_v").alias("lo"),
        F.max("_v").alias("hi"),
        F.sum("_w").alias("n"),
        F.sum(w * v).alias("s1"),
        F.sum(w * v * v).alias("s2"),
    )
    n = F.col("n")
    var = (n.cast("decimal(38,0)") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double") / (
        n.cast("double") * (n - 1).cast("double")
    )
    return sums.select("lo", "hi", "n", F.sqrt(var).alias("s"))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """``bins`` equal-width bins of an integer column from the minimum to the maximum of ``value``.

    Bin ``b`` covers ``[lo + b w, lo + (b + 1) w)``, the last bin also holds
    the maximum; if all values are equal the range is widened by 0.5 on each
    side. Integer values are binned with exact integer arithmetic, so a
    value on a bin edge always lands in the upper bin. Empty bins are kept
    with count 0; no rows come out for empty input. Output:
    ``bin int, bin_start double, bin_end double, n bigint``.
    """
    weights = value_weights(df, value)
    stats = _stats(weights)
    lo, hi, n = (stats.select(c).scalar() for c in ("lo", "hi", "n"))
    # Doubled coordinates keep the widened constant case on integers:
    # the range becomes [2 lo - 1, 2 hi + 1].
    lo2 = F.when(lo == hi, lo * 2 - 1).otherwise(lo * 2).cast("long")
    span2 = F.when(lo == hi, F.lit(2)).otherwise((hi - lo) * 2).cast("long")
    scaled = ((F.col("_v") * 2).cast("long") - lo2) * F.lit(bins)
    whole = ((scaled - F.pmod(scaled, span2)) / span2).cast("int")
    counts = (
        weights.select(F.least(whole, F.lit(bins - 1)).alias("bin"), "_w")
        .groupBy("bin")
        .agg(F.sum("_w").alias("n"))
    )
    start = F.when(lo == hi, lo - 0.5).otherwise(lo.cast("double"))
    width = F.when(lo == hi, F.lit(1.0)).otherwise((hi - lo).cast("double")) / bins
    grid = (
        df.sparkSession.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .filter(n > 0)
        .select(
            "bin",
            (start + F.col("bin") * width).alias("bin_start"),
            (start + (F.col("bin") + 1) * width).alias("bin_end"),
        )
    )
    # Both sides hold at most ``bins`` rows.
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        "bin_start",
        "bin_end",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def gaussian_density(
    df: DataFrame, value: str, points: int = 200, bins: int = 50
) -> DataFrame:
    """Gaussian kernel density of an integer column on ``points`` evenly
    spaced x.

    Bandwidth ``h = s * n^(-1/5)`` with ``s`` the sample standard deviation;
    the grid runs from the minimum to the maximum inclusive. Values are first
    reduced to (distinct value, multiplicity); each distinct value then adds
    its weighted kernel at every grid point and the sums are pre-aggregated
    per task, so the work is ``points`` per distinct value. ``scaled`` is
    ``density * n * w`` with ``w`` the width of an
    :func:`equal_width_histogram` bin. No rows for n < 2 or s = 0. Output:
    ``point int, x double, density double, scaled double``.
    """
    weights = value_weights(df, value)
    stats = _stats(weights)
    stats = stats.select(
        "lo",
        "n",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        ((F.col("hi") - F.col("lo")).cast("double") / F.lit(points - 1)).alias("step"),
        ((F.col("hi") - F.col("lo")).cast("double") / F.lit(bins)).alias("width"),
        ((F.col("n") >= 2) & (F.col("hi") > F.col("lo"))).alias("ok"),
    )
    lo, n, h, step, width, ok = (
        stats.select(c).scalar() for c in ("lo", "n", "h", "step", "width", "ok")
    )
    x = lo.cast("double") + F.col("point") * step
    z = (x - F.col("_v")) / h
    sums = (
        weights.filter(ok)
        .select("_v", "_w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .groupBy("point")
        .agg(F.sum(F.col("_w") * F.exp(-(z * z) / 2)).alias("_k"))
    )
    density = F.col("_k") / (n * h * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        density.alias("density"),
        (density * n * width).alias("scaled"),
    )


def approx_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles: one row ``(p, <value>)`` per probability.

    Each answer is an input value whose rank is within ``n / accuracy`` of
    ``p n``. The sketch is built per task and merged, so no task sees all
    values.
    """
    probs = [float(p) for p in probabilities]
    qs = df.agg(
        F.percentile_approx(value, F.array(*[F.lit(p) for p in probs]), accuracy).alias("q")
    )
    return qs.select(F.posexplode("q").alias("i", "v")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("v").alias(value),
    )

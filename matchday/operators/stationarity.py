"""Augmented Dickey-Fuller test of each column as one pooled series.

The regression of the difference ``dy(t)`` on a constant, the previous
level ``y(t-1)`` and ``p`` lagged differences is built from aggregates:

1. every non-null value gets its position in the series; positions come
   from per-(column, season, date) counts and a rank inside each day, so
   no window ever holds a whole series;
2. the series is cut into blocks of positions. A block also gets the few values
   before it that its lags reach back to, so hardly any value is copied. Each
   block adds up the products of its regressors, and blocks are summed
   (``Summarizer``, with map-side partial sums) to one small matrix per column;
3. every candidate lag count is a leading part of that matrix, over the rows
   that all of them have. The best by ``N ln(SSR/N) + 2(p + 2)`` is refitted on
   every row it allows, which are a few more at the start of the series.

The p-value uses MacKinnon's (1994) response surface for the constant-only
case. Values are centred per column first; that leaves the statistic
unchanged and keeps the sums well conditioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import materialize

ORDER = ("season", "date", "stage", "match_api_id")
SIGNIFICANCE = 0.05
# Positions whose products are added up together.
BLOCK = 1 << 14
# MacKinnon (1994) response surface, one series with a constant: the
# statistic range, the switch point, and polynomial coefficients in rising
# powers for the small-p and large-p branches.
TAU_MIN, TAU_MAX, TAU_STAR = -18.83, 2.74, -1.61
SMALL_P = (2.1659, 1.4412, 0.038269)
LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

RESULT_SCHEMA = "feature string, n bigint, lags int, adf_stat double, p_value double, is_stationary boolean"


def max_lags(n: int) -> int:
    """Largest lag count tried: ``min(ceil(12 (n/100)^0.25), n // 2 - 2)``."""
    return min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)


def mackinnon_p(tau: float) -> float:
    if tau > TAU_MAX:
        return 1.0
    if tau < TAU_MIN:
        return 0.0
    coef = SMALL_P if tau <= TAU_STAR else LARGE_P
    z = sum(c * tau ** i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def positioned(features: DataFrame, columns: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """(feature, pos, value): the non-null values of each column numbered 0.. in ``order``."""
    first, second, *rest = order
    long = features.select(*order, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        list(order), list(columns), "feature", "value")
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    day = ["feature", first, second]
    sizes = long.groupBy(*day).agg(F.count(F.lit(1)).alias("_n"))
    # One row per column and day: the calendar bounds this table.
    before = Window.partitionBy("feature").orderBy(first, second).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*day, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = long.withColumn("_r", F.row_number().over(Window.partitionBy(*day).orderBy(*rest)) - 1)
    return ranked.join(offsets, day).select("feature", (F.col("_off") + F.col("_r")).alias("pos"), "value")


def _products(block: pa.Table) -> pa.Table:
    """The summed outer products of [1, y(t-1), dy(t-1) .. dy(t-pmax), dy(t)] over a block's positions."""
    pmax = block["pmax"][0].as_py()
    y = block["y"].to_numpy()[np.argsort(block["pos"].to_numpy())]
    z = _regressors(y, pmax)
    return pa.table({"feature": block["feature"].slice(0, 1), "N": pa.array([len(z)], pa.int64()), "xx": pa.array([(z.T @ z).ravel()], pa.list_(pa.float64()))})


def _regressors(y: np.ndarray, p: int) -> np.ndarray:
    """A row for every position that has ``p`` lagged differences."""
    if len(y) < p + 2:
        return np.zeros((0, p + 3))
    lags = np.lib.stride_tricks.sliding_window_view(np.diff(y), p + 1)[:, ::-1]
    return np.column_stack((np.ones(len(lags)), y[p : len(y) - 1], lags[:, 1:], lags[:, 0]))


def _cross_products(values: DataFrame, plan: DataFrame) -> DataFrame:
    """(feature, N, xx): the products of all positions from ``pmax + 1`` on, with one row per column."""
    block, inside = F.floor(F.col("pos") / BLOCK), F.pmod("pos", F.lit(BLOCK))
    # The last values of a block are also what the next one reaches back to.
    blocks = F.when(inside >= BLOCK - F.col("pmax") - 1, F.array(block, block + 1)).otherwise(F.array(block))
    placed = values.join(F.broadcast(plan), "feature").select("feature", "pos", (F.col("value") - F.col("mean")).alias("y"), "pmax", F.explode(blocks).alias("block"))
    sums = placed.groupBy("feature", "block").applyInArrow(_products, "feature string, N long, xx array<double>")
    return sums.groupBy("feature").agg(F.sum("N").alias("N"), Summarizer.sum(array_to_vector("xx")).alias("xx")).select(
        "feature", "N", vector_to_array("xx").alias("xx"))


def _ols(xx: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Coefficients, SSR and inverse Gram matrix of the regression of the last column on the others."""
    inverse = np.linalg.inv(xx[:-1, :-1])
    coefficients = inverse @ xx[:-1, -1]
    return coefficients, float(xx[-1, -1] - coefficients @ xx[:-1, -1]), inverse


def _best_lags(xx: np.ndarray, n: int) -> int | None:
    best = None
    for p in range(len(xx) - 2):
        columns = [*range(p + 2), len(xx) - 1]
        try:
            ssr = _ols(xx[np.ix_(columns, columns)])[1]
        except np.linalg.LinAlgError:
            continue
        if ssr > 0:
            aic = n * math.log(ssr / n) + 2 * (p + 2)
            best = min(best or (aic, p), (aic, p))
    return None if best is None else best[1]


def _tested(pdf: pd.DataFrame) -> pd.DataFrame:
    """Lag count, statistic and p-value of a column from its summed products and its first values."""
    out = []
    for row in pdf.itertuples(index=False):
        k = round(math.sqrt(len(row.xx)))
        xx, n, pmax = np.asarray(row.xx, float).reshape(k, k), int(row.N), k - 3
        p, stat = _best_lags(xx, n) if n else None, None
        if p is not None:
            columns = [*range(p + 2), k - 1]
            # Positions that a shorter lag allows and the longest one doesn't.
            more = _regressors(np.asarray(row.head, float), p)[: pmax - p]
            xx, n = xx[np.ix_(columns, columns)] + more.T @ more, n + pmax - p
            if n > p + 2:
                try:
                    coefficients, ssr, inverse = _ols(xx)
                    variance = ssr / (n - (p + 2)) * inverse[1, 1]
                    stat = float(coefficients[1] / math.sqrt(variance)) if ssr > 0 and variance > 0 else None
                except np.linalg.LinAlgError:
                    pass
        out.append((row.feature, p, stat, None if stat is None else mackinnon_p(stat)))
    return pd.DataFrame(out, columns=["feature", "lags", "adf_stat", "p_value"]).astype({"lags": "Int32"})


def adf_test(features: DataFrame, columns: Sequence[str], order: Sequence[str] = ORDER,
             significance: float = SIGNIFICANCE) -> DataFrame:
    """(feature, n, lags, adf_stat, p_value, is_stationary) per column; nulls for constant or short series."""
    spark = features.sparkSession
    values = materialize(positioned(features, columns, order))
    stats = values.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                                          F.min("value").alias("lo"), F.max("value").alias("hi"))
    pmax = F.least(F.ceil(F.lit(12.0) * F.pow(F.col("n") / 100.0, 0.25)).cast("int"),
                   (F.col("n") / 2).cast("int") - 2)
    # One row per column: bounded by the column list.
    plan = materialize(stats.select("feature", "n", "mean", pmax.alias("pmax"), (F.col("lo") < F.col("hi")).alias("varies")))
    usable = plan.filter((F.col("pmax") >= 0) & F.col("varies")).select("feature", "mean", "pmax")
    start = values.join(F.broadcast(usable), "feature").where(F.col("pos") <= F.col("pmax"))
    start = start.groupBy("feature").agg(F.sort_array(F.collect_list(F.struct("pos", (F.col("value") - F.col("mean")).alias("y"))))["y"].alias("head"))
    tested = _cross_products(values, usable).join(start, "feature").groupBy("feature").applyInPandas(
        _tested, "feature string, lags int, adf_stat double, p_value double")
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    out = names.join(plan.select("feature", "n"), "feature", "left").join(tested, "feature", "left")
    out = out.withColumn("lags", F.when(F.col("adf_stat").isNotNull(), F.col("lags")))
    return out.select("feature", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.col("lags").cast("int"), "adf_stat", "p_value",
                      (F.col("p_value") < F.lit(significance)).alias("is_stationary"))

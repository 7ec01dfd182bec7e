"""Per-fold preprocessing: outlier fences, masking, median and mode fills, one-hot indicators.

Every statistic is fitted on a fold's training rows only and applied to all
of that fold's rows. All folds are fitted together: feature rows are turned
into long (fold, match, feature, value) rows and every statistic is one
aggregation grouped by (fold, feature). The fitted tables have one row per
fold and feature (and category), so they stay small however many matches
there are; those are the only tables broadcast back.

Columns take one of three routes, decided by type:

* numeric columns are masked outside their fences and filled with the
  median of the masked training values;
* boolean columns skip the fences, then are filled like numerics (as 0/1);
* the named categorical columns are filled with their most frequent
  training value and one-hot encoded. A boolean can be both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.quantiles import approx_percentiles, exact_percentiles

FENCE_MULTIPLIER = 1.5
TRAIN = "train"
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


@dataclass(frozen=True)
class Routes:
    """Predictor columns by route; ``categorical`` may repeat a boolean."""

    masked: tuple[str, ...]
    passthrough: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.masked + self.passthrough


def routes(schema: T.StructType, predictors: Sequence[str], categorical: Sequence[str]) -> Routes:
    types = {f.name: f.dataType for f in schema.fields}
    missing = [c for c in [*predictors, *categorical] if c not in types]
    if missing:
        raise ValueError(f"predictors missing from the input: {missing}")
    masked = tuple(c for c in predictors if isinstance(types[c], _NUMERIC))
    passthrough = tuple(c for c in predictors if isinstance(types[c], T.BooleanType))
    return Routes(masked, passthrough, tuple(categorical))


def _double(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def numeric_long(features: DataFrame, columns: Sequence[str], key: str = "match_api_id") -> DataFrame:
    """(key, feature, value double) for every row and column; NaN becomes null."""
    if not columns:
        raise ValueError("no numeric columns")
    wide = features.select(key, *[_double(c).alias(c) for c in columns])
    return wide.unpivot(key, list(columns), "feature", "value")


def categorical_long(features: DataFrame, columns: Sequence[str], key: str = "match_api_id") -> DataFrame:
    """(key, feature, value string); booleans read ``true`` or ``false``."""
    wide = features.select(key, *[F.col(c).cast("string").alias(c) for c in columns])
    return wide.unpivot(key, list(columns), "feature", "value")


def by_fold(long: DataFrame, splits: DataFrame, key: str = "match_api_id") -> DataFrame:
    """Attach each fold's role to the long rows: one row per fold, match and feature."""
    return splits.select("split_id", key, "role").join(long, key)


def _train(long: DataFrame) -> DataFrame:
    return long.filter(F.col("role") == TRAIN)


def outlier_bounds(fold_long: DataFrame, k: float = FENCE_MULTIPLIER, exact: bool = True) -> DataFrame:
    """(split_id, feature, lower, upper): fences ``p10 - k r`` and ``p90 + k r`` with ``r = p90 - p10``.

    Fitted on training rows; a feature with no training value gets null fences.
    """
    train = _train(fold_long)
    pct = (exact_percentiles if exact else approx_percentiles)(train, ["split_id", "feature"], "value",
                                                                [0.1, 0.9])
    r = F.col("p90") - F.col("p10")
    fences = pct.select("split_id", "feature", (F.col("p10") - F.lit(k) * r).alias("lower"),
                        (F.col("p90") + F.lit(k) * r).alias("upper"))
    pairs = train.select("split_id", "feature").distinct()
    return pairs.join(fences, ["split_id", "feature"], "left")


def outlier_mask(fold_long: DataFrame, bounds: DataFrame) -> DataFrame:
    """Null every value outside its fold's fences; features without fences pass untouched.

    The fence table has one row per fold and feature, so it is broadcast.
    """
    b = F.broadcast(bounds.select("split_id", "feature", "lower", "upper", F.lit(True).alias("_fenced")))
    joined = fold_long.join(b, ["split_id", "feature"], "left")
    v = F.col("value")
    inside = (v >= F.col("lower")) & (v <= F.col("upper"))
    value = F.when(F.col("_fenced").isNull(), v).when(inside, v)
    return joined.select("split_id", "match_api_id", "role", "feature", value.alias("value"))


def medians(masked: DataFrame) -> DataFrame:
    """(split_id, feature, median) of the non-null training values; empty features are absent."""
    pct = exact_percentiles(_train(masked), ["split_id", "feature"], "value", [0.5])
    return pct.select("split_id", "feature", F.col("p50").alias("median"))


def median_impute(masked: DataFrame, fitted: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the fold's training median, ``fitted`` if given; features with no training value are dropped."""
    med = F.broadcast(fitted if fitted is not None else medians(masked))
    return masked.join(med, ["split_id", "feature"]).select(
        "split_id", "match_api_id", "role", "feature",
        F.coalesce(F.col("value"), F.col("median")).alias("value"))


def modes(fold_long: DataFrame) -> DataFrame:
    """(split_id, feature, mode): most frequent training value, the smallest text on a tie."""
    return most_frequent(_train(fold_long).filter(F.col("value").isNotNull())
                         .groupBy("split_id", "feature", "value").agg(F.count(F.lit(1)).alias("n")))


def most_frequent(counts: DataFrame) -> DataFrame:
    """(split_id, feature, mode) from (split_id, feature, value, n)."""
    return counts.groupBy("split_id", "feature").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("n"), F.col("value").alias("v"))).alias("mode"))


def mode_impute(fold_long: DataFrame) -> DataFrame:
    """Fill categorical nulls with the fold's training mode."""
    m = F.broadcast(modes(fold_long))
    return fold_long.join(m, ["split_id", "feature"], "left").select(
        "split_id", "match_api_id", "role", "feature",
        F.coalesce(F.col("value"), F.col("mode")).alias("value"))


def categories(filled: DataFrame) -> DataFrame:
    """(split_id, feature, category): the distinct non-null training values."""
    return (_train(filled).filter(F.col("value").isNotNull())
            .select("split_id", "feature", F.col("value").alias("category")).distinct())


def one_hot(filled: DataFrame) -> DataFrame:
    """One row per fold, match, feature and training category with a 0/1 indicator.

    A value never seen in training gives 0 for every category. The category
    table holds the few values of the categorical columns per fold.
    """
    cats = F.broadcast(categories(filled))
    joined = filled.join(cats, ["split_id", "feature"])
    hit = F.coalesce((F.col("value") == F.col("category")).cast("int"), F.lit(0))
    return joined.select("split_id", "match_api_id", "role", "feature", "category", hit.alias("indicator"))

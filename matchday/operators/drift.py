"""How far test rows have moved from the rows a model was trained on, for every fold and predictor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.operators import nested as N
from matchday.operators import preprocess as P
from matchday.operators.splits import TEST


def _null_counts(features: DataFrame, predictors: Sequence[str], key: str) -> DataFrame:
    """(key, feature, missing): 1 where a predictor is null or not a number."""
    missing = [(F.isnan(c) | F.col(c).isNull() if dict(features.dtypes)[c] == "double" else F.col(c).isNull()).cast("int").alias(c) for c in predictors]
    return features.select(key, *missing).unpivot(key, list(predictors), "feature", "missing")


def _category_distances(long: DataFrame, splits: DataFrame, key: str) -> DataFrame:
    """Half the sum, over all categories, of the absolute differences between their shares."""
    train = N.category_counts(long, splits, key).withColumnRenamed("n", "trained")
    tests = N.tested_rows(long, splits, key).where(F.col("value").isNotNull()).groupBy("split_id", "feature", "value").agg(F.count("*").alias("tested"))
    both = train.join(tests, ["split_id", "feature", "value"], "full").na.fill(0, ["trained", "tested"])
    totals = both.groupBy("split_id", "feature").agg(F.sum("trained").alias("all_trained"), F.sum("tested").alias("all_tested"))
    apart = F.abs(F.try_divide("trained", "all_trained") - F.try_divide("tested", "all_tested"))
    return both.join(totals, ["split_id", "feature"]).groupBy("split_id", "feature").agg((F.sum(apart) / 2).alias("distance"))


def drift(features: DataFrame, splits: DataFrame, predictors: Sequence[str], categorical: Sequence[str],
          key: str = "match_api_id") -> DataFrame:
    """(split_id, feature, train_null_share, test_null_share, distance) per fold and predictor.

    ``distance`` compares the non-null values. For numbers it is the largest difference between the
    shares of training and of test values up to x, over all x; for categories half the sum of the
    differences between their shares. It lies between 0, for equal distributions, and 1. It is null
    where either side has no value.
    """
    numeric = [c for c in predictors if c not in categorical]
    long = P.numeric_long(features, numeric, key)
    tests = N.tested_rows(long, splits, key).where(F.col("value").isNotNull())
    distances = N.largest_distances(N.nested_values(long, splits, numeric, key), tests)
    distances = distances.unionByName(_category_distances(P.categorical_long(features, categorical, key), splits, key))

    missing = _null_counts(features, predictors, key)

    def shares(counts: DataFrame, name: str) -> DataFrame:
        share: Column = F.col("missing") / F.col("rows")
        return counts.select("split_id", "feature", share.alias(name))

    sums = F.sum("missing").alias("missing"), F.count("*").alias("rows")
    trained = missing.join(N.first_folds(splits, key), key).groupBy("feature", "first").agg(*sums)
    tested = splits.where(F.col("role") == TEST).select("split_id", key).join(missing, key).groupBy("split_id", "feature").agg(*sums)
    return (shares(N.per_fold(trained, splits, ["feature"], ["missing", "rows"]), "train_null_share")
            .join(shares(tested, "test_null_share"), ["split_id", "feature"], "full")
            .join(distances, ["split_id", "feature"], "left"))

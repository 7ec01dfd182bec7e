"""Statistics of growing training sets: every fold's percentiles and distances from one copy of the rows.

Walk-forward training sets are nested: what one fold trains on, all later folds train on too. So a
match only needs to know the first fold that uses it. Values are counted once per feature, value and
first fold, and a fold's distribution is the sum over all first folds up to its own.

A feature's values are cut into buckets of similar size. How many values of each fold lie in and
before a bucket is a small table, one row per feature, bucket and fold; it tells which buckets hold
a wanted rank. Only these are looked at value by value, each in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from matchday.operators.preprocess import FENCE_MULTIPLIER
from matchday.operators.quantiles import BUCKETS, SKETCH_ACCURACY
from matchday.operators.splits import TEST, TRAIN
from matchday.session import materialize


#: Values of a feature in one bucket, about.
BUCKET_VALUES = 1 << 20


@dataclass(frozen=True)
class NestedValues:
    """The training values of all folds.

    ``entries``: (feature, bucket, value, first, copies), each value once per first fold.
    ``edges``: (feature, edges), where buckets are cut.
    ``sizes``: (split_id, feature, bucket, before, inside, n), values before and in a bucket and in all.
    ``folds``: (split_id, feature) for every fold and feature.
    """

    entries: DataFrame
    edges: DataFrame
    sizes: DataFrame
    folds: DataFrame


def first_folds(splits: DataFrame, key: str = "match_api_id") -> DataFrame:
    """(key, first): the first fold that trains on each row. Fails unless all later folds do so too."""
    return _first_folds(splits, key)[0]


def _first_folds(splits: DataFrame, key: str) -> tuple[DataFrame, int]:
    """:func:`first_folds` and their number of rows."""
    used = splits.where(F.col("role") == TRAIN).groupBy(key).agg(F.min("split_id").alias("first"), F.count("*").alias("n"))
    last = splits.agg(F.max("split_id").alias("last"))
    found = used.agg(F.count("*").alias("rows"), F.min(F.col("first") + F.col("n") - 1).alias("low"), F.max(F.col("first") + F.col("n") - 1).alias("high"))
    # One row each.
    found = found.crossJoin(F.broadcast(last)).first()
    if found["rows"] and not found["low"] == found["high"] == found["last"]:
        raise ValueError("training sets are not nested: a later fold leaves out rows of an earlier one")
    return used.drop("n"), found["rows"]


def per_fold(counts: DataFrame, splits: DataFrame, group: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Add up the ``names`` of (first, ...) counts for every fold: (split_id, ``group``, ``names``)."""
    ids = splits.select("split_id").distinct()
    known = counts.join(F.broadcast(ids), F.col("first") <= F.col("split_id"))
    return known.groupBy("split_id", *group).agg(*[F.sum(n).alias(n) for n in names])


def category_counts(long: DataFrame, splits: DataFrame, key: str = "match_api_id") -> DataFrame:
    """(split_id, feature, value, n): how often each fold's training rows have each non-null value."""
    counts = long.where(F.col("value").isNotNull()).join(first_folds(splits, key), key).groupBy("feature", "value", "first").agg(F.count("*").alias("n"))
    return per_fold(counts, splits, ["feature", "value"], ["n"])


def _bucket(value: str = "value") -> Column:
    return F.size(F.filter("edges", lambda e: e < F.col(value)))


def _before(counts: DataFrame) -> DataFrame:
    """Add ``before`` and ``n`` to (split_id, feature, bucket, inside); these tables don't grow with the matches."""
    whole = Window.partitionBy("split_id", "feature")
    earlier = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumns({"before": F.coalesce(F.sum("inside").over(earlier), F.lit(0)), "n": F.sum("inside").over(whole)})


def nested_values(long: DataFrame, splits: DataFrame, features: Sequence[str], key: str = "match_api_id", buckets: int | None = None) -> NestedValues:
    """Count the (key, feature, value) rows of ``long`` under the first fold that trains on them.

    The number of ``buckets`` follows the number of rows, so that each stays small enough for a task.
    """
    if buckets is None:
        buckets = max(BUCKETS, splits.select(key).distinct().count() // BUCKET_VALUES)
    counted = (long.where(F.col("value").isNotNull() & F.col("feature").isin(*features)).join(first_folds(splits, key), key)
               .groupBy("feature", "value", "first").agg(F.count("*").alias("copies")))
    cuts = [i / buckets for i in range(1, buckets)]
    # Sketches that are merged again can differ, which would move values to other buckets; so they are made once.
    edges = materialize(counted.groupBy("feature").agg(F.percentile_approx("value", cuts, SKETCH_ACCURACY).alias("edges")))
    entries = materialize(counted.join(F.broadcast(edges), "feature").select("feature", _bucket().alias("bucket"), "value", "first", "copies"))
    inside = entries.groupBy("feature", "bucket", "first").agg(F.sum("copies").alias("inside"))
    inside = per_fold(inside, splits, ["feature", "bucket"], ["inside"])
    folds = splits.select("split_id").distinct().select("split_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    return NestedValues(entries, edges, materialize(_before(inside)), folds)


def _of_fold(entries: pa.Table, split_id: int) -> tuple[np.ndarray, np.ndarray]:
    """A bucket's values in order, and how many of the fold's values lie up to each."""
    values = entries["value"].to_numpy()
    order = np.argsort(values)
    copies = np.where(entries["first"].to_numpy() <= split_id, entries["copies"].to_numpy(), 0)
    return values[order], np.cumsum(copies[order])


def _by_bucket(values: NestedValues, wanted: DataFrame) -> PandasCogroupedOps:
    """The entries of the buckets that rows of ``wanted`` are in, beside these rows."""
    needed = wanted.select("feature", "bucket").distinct()
    # Both sides may stem from the same rows, so each column gets an identity of its own.
    entries = values.entries.join(needed, ["feature", "bucket"], "left_semi").select(
        F.col("feature").alias("of"), F.col("bucket").alias("in"), *[F.col(c).alias(c) for c in ("value", "first", "copies")])
    return entries.groupBy("of", "in").cogroup(wanted.groupBy("feature", "bucket"))


def _located(entries: pa.Table, wanted: pa.Table) -> pa.Table:
    found = []
    for split_id, place in zip(wanted["split_id"].to_pylist(), wanted["place"].to_pylist()):
        values, up_to = _of_fold(entries, split_id)
        found.append(float(values[np.searchsorted(up_to, place, "right")]))
    return pa.table({"split_id": wanted["split_id"], "feature": wanted["feature"], "name": wanted["name"], "value": pa.array(found, pa.float64())})


def at_ranks(values: NestedValues, ranks: DataFrame) -> DataFrame:
    """(split_id, feature, name, value): the value at each (split_id, feature, name, rank), counted from 0."""
    place = (F.col("rank") - F.col("before")).alias("place")
    wanted = ranks.join(values.sizes.drop("n"), ["split_id", "feature"]).where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("inside")))
    wanted = wanted.select("split_id", "feature", "bucket", "name", place)
    return _by_bucket(values, wanted).applyInArrow(_located, "split_id int, feature string, name string, value double")


def _between(values: NestedValues, places: DataFrame) -> DataFrame:
    """(split_id, feature, name, value) at fractional ranks, by linear interpolation between neighbours."""
    low = F.floor("at")
    ends = places.select("split_id", "feature", "name", (F.col("at") - low).alias("part"), F.explode(F.array(
        F.struct(F.lit("low").alias("end"), low.alias("rank")), F.struct(F.lit("high").alias("end"), F.ceil("at").alias("rank")))).alias("x"))
    ends = ends.select("split_id", "feature", "part", "name", "x.*")
    found = at_ranks(values, ends.select("split_id", "feature", F.concat_ws("|", "name", "end").alias("name"), "rank"))
    ends = ends.withColumn("label", F.concat_ws("|", "name", "end")).join(found.withColumnRenamed("name", "label"), ["split_id", "feature", "label"])
    both = ends.groupBy("split_id", "feature", "name").agg(
        F.max("part").alias("part"), *[F.max(F.when(F.col("end") == e, F.col("value"))).alias(e) for e in ("low", "high")])
    return both.select("split_id", "feature", "name", (F.col("low") + F.col("part") * (F.col("high") - F.col("low"))).alias("value"))


def fences(values: NestedValues, features: Sequence[str], k: float = FENCE_MULTIPLIER) -> DataFrame:
    """(split_id, feature, lower, upper): ``p10 - k r`` and ``p90 + k r`` with ``r = p90 - p10``, as in :mod:`~matchday.operators.preprocess`."""
    totals = values.sizes.where(F.col("feature").isin(*features)).select("split_id", "feature", "n").distinct()
    places = totals.select("split_id", "feature", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), ((F.col("n") - 1) * F.lit(p)).alias("at")) for name, p in (("p10", 0.1), ("p90", 0.9))])).alias("x"))
    found = _between(values, places.select("split_id", "feature", "x.*"))
    p10, p90 = (F.max(F.when(F.col("name") == p, F.col("value"))) for p in ("p10", "p90"))
    found = found.groupBy("split_id", "feature").agg((p10 - k * (p90 - p10)).alias("lower"), (p90 + k * (p90 - p10)).alias("upper"))
    return values.folds.where(F.col("feature").isin(*features)).join(found, ["split_id", "feature"], "left")


def masked_medians(values: NestedValues, bounds: DataFrame) -> DataFrame:
    """(split_id, feature, median) of each fold's values inside its fences; features without fences count whole.

    Fences only cut off the ends of the order, so the median is found by its rank among all values.
    """
    # Values outside of any fold's fences are few; only they are compared with every fold's.
    tightest = bounds.groupBy("feature").agg(F.max("lower").alias("low"), F.min("upper").alias("high"))
    outside = values.entries.join(F.broadcast(tightest), "feature").where("value < low OR value > high")
    cut = outside.join(F.broadcast(bounds), "feature").where("first <= split_id").groupBy("split_id", "feature").agg(
        *[F.coalesce(F.sum(F.when(F.expr(f"value {side}"), F.col("copies"))), F.lit(0)).alias(name) for name, side in (("below", "< lower"), ("above", "> upper"))])
    totals = values.sizes.select("split_id", "feature", "n").distinct().join(cut, ["split_id", "feature"], "left").na.fill(0, ["below", "above"])
    kept = totals.where("n > below + above")
    places = kept.select("split_id", "feature", F.lit("median").alias("name"), (F.col("below") + (F.col("n") - F.col("below") - F.col("above") - 1) / 2).alias("at"))
    return _between(values, places).select("split_id", "feature", F.col("value").alias("median"))


def fitted_ranges(long: DataFrame, splits: DataFrame, features: Sequence[str], masked: Sequence[str], key: str = "match_api_id", task_rows: int = BUCKET_VALUES) -> DataFrame:
    """(split_id, feature, lower, upper, median): :func:`fences` of the ``masked`` features and :func:`masked_medians` of all.

    Up to ``task_rows`` matches, a feature's values are sorted once in a task, which reads off the numbers of
    all folds. Beyond, they are found bucket by bucket.
    """
    first, rows = _first_folds(splits, key)
    if rows > task_rows:
        values = nested_values(long, splits, features, key)
        bounds = materialize(fences(values, masked))
        return bounds.join(masked_medians(values, bounds), ["split_id", "feature"], "full")
    # One row per fold.
    folds = sorted(r["split_id"] for r in splits.select("split_id").distinct().collect())

    def fit(entries: pa.Table) -> pa.Table:
        feature, values = entries["feature"][0].as_py(), entries["value"].to_numpy()
        order = np.argsort(values)
        values, since, out = values[order], entries["first"].to_numpy()[order], []
        for fold in folds:
            own, lower, upper = values[since <= fold], None, None
            if len(own) and feature in masked:
                p10, p90 = (_at(own, (len(own) - 1) * p) for p in (0.1, 0.9))
                lower, upper = p10 - FENCE_MULTIPLIER * (p90 - p10), p90 + FENCE_MULTIPLIER * (p90 - p10)
                own = own[np.searchsorted(own, lower, "left"):np.searchsorted(own, upper, "right")]
            out.append((fold, feature, lower, upper, _at(own, (len(own) - 1) / 2) if len(own) else None))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.string(), *[pa.float64()] * 3))], ["split_id", "feature", "lower", "upper", "median"])

    entries = long.where(F.col("value").isNotNull() & F.col("feature").isin(*features)).join(first, key).select("feature", "value", "first")
    return entries.groupBy("feature").applyInArrow(fit, "split_id int, feature string, lower double, upper double, median double")


def _at(values: np.ndarray, rank: float) -> float:
    """The value at a fractional rank of sorted ``values``, by linear interpolation between neighbours."""
    low, high = float(values[math.floor(rank)]), float(values[math.ceil(rank)])
    return low + (rank - math.floor(rank)) * (high - low)


def _distances(entries: pa.Table, tests: pa.Table) -> pa.Table:
    """The largest distance between both distributions at the test values of a bucket, per fold."""
    out, splits = [], tests["split_id"].to_numpy()
    columns = {c: tests[c].to_numpy() for c in ("value", "copies", "train_before", "train_n", "before", "n")}
    for split_id in np.unique(splits):
        own = {c: v[splits == split_id] for c, v in columns.items()}
        order = np.argsort(own["value"])
        at, copies = own["value"][order], own["copies"][order]
        values, up_to = _of_fold(entries, split_id)
        up_to = np.append(0, up_to) + own["train_before"][0]
        tested = np.cumsum(copies) + own["before"][0]
        upon = np.abs(up_to[np.searchsorted(values, at, "right")] / own["train_n"][0] - tested / own["n"][0])
        ahead = np.abs(up_to[np.searchsorted(values, at, "left")] / own["train_n"][0] - (tested - copies) / own["n"][0])
        out.append((int(split_id), tests["feature"][0].as_py(), float(max(upon.max(), ahead.max()))))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.string(), pa.float64()))], ["split_id", "feature", "distance"])


def largest_distances(values: NestedValues, tests: DataFrame) -> DataFrame:
    """(split_id, feature, distance) between the distributions of each fold's training values and its ``tests``.

    That is the largest difference, over all x, between the shares of values up to x. The share of
    training values only grows between two test values, so it suffices to look at each test value
    and right before it. ``tests``: (split_id, feature, value) without nulls; few rows, as every match
    is tested in one fold.
    """
    tests = tests.groupBy("split_id", "feature", "value").agg(F.count("*").alias("copies")).join(F.broadcast(values.edges), "feature")
    tests = materialize(tests.select("split_id", "feature", _bucket().alias("bucket"), "value", "copies"))
    test_sizes = _before(tests.groupBy("split_id", "feature", "bucket").agg(F.sum("copies").alias("inside"))).drop("inside")
    # A fold may have no training values in a test value's bucket, but in those before it.
    whole = Window.partitionBy("split_id", "feature").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    train = values.sizes.select("split_id", "feature", "bucket", F.col("inside").alias("train_inside"))
    sizes = test_sizes.join(train, ["split_id", "feature", "bucket"], "full").withColumn("train_before", F.coalesce(F.sum("train_inside").over(whole), F.lit(0)))
    totals = values.sizes.groupBy("split_id", "feature").agg(F.max("n").alias("train_n"))
    sizes = sizes.where("n IS NOT NULL").join(totals, ["split_id", "feature"]).drop("train_inside")
    placed = tests.join(sizes, ["split_id", "feature", "bucket"])
    wanted = placed.select("split_id", "feature", "bucket", "value", "copies", "train_before", "train_n", "before", "n")
    found = _by_bucket(values, wanted).applyInArrow(_distances, "split_id int, feature string, distance double")
    return found.groupBy("split_id", "feature").agg(F.max("distance").alias("distance"))


def tested_rows(long: DataFrame, splits: DataFrame, key: str = "match_api_id") -> DataFrame:
    """(split_id, feature, value) of each fold's test rows."""
    return splits.where(F.col("role") == TEST).select("split_id", key).join(long, key).select("split_id", "feature", "value")

"""Exact and approximate percentiles per group, with linear interpolation.

Spark's ``percentile`` and ``median`` keep every distinct value of a group
in one task's memory, which a large group cannot afford. The exact form
here never does:

1. values are pre-aggregated to (group, value, copies), so a value repeated
   by a third of the rows is a single row;
2. an approximate quantile sketch per group cuts the distinct values into
   buckets of similar size, and bucket sizes give each bucket's first rank;
3. only the buckets that hold a wanted rank are ranked value by value.

The percentile at probability ``p`` of ``n`` sorted values is
``x[lo] + (h - lo) * (x[lo + 1] - x[lo])`` with ``h = (n - 1) p`` and
``lo = floor(h)``, the default of most data frame libraries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import materialize

# Buckets per group for the exact form; each bucket holds about 1/BUCKETS of
# a group's distinct values.
BUCKETS = 128
SKETCH_ACCURACY = 10_000


def _clean(df: DataFrame, value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.withColumn(value, F.when(~F.isnan(v), v)).filter(F.col(value).isNotNull())


def _prob_name(p: float) -> str:
    return f"p{round(p * 100, 6):g}".replace(".", "_")


def exact_percentiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
                      buckets: int = BUCKETS) -> DataFrame:
    """One row per group with non-null values: ``group``, ``n`` and one column per probability.

    Columns are named ``p10``, ``p50``, ``p90`` and so on. NaN counts as null.
    """
    group = list(group)
    counted = _clean(df, value).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    # Bucket edges from a sketch over the distinct values: memory per group is fixed.
    cuts = [i / buckets for i in range(1, buckets)]
    edges = counted.groupBy(*group).agg(
        F.percentile_approx(value, cuts, SKETCH_ACCURACY).alias("_edges"))
    # One row per group; the planner broadcasts it only when the groups are few.
    # Sketches that are merged again can differ, which would move values to other buckets; so they are cut once.
    bucketed = materialize(counted.join(edges, group).withColumn(
        "_b", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges"))
    sizes = bucketed.groupBy(*group, "_b").agg(F.sum("_c").alias("_bn"))
    w_group = Window.partitionBy(*group)
    w_before = w_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(*group, "_b", "_bn",
                         F.coalesce(F.sum("_bn").over(w_before), F.lit(0)).alias("_off"),
                         F.sum("_bn").over(w_group).alias("n"))
    # Wanted ranks: for every probability, the floor and the next rank.
    h = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    wanted = sizes.select(*group, "_b", "_bn", "_off", "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.floor(hh).alias("_lo"), (hh - F.floor(hh)).alias("_frac"))
        for i, hh in enumerate(h)])).alias("_w")).select(*group, "_b", "_bn", "_off", "n", "_w.*")
    wanted = wanted.withColumn("_hi", F.least(F.col("_lo") + 1, F.col("n") - 1))
    ranks = wanted.select(*group, "n", "_i", "_frac", "_b", "_bn", "_off",
                          F.explode(F.array(F.struct(F.lit(0).alias("_side"), F.col("_lo").alias("_r")),
                                            F.struct(F.lit(1).alias("_side"), F.col("_hi").alias("_r"))))
                          .alias("_x")).select(*group, "n", "_i", "_frac", "_b", "_bn", "_off", "_x.*")
    ranks = ranks.filter((F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bn")))
    targets = ranks.select(*group, "_b").distinct()
    # Rank values only inside target buckets: at most two per probability and group.
    w_in = Window.partitionBy(*group, "_b").orderBy(value)
    inside = (bucketed.join(targets, [*group, "_b"], "left_semi")
              .withColumn("_end", F.sum("_c").over(w_in))
              .withColumn("_start", F.col("_end") - F.col("_c")))
    located = ranks.join(inside, [*group, "_b"]).filter(
        (F.col("_r") >= F.col("_off") + F.col("_start")) & (F.col("_r") < F.col("_off") + F.col("_end")))
    per_prob = located.groupBy(*group, "n", "_i").agg(
        F.max("_frac").alias("_frac"),
        F.max(F.when(F.col("_side") == 0, F.col(value))).alias("_xlo"),
        F.max(F.when(F.col("_side") == 1, F.col(value))).alias("_xhi"))
    per_prob = per_prob.withColumn(
        "_q", F.col("_xlo") + F.col("_frac") * (F.col("_xhi") - F.col("_xlo")))
    return per_prob.groupBy(*group, "n").agg(*[
        F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(_prob_name(p)) for i, p in enumerate(probs)])


def approx_percentiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
                       accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Like :func:`exact_percentiles`, from one bounded-memory sketch per group.

    The rank of each returned value is within ``n / accuracy`` of the exact
    rank; values are not interpolated.
    """
    group = list(group)
    out = _clean(df, value).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [float(p) for p in probs], accuracy).alias("_q"))
    return out.select(*group, "n", *[F.col("_q")[i].alias(_prob_name(p)) for i, p in enumerate(probs)])

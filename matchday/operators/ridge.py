"""Additive effects of many items on a number per row, with a penalty on their squares."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.session import materialize

MOST_STEPS = 1000


def additive_effects(entries: DataFrame, targets: DataFrame, penalty: float, tolerance: float = 1e-9) -> DataFrame:
    """(item, effect): the effects that explain the targets best.

    ``entries`` has (row, item, weight), one row per pair, and ``targets`` (row, target), one per row. A target's
    estimate is one constant for all rows plus the weighted effects of its items. The effects minimise the
    sum of squared errors plus ``penalty`` times the sum of squared effects; the constant is free. Every
    effect is within ``tolerance`` of that solution. Rows without items count for the constant only.

    Conjugate gradients: each step is one join of the entries with a number per item and one sum per
    row and per item. Only a few sums reach the driver.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive, or the effects aren't unique")
    size = targets.agg(F.count("*").alias("rows"), F.avg("target").alias("mean")).first()
    rows, mean = size["rows"], size["mean"] or 0.0
    entries = materialize(entries.join(targets.hint("merge"), "row").select("row", "item", F.col("weight").cast("double").alias("weight"), "target"))
    # The free constant equals the mean error, so all products are taken with centred rows: ``net``
    # is an item's weight summed over the rows.
    start = entries.groupBy("item").agg(F.sum("weight").alias("net"), F.sum(F.col("weight") * F.col("target")).alias("r"))
    start = start.withColumn("r", F.col("r") - F.lit(mean) * F.col("net"))
    # The effects grow with the items, so no step may broadcast them. The entries lie by item already.
    entries = materialize(entries.drop("target").repartition("item").sortWithinPartitions("item"))
    state = materialize(start.select("item", "net", F.lit(0.0).alias("effect"), "r", F.col("r").alias("p")))
    first = state.agg(F.sum(F.col("r") * F.col("r")).alias("rr"), F.sum(F.col("net") * F.col("p")).alias("np")).first()
    error, net_p = first["rr"] or 0.0, first["np"] or 0.0
    per_row = Window.partitionBy("row")
    for _ in range(MOST_STEPS):
        # No eigenvalue of the system is below the penalty, which bounds the distance to the solution.
        if math.sqrt(error) <= tolerance * penalty:
            return state.select("item", "effect")
        moved = entries.join(state.select("item", "p").hint("merge"), "item").withColumn("_row", F.sum(F.col("weight") * F.col("p")).over(per_row))
        products = moved.groupBy("item").agg(F.sum(F.col("weight") * F.col("_row")).alias("_sum"))
        q = F.col("_sum") - F.lit(net_p / rows) * F.col("net") + F.lit(float(penalty)) * F.col("p")
        state = materialize(state.join(products.hint("merge"), "item").select(*state.columns, q.alias("q")))
        dots = state.agg(*[F.sum(F.col(a) * F.col(b)).alias(a[0] + b[0]) for a, b in (
            ("r", "r"), ("p", "q"), ("r", "q"), ("q", "q"), ("net", "r"), ("net", "q"), ("net", "p"))]).first()
        step = dots["rr"] / dots["pq"]
        error = max(0.0, dots["rr"] - 2 * step * dots["rq"] + step * step * dots["qq"])
        turn = error / dots["rr"]
        net_p = dots["nr"] - step * dots["nq"] + turn * dots["np"]
        r = F.col("r") - F.lit(step) * F.col("q")
        state = state.select("item", "net", (F.col("effect") + F.lit(step) * F.col("p")).alias("effect"), r.alias("r"),
                             (r + F.lit(turn) * F.col("p")).alias("p"))
    raise RuntimeError(f"no solution within {tolerance} after {MOST_STEPS} steps")

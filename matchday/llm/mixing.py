"""Mixing sources to target weights by weighted fair queueing.

Each source hands in its documents in shuffled order. A document's virtual finish time is the
source's words up to it, divided by the source's target. One global order by that time interleaves
the sources in proportion to their targets, and the mix is what comes before the total budget is
used up. A source whose target exceeds its size hands in its documents again.

Running totals are made in two steps, sums of small stretches and then rows within a stretch, so
that no source's documents meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.storage import written
from matchday.llm.words import word_count

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (3, 1, 2)
#: Size of the mix, as a share of all words.
BUDGET = 1.5
#: How often a document may be taken.
MOST_COPIES = 2
_STRETCH = 5000
_KEYS = 1 << 53


def shuffle_key(columns: list[Column], seed: int = 7) -> Column:
    """A place in the shuffled order, from 0 to 2**53; equal rows share one."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add each source's ``target`` to rows of (source, source_size).

    The budget is shared by weight. No source gets more than ``most_copies`` times its size; what
    it can't use goes to the others by weight, until all of the budget is shared.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(names) - 1) % len(weights) + 1))
    cap = most_copies * F.col("source_size")
    # Sources that reach their cap first come first; the share per weight settles at its highest level.
    by_cap = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, all_rows = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (budget * F.sum("source_size").over(all_rows) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) / (
        F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(earlier), F.lit(0)))
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    return rows.select("source", "source_size", F.least(cap.cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _running_total(rows: DataFrame, group: list[str], stretch: Column, order: list[str], name: str) -> DataFrame:
    """The sum of ``size`` over a group's rows up to each row. Stretches follow the order."""
    rows = rows.withColumn("stretch", stretch)
    sums = rows.groupBy(*group, "stretch").agg(F.sum("size").alias("in_stretch"))
    before = F.sum("in_stretch").over(Window.partitionBy(*group).orderBy("stretch")) - F.col("in_stretch")
    sums = sums.select(*(F.col(c).alias(f"{c}_") for c in group), F.col("stretch").alias("stretch_"), before.alias("before"))
    same = F.col("stretch") == F.col("stretch_")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_"))
    inside = F.sum("size").over(Window.partitionBy(*group, "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(sums, same).withColumn(name, F.col("before") + inside).drop("stretch", "stretch_", "before", *(f"{c}_" for c in group))


def source_cuts(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most_copies: int = MOST_COPIES) -> DataFrame:
    """Per source its size, its target and ``cuts``: for each time round, the last shuffle key that the mix takes.

    ``sized`` has the columns source, key and size, and is read several times.
    """
    units = sized.groupBy("source", "key").agg(F.sum("size").alias("size"))
    sources = written(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units")), "sources")
    targets = source_targets(sources, weights, budget, most_copies)
    shared = targets.join(sources.select(F.col("source").alias("name"), "units"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    shared = written(shared, "targets")
    per_source = shared.withColumnRenamed("source", "name")
    units = units.join(per_source, F.col("source").eqNullSafe(F.col("name"))).drop("name").where("target > 0")
    units = _running_total(units, ["source"], F.floor(F.col("key") / _KEYS * F.ceil(F.col("units") / _STRETCH)), ["key"], "through")

    queue = units.withColumn("round", F.explode(F.array(*map(F.lit, range(most_copies)))))
    # A document counts as finished at its middle: cut there, a source misses its target by half a document at most.
    queue = queue.withColumn("finish", (F.col("round") * F.col("source_size") + F.col("through") - F.col("size") / 2) / F.col("target"))
    totals = sources.agg((F.sum("source_size") * budget).alias("budget"), F.ceil(F.sum("units") / _STRETCH).alias("stretches"))
    total = totals.first()
    queue = _running_total(
        queue.select("source", "key", "round", "size", "finish"), [], F.floor(F.col("finish") * (total.stretches or 1)), ["finish", "source", "key", "round"], "used")
    taken = queue.where(F.col("used") - F.col("size") / 2 <= (total.budget or 0))
    last = taken.groupBy(F.col("source").alias("name")).agg(F.array(*(F.max(F.when(F.col("round") == r, F.col("key"))) for r in range(most_copies))).alias("cuts"))
    return shared.join(last, F.col("source").eqNullSafe(F.col("name")), "left").select("source", "source_size", "target", "cuts")


def _copies(key: Column, cuts: Column) -> Column:
    return F.when(cuts.isNull(), 0).otherwise(F.size(F.filter(cuts, lambda last: key <= last)))


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with their columns as they were; a document taken twice has two rows.

    Documents without a source form one of their own. Null texts have no words and go with
    their neighbours in the shuffled order.
    """
    key = shuffle_key([F.col("doc_id"), F.col("text")])
    cuts = source_cuts(written(documents.select("source", key.alias("key"), word_count(F.col("text")).alias("size")), "sizes"), **settings)
    cuts = written(cuts.select(F.struct(F.col("source").alias("name"), "cuts").alias("__mix")), "cuts")
    rows = documents.join(cuts, F.col("source").eqNullSafe(F.col("__mix.name")))
    return rows.withColumn("__mix", F.explode(F.array_repeat(F.lit(0), _copies(key, F.col("__mix.cuts"))))).drop("__mix")


def mix_report(documents: DataFrame) -> DataFrame:
    """What the mix takes of every document, in words, beside its source's size and target."""
    key = shuffle_key([F.col("doc_id"), F.col("text")])
    sized = written(documents.select("doc_id", "source", key.alias("key"), word_count(F.col("text")).alias("size")), "sizes")
    cuts = written(source_cuts(sized).withColumnRenamed("source", "name"), "cuts")
    rows = sized.join(cuts, F.col("source").eqNullSafe(F.col("name")))
    taken = (_copies(F.col("key"), F.col("cuts")) * F.col("size")).cast("long")
    return rows.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")

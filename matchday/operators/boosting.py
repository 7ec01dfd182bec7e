"""Fold design rows and boosted trees for the home-win classifier.

The design step fits every fold's preprocessing in one pass (see
:mod:`matchday.operators.preprocess`), gathers the fitted values into one
row per fold, and turns each (fold, match) row into a dense predictor
vector with plain column expressions. The result is written once as a table
partitioned by fold, so each fold's training reads only its own partition.

The backtest fits all folds together, and the model that is saved is fitted the same way,
as a single fold (see :mod:`matchday.operators.fold_trees`). :func:`fit_all_rounds` fits
MLlib's classifier with the same settings, to compare with. MLlib's own validation stopping
quits at the first round without gain, so there the whole ensemble is fitted, the validation
loss after every round is read from the model and the best round count is chosen with the
patience rule.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import nested as N
from matchday.operators import preprocess as P
from matchday.operators.fold_trees import chance, fit_folds, saved_nodes
from matchday.session import small_table

POSITIVE = "H"
NEGATIVE = "not_H"
TRAIN, VALIDATION, TEST = "train", "validation", "test"


@dataclass(frozen=True)
class BoostSettings:
    """Ensemble settings: at most ``max_rounds`` trees, early stopping after ``patience`` rounds."""

    max_rounds: int = 100
    depth: int = 6
    rate: float = 0.1
    subsample: float = 0.8
    patience: int = 75
    seed: int = 42
    rows_per_partition: int = 50_000


@dataclass(frozen=True)
class Design:
    """A written design table and the names of its vector positions."""

    path: str
    names: tuple[str, ...]
    parameters: DataFrame
    pairs: tuple[tuple[str, str], ...]


def binary_label(result: str | Column = "result_match", positive: str = POSITIVE) -> Column:
    """1 for the positive class, 0 for anything else, null included."""
    c = F.col(result) if isinstance(result, str) else result
    return F.coalesce((c == F.lit(positive)).cast("int"), F.lit(0))


def decoded_label(label: str | Column, positive: str = POSITIVE, negative: str = NEGATIVE) -> Column:
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == 1, F.lit(positive)).otherwise(F.lit(negative))


def class_weights(features: DataFrame, splits: DataFrame, result: str = "result_match",
                  key: str = "match_api_id") -> DataFrame:
    """(split_id, positives, negatives, pos_weight) over each fold's training labels."""
    labelled = N.first_folds(splits, key).join(features.select(key, binary_label(result).alias("label")), key)
    counts = labelled.groupBy("first").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"))
    out = N.per_fold(counts, splits, [], ["positives", "negatives"])
    return out.withColumn("pos_weight", F.when(
        F.col("positives") > 0, F.col("negatives").cast("double") / F.col("positives")))


def fitted_parameters(features: DataFrame, splits: DataFrame, r: P.Routes, result: str = "result_match",
                      key: str = "match_api_id") -> tuple[DataFrame, list[tuple[str, str]]]:
    """One row per fold with every fitted value, and the (feature, category) pairs seen in training.

    Columns: ``_lo_i``, ``_hi_i``, ``_med_i`` per numeric predictor ``i``,
    ``_mode_j`` per categorical column ``j``, ``_seen_j_v`` per category,
    and ``pos_weight``.
    """
    label = "_label"
    labelled = features.withColumn(label, binary_label(result))
    # One row per fold and feature, or fold and one of the handful of values of a categorical column.
    with ThreadPoolExecutor(max_workers=1) as pool:
        ranges = pool.submit(lambda: N.fitted_ranges(P.numeric_long(features, r.numeric, key), splits, r.numeric, r.masked, key).collect())
        counts = N.category_counts(P.categorical_long(labelled, [*r.categorical, label], key), splits, key).collect()
        fitted = {(row["split_id"], row["feature"]): row for row in ranges.result()}
    seen: dict[int, dict[str, dict[str, int]]] = defaultdict(lambda: defaultdict(dict))
    for row in counts:
        seen[row["split_id"]][row["feature"]][row["value"]] = row["n"]
    pairs = sorted({(c, v) for own in seen.values() for c in r.categorical for v in own[c]})
    rows = []
    for fold, own in seen.items():
        positives, negatives = (own[label].get(v, 0) for v in ("1", "0"))
        row = [fold, negatives / positives if positives else None]
        for c in r.numeric:
            found = fitted.get((fold, c))
            row += [found and found[name] for name in ("lower", "upper", "median")]
        # The most frequent value, the smallest text on a tie.
        row += [min(own[c], key=lambda v, n=own[c]: (-n[v], v), default=None) for c in r.categorical]
        rows.append((*row, *[v in own[c] for c, v in pairs]))
    columns = ["split_id int", "pos_weight double", *[f"_{name}_{i} double" for i in range(len(r.numeric)) for name in ("lo", "hi", "med")],
               *[f"_mode_{j} string" for j in range(len(r.categorical))], *[f"_seen_{r.categorical.index(c)}_{k} boolean" for k, (c, _) in enumerate(pairs)]]
    return small_table(features.sparkSession, rows, ", ".join(columns)).coalesce(1), pairs


def predictor_columns(r: P.Routes, pairs: Sequence[tuple[str, str]]) -> tuple[list[str], list[Column]]:
    """Vector position names and their expressions over a row joined to its fold's parameters."""
    names: list[str] = []
    exprs: list[Column] = []
    for i, c in enumerate(r.numeric):
        v = P._double(c)
        if c in r.masked:
            v = F.when((v >= F.col(f"_lo_{i}")) & (v <= F.col(f"_hi_{i}")), v)
        # A feature with no training value is constant 0 in its fold, which no split can use.
        exprs.append(F.coalesce(v, F.col(f"_med_{i}"), F.lit(0.0)))
        names.append(c)
    for k, (c, cat) in enumerate(pairs):
        j = r.categorical.index(c)
        filled = F.coalesce(F.col(c).cast("string"), F.col(f"_mode_{j}"))
        hit = F.coalesce(F.col(f"_seen_{j}_{k}"), F.lit(False)) & (filled == F.lit(cat))
        exprs.append(F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0)))
        names.append(f"{c}_{cat}")
    return names, exprs


def design_rows(features: DataFrame, splits: DataFrame, parameters: DataFrame, r: P.Routes,
                pairs: Sequence[tuple[str, str]], result: str = "result_match",
                key: str = "match_api_id") -> tuple[DataFrame, list[str]]:
    """(split_id, key, role, label, weight, features) for every fold and match it uses."""
    names, exprs = predictor_columns(r, pairs)
    # Rows of a fold lie together in parts of even size, large folds in several. The predictors are computed after that.
    rows = splits.select("split_id", key, "role").join(features, key).hint("rebalance", "split_id")
    # One row per fold: bounded by the number of folds.
    rows = rows.join(F.broadcast(parameters), "split_id")
    label = binary_label(result)
    weight = F.when((F.col("role") == TRAIN) & (label == 1), F.col("pos_weight")).otherwise(F.lit(1.0))
    return rows.select("split_id", key, "role", label.alias("label"), weight.alias("weight"),
                       array_to_vector(F.array(*exprs)).alias("features")), names


def write_design(features: DataFrame, splits: DataFrame, r: P.Routes, path: str,
                 result: str = "result_match", key: str = "match_api_id") -> Design:
    """Fit all folds' preprocessing, then write the design table partitioned by fold.

    The fitted values are written first (``path/parameters``) and read back,
    so the design rows (``path/rows``) start from a written table.
    """
    spark = features.sparkSession
    params, pairs = fitted_parameters(features, splits, r, result, key)
    params.write.mode("errorifexists").parquet(f"{path}/parameters")
    params = spark.read.parquet(f"{path}/parameters")
    rows, names = design_rows(features, splits, params, r, pairs, result, key)
    rows.write.mode("errorifexists").partitionBy("split_id").parquet(f"{path}/rows")
    return Design(f"{path}/rows", tuple(names), params, tuple(pairs))


def best_round_count(losses: Sequence[float], patience: int) -> int:
    """Round count with the lowest loss, looking no further than ``patience`` rounds past the best."""
    best, best_i = math.inf, 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            break
    return best_i + 1


def classifier(settings: BoostSettings, rounds: int | None = None) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                         maxIter=rounds or settings.max_rounds, maxDepth=settings.depth,
                         stepSize=settings.rate, subsamplingRate=settings.subsample,
                         seed=settings.seed, lossType="logistic")


def in_fixed_order(rows: DataFrame, count: int, settings: BoostSettings, key: str = "match_api_id") -> DataFrame:
    """``rows`` dealt and sorted by their key alone.

    Row sampling follows partitions and the order in them. Fixing both makes a fit depend on the
    seed and the rows, and not on how the rows were stored.
    """
    partitions = max(1, math.ceil(count / settings.rows_per_partition))
    return rows.repartition(partitions, key).sortWithinPartitions(key)


def fit_all_rounds(train: DataFrame, validation: DataFrame,
                   settings: BoostSettings) -> tuple[GBTClassificationModel, int]:
    """Fit every round and pick the round count on validation loss with the patience rule."""
    sizes = train.agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("positives")).first()
    if sizes["positives"] == 0:
        raise ValueError(f"no {POSITIVE} rows among the training labels")
    full = classifier(settings).fit(in_fixed_order(train, sizes["rows"], settings))
    if validation.limit(1).count() == 0:
        # Nothing to stop on: keep every round.
        return full, full.getNumTrees
    return full, best_round_count(full.evaluateEachIteration(validation), settings.patience)


def first_rounds_probability(model: GBTClassificationModel, rounds: int, rows: DataFrame,
                             name: str = "p_home_win") -> DataFrame:
    """``rows`` with the positive-class probability of the ensemble's first ``rounds`` trees.

    Round ``m`` of a fit depends only on the rounds before it (each round
    samples with the seed plus its number), so the first ``rounds`` trees are
    the ensemble a fit of ``rounds`` rounds would give; scoring with them
    saves that second fit. The margin is the weighted sum of tree outputs and
    the logistic loss maps it to ``1 / (1 + exp(-2 margin))``, as MLlib does.
    """
    trees, weights = model.trees[:rounds], model.treeWeights[:rounds]
    out = rows
    for i, tree in enumerate(trees):
        out = tree.setPredictionCol(f"_tree_{i}").transform(out)
    margin = sum((F.col(f"_tree_{i}") * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))
    return out.withColumn(name, prob).drop(*[f"_tree_{i}" for i in range(len(trees))])


def backtest(spark: SparkSession, design: Design, split_ids: Sequence[int], out_path: str,
             settings: BoostSettings = BoostSettings(), key: str = "match_api_id") -> DataFrame:
    """Fit all folds, score their test rows and write them under ``out_path``; returns them.

    Output: (split_id, key, rounds, p_home_win, label).
    """
    schema = f"split_id int, {key} bigint, rounds int, p_home_win double, label int"
    if not split_ids:
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(design.path).where(F.col("split_id").isin(*split_ids))
    forests = fit_folds(rows, key, settings)
    # One row per fold.
    rounds = small_table(spark, [(fold, len(f.trees)) for fold, f in forests.items()], "split_id int, rounds int")
    tested = rows.where(F.col("role") == TEST).join(F.broadcast(rounds), "split_id")
    scored = tested.select("split_id", key, "rounds", chance(forests, spark.sparkContext)("split_id", vector_to_array("features")).alias("p_home_win"), F.col("label").cast("int"))
    scored.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schema).parquet(out_path)


def split_counts(model_path: str, spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """(feature, splits): nodes splitting on each named position, over all trees of a saved model."""
    nodes = saved_nodes(spark, model_path)
    counts = nodes.groupBy(F.col("feature").alias("index")).agg(F.count(F.lit(1)).alias("splits"))
    # One row per predictor name: bounded by the predictor list.
    lookup = small_table(spark, list(enumerate(names)), "index int, feature string")
    return counts.join(F.broadcast(lookup), "index").select("feature", "splits")

"""Jobs for splits, preprocessing, training and evaluation, each taking ``(spark, tables_dir)``.

Splits start from the keys of the matches alone. All other jobs start from the
feature table of the default league, checkpointed once in the shared folder
because every step reads it several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import boosting as B
from matchday.operators import metrics as MT
from matchday.operators import nested as N
from matchday.operators import preprocess as P
from matchday.operators import splits as S
from matchday.operators.drift import drift
from matchday.operators.matches import latest_match_rows
from matchday.functions.results import match_result
from matchday.plans import training as TR
from matchday.plans.benchmark import benchmark
from matchday.plans.extract import split_keys
from matchday.plans.feature_jobs import materialized_features
from matchday.plans.forecast import forecast_season
from matchday.plans.impact import player_impact as impacts
from matchday.plans.monitoring import fill_results, prediction_report
from matchday.operators.stationarity import adf_test
from matchday.plans.features import CATEGORICAL, FEATURE_COLUMNS, PREDICTORS
from matchday.plans.title_race import forecast_title_race
from matchday.session import ensure_checkpoint_dir, materialize
from matchday.sources.bundle import read_prediction_log
from matchday.sources.staging import new_run_folder
from matchday.sources.tables import load_tables

SEED = 42


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialized_features(spark, tables_dir)


def _routes(features: DataFrame) -> P.Routes:
    return P.routes(features.schema, PREDICTORS, CATEGORICAL)


def _folds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features = _features(spark, tables_dir)
    return features, materialize(S.walk_forward_splits(features))


def recent_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest season, its last stage, and up to seven older seasons."""
    return S.recent_seasons(split_keys(load_tables(spark, tables_dir)))


def walk_forward_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per walk-forward fold and match it uses, with the match's role."""
    keys = materialize(split_keys(load_tables(spark, tables_dir)))
    return S.walk_forward_splits(keys).select("split_id", "match_api_id", "role")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 70/15/15 split stratified on the three-way result."""
    return S.stratified_split(materialize(split_keys(load_tables(spark, tables_dir))), seed=SEED).select("match_api_id", "role")


def seeded_shuffle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable positions 0 to n-1 of the feature rows."""
    return S.seeded_positions(materialize(split_keys(load_tables(spark, tables_dir)).select("match_api_id")), seed=SEED)


def _numeric_by_fold(spark: SparkSession, tables_dir: str) -> tuple[P.Routes, DataFrame, DataFrame]:
    """Predictor routes, the (match, feature, value) rows of the fenced predictors, and the folds."""
    features, splits = _folds(spark, tables_dir)
    r = _routes(features)
    return r, P.numeric_long(features, r.masked), splits


def outlier_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold and numeric predictor, fences from the training 10th and 90th percentiles."""
    r, num, splits = _numeric_by_fold(spark, tables_dir)
    return N.fences(N.nested_values(num, splits, r.masked), r.masked)


def outlier_bounds_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same fences from bounded-memory percentile sketches."""
    _, num, splits = _numeric_by_fold(spark, tables_dir)
    return P.outlier_bounds(P.by_fold(num, splits), exact=False)


def _masked(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, N.NestedValues, DataFrame]:
    r, num, splits = _numeric_by_fold(spark, tables_dir)
    values = N.nested_values(num, splits, r.masked)
    bounds = materialize(N.fences(values, r.masked))
    return P.outlier_mask(P.by_fold(num, splits), bounds), values, bounds


def outlier_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric values outside their fold's fences set to null."""
    return _masked(spark, tables_dir)[0].select("split_id", "match_api_id", "feature", "value")


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked nulls filled with each fold's training median."""
    masked, values, bounds = _masked(spark, tables_dir)
    return P.median_impute(masked, N.masked_medians(values, bounds)).select("split_id", "match_api_id", "feature", "value")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each fold's test matches have moved from its training matches, per predictor."""
    features, splits = _folds(spark, tables_dir)
    return drift(features, splits, PREDICTORS, CATEGORICAL)


def _categorical_by_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, splits = _folds(spark, tables_dir)
    return P.by_fold(P.categorical_long(features, CATEGORICAL), splits)


def mode_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorical nulls filled with each fold's most frequent training value."""
    return P.mode_impute(_categorical_by_fold(spark, tables_dir)).select(
        "split_id", "match_api_id", "feature", "value")


def one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One indicator per fold, match, categorical column and training value."""
    filled = materialize(P.mode_impute(_categorical_by_fold(spark, tables_dir)))
    return P.one_hot(filled).select("split_id", "match_api_id", "feature", "category", "indicator")


def feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense predictor vector per fold and match, with the position names alongside."""
    features, splits = _folds(spark, tables_dir)
    r = _routes(features)
    params, pairs = B.fitted_parameters(features, splits, r)
    rows, names = B.design_rows(features, splits, materialize(params), r, pairs)
    return rows.select("split_id", "match_api_id", "role", "features",
                       F.array(*[F.lit(n) for n in names]).alias("names"))


def label_binarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home win as 1, anything else as 0, and back to H or not_H; fails without any H."""
    m = latest_match_rows(load_tables(spark, tables_dir).matches, ["home_team_goal", "away_team_goal"])
    labelled = m.select("match_api_id", B.binary_label(match_result()).alias("label"))
    labelled = materialize(labelled)
    if labelled.filter(F.col("label") == 1).limit(1).count() == 0:
        raise ValueError(f"positive class {B.POSITIVE!r} is absent")
    return labelled.select("match_api_id", "label", B.decoded_label("label").alias("decoded"))


def class_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold, training positives and negatives and the positive-row weight."""
    features, splits = _folds(spark, tables_dir)
    return B.class_weights(features, splits)


def _training(spark: SparkSession, tables_dir: str) -> TR.TrainingRun:
    return TR.train_and_publish(_features(spark, tables_dir))


def _run_folder(spark: SparkSession, name: str) -> str:
    return new_run_folder(ensure_checkpoint_dir(spark), name)


def _backtest_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return TR.backtest_run(_features(spark, tables_dir), _run_folder(spark, "backtest"))


def _backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backtest_run(spark, tables_dir)[1]


def boosted_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold and test row, the boosted-tree probability of a home win and the rounds kept."""
    return _backtest(spark, tables_dir).select("split_id", "match_api_id", "rounds", "p_home_win")


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class F1 of each fold's test predictions."""
    return MT.f1_scores(_backtest(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log loss of the true class on each fold's test rows."""
    return MT.log_losses(_backtest(spark, tables_dir))


def decode_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelier label and its probability for every backtest test row."""
    preds = _backtest(spark, tables_dir)
    prediction, confidence = MT.decode(1.0 - F.col("p_home_win"), F.col("p_home_win"))
    return preds.select("match_api_id", prediction.alias("prediction"), confidence.alias("confidence"))


def train_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest fold metrics of a full training run (which also fits, explains and gates the final model)."""
    return _training(spark, tables_dir).report


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of fold F1 and log loss."""
    return MT.metric_summary(_backtest_run(spark, tables_dir)[2])


def model_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The publication decision: mean backtest F1 against the threshold; a model that passes is saved."""
    return _training(spark, tables_dir).gate


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split counts per predictor in the final model, fitted on the stratified split."""
    folder = _run_folder(spark, "final")
    _, _, design, _, _ = TR.final_fit(_features(spark, tables_dir), folder)
    return B.split_counts(f"{folder}/final_model", spark, design.names)


def score_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every match's likelier label under the model a training run publishes; no rows if it publishes none."""
    features = _features(spark, tables_dir)
    return TR.score_published(features, TR.train_and_publish(features).bundle)


def prediction_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log after one scored batch; no rows if no model is published."""
    features, log = _features(spark, tables_dir), _run_folder(spark, "prediction_log")
    TR.score_published(features, TR.train_and_publish(features).bundle, log_path=log)
    return read_prediction_log(spark, log)


def prediction_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good logged predictions were, per season and stage; writes the matches' results into the log."""
    features, log = _features(spark, tables_dir), _run_folder(spark, "prediction_log")
    TR.score_published(features, TR.train_and_publish(features).bundle, log_path=log)
    fill_results(log, load_tables(spark, tables_dir).matches)
    return prediction_report(read_prediction_log(spark, log))


def holdout_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chances of a home win for every match of the season that extraction leaves out, beside the results."""
    return forecast_season(load_tables(spark, tables_dir), _run_folder(spark, "forecast")).forecasts


def model_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fold and league, the home-win model beside two trivial forecasts, with and without later ratings."""
    return benchmark(load_tables(spark, tables_dir), _run_folder(spark, "benchmark"))


def player_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals by which each player shifts a match, allowing for team-mates and opponents."""
    tables = load_tables(spark, tables_dir)
    return impacts(tables.matches, tables.players)


def season_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's expected points and title chance in the newest season, from earlier seasons only."""
    tables = load_tables(spark, tables_dir)
    return forecast_title_race(tables.matches, tables.leagues, _run_folder(spark, "title_race")).table


# Columns the stationarity test leaves out: keys, calendar and categorical columns.
NOT_TESTED = ("match_api_id", "season", "stage", "date", "result_match", "seasonal_context", "day_of_week",
              "is_weekend")


def stationarity_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every numeric feature column as one pooled series."""
    features = _features(spark, tables_dir)
    columns = [c for c in FEATURE_COLUMNS if c not in NOT_TESTED]
    return adf_test(features, columns)

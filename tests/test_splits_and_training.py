"""Splits against brute-force versions on the feature table, and the training plan end to end."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from matchday.operators import splits as S
from matchday.operators.boosting import BoostSettings
from matchday.plans.extract import split_keys
from matchday.plans.feature_jobs import materialized_features
from matchday.sources.tables import load_tables

from frames import assert_same_rows


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def features(spark, request):
    return materialized_features(spark, request.getfixturevalue(request.param))


def _brute_walk_forward(pdf: pd.DataFrame, n_older: int = 7, first: int = 4) -> set[tuple]:
    seasons = sorted(pdf.season.unique(), reverse=True)[: n_older + 1]
    newest = seasons[0]
    last = pdf[pdf.season == newest].stage.max()
    folds = []
    for t in range(first, last + 1):
        new = pdf[pdf.season == newest]
        test = new[new.stage == t].match_api_id
        val = new[new.stage.isin([t - 2, t - 1])].match_api_id
        train = pd.concat([new[new.stage < t - 2].match_api_id,
                           pdf[pdf.season.isin(seasons[1:])].match_api_id])
        if len(test) and len(val) and len(train):
            folds.append((test, val, train))
    out = set()
    for i, (test, val, train) in enumerate(folds):
        out |= {(i, m, "test") for m in test} | {(i, m, "validation") for m in val}
        out |= {(i, m, "train") for m in train}
    return out


def test_walk_forward_matches_brute_force(features):
    pdf = features.select("match_api_id", "season", "stage").toPandas()
    got = {tuple(r) for r in S.walk_forward_splits(features).select("split_id", "match_api_id", "role").collect()}
    assert got == _brute_walk_forward(pdf)


def test_splits_need_only_the_matches_keys(spark, tables_dir):
    keys = split_keys(load_tables(spark, tables_dir)).toPandas()
    features = materialized_features(spark, tables_dir).select(*keys.columns).toPandas()
    assert_same_rows(keys, features)


def test_recent_seasons(features):
    pdf = features.select("season", "stage").toPandas()
    got = sorted((r.rank, r.season, r.max_stage) for r in S.recent_seasons(features).collect())
    seasons = sorted(pdf.season.unique(), reverse=True)[:8]
    assert got == [(i, s, pdf[pdf.season == s].stage.max()) for i, s in enumerate(seasons)]


def test_stratified_split_sizes_and_repeatability(features):
    a = S.stratified_split(features, seed=7).select("match_api_id", "result_match", "role").toPandas()
    b = S.stratified_split(features, seed=7).select("match_api_id", "role").toPandas()
    assert len(a) == features.count() and a.match_api_id.is_unique
    assert a.set_index("match_api_id").role.to_dict() == b.set_index("match_api_id").role.to_dict()
    for _, part in a.groupby(a.result_match.fillna("<null>")):
        n = len(part)
        n_test = round(n * 0.15)
        n_val = round((n - n_test) * 0.15 / 0.85)
        counts = part.role.value_counts().to_dict()
        assert counts.get("test", 0) == n_test and counts.get("validation", 0) == n_val


def test_seeded_positions_are_a_repeatable_permutation(features):
    keys = features.select("match_api_id")
    a = S.seeded_positions(keys, seed=42).toPandas()
    b = S.seeded_positions(keys.repartition(3), seed=42, rows_per_bucket=2).toPandas()
    assert sorted(a.position) == list(range(len(a)))
    assert a.set_index("match_api_id").position.to_dict() == b.set_index("match_api_id").position.to_dict()


def test_fit_does_not_depend_on_row_order_or_partitions(spark):
    from pyspark.ml.functions import array_to_vector

    from matchday.operators import boosting as B

    # Made-up rows: two noisy predictors and a label that depends on both.
    rows = [(i, float(i % 7), float((i * 13) % 11), int((i % 7) + ((i * 13) % 11) > 8 or i % 5 == 0), 1.0)
            for i in range(200)]
    df = spark.createDataFrame(rows, "match_api_id long, a double, b double, label int, weight double").select(
        "match_api_id", "label", "weight", array_to_vector(F.array("a", "b")).alias("features"))
    settings = BoostSettings(max_rounds=5, depth=3)
    results = []
    for stored in (df.coalesce(1), df.orderBy(F.desc("match_api_id")), df.repartition(7, "features")):
        model, rounds = B.fit_all_rounds(stored, df.limit(50), settings)
        scored = B.first_rounds_probability(model, 5, df)
        results.append({r["match_api_id"]: r["p_home_win"] for r in scored.collect()})
    assert results[0] == results[1] == results[2]


def test_first_rounds_score_like_a_shorter_fit(spark):
    from pyspark.ml.functions import array_to_vector, vector_to_array

    from matchday.operators import boosting as B

    # Made-up rows: two noisy predictors and a label that depends on both.
    rows = [(i, float(i % 7), float((i * 13) % 11), int((i % 7) + ((i * 13) % 11) > 8 or i % 5 == 0),
             1.0 + (i % 3) * 0.5) for i in range(120)]
    df = spark.createDataFrame(rows, "id int, a double, b double, label int, weight double").select(
        "id", "label", "weight", array_to_vector(F.array("a", "b")).alias("features"))
    settings = BoostSettings(max_rounds=8, depth=3)
    full = B.classifier(settings).fit(df)
    short = B.classifier(settings, 3).fit(df)
    want = {r["id"]: r["p"] for r in short.transform(df).select(
        "id", vector_to_array("probability")[1].alias("p")).collect()}
    got = {r["id"]: r["p_home_win"] for r in B.first_rounds_probability(full, 3, df).collect()}
    assert want.keys() == got.keys()
    assert all(abs(want[k] - got[k]) < 1e-12 for k in want)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_feature_vector_agrees_with_long_preprocessing(spark, request, which):
    from matchday.plans import model_jobs as MJ

    folder = request.getfixturevalue(which)
    vectors = MJ.feature_vector(spark, folder).select(
        "split_id", "match_api_id", vector_to_array("features").alias("v"), "names").toPandas()
    filled = MJ.median_impute(spark, folder).toPandas()
    hot = MJ.one_hot(spark, folder).toPandas()
    numeric = {(r.split_id, r.match_api_id, r.feature): r.value for r in filled.itertuples(index=False)}
    # The weekend flag is never masked or missing, so the vector holds it as it is.
    weekend = {r.match_api_id: float(r.is_weekend)
               for r in materialized_features(spark, folder).select("match_api_id", "is_weekend").collect()}
    indicator = {(r.split_id, r.match_api_id, f"{r.feature}_{r.category}"): r.indicator
                 for r in hot.itertuples(index=False)}
    hot_names = {f"{r.feature}_{r.category}" for r in hot.itertuples(index=False)}
    assert len(vectors) > 0
    for rec in vectors.itertuples(index=False):
        for name, x in zip(rec.names, rec.v):
            key = (rec.split_id, rec.match_api_id, name)
            if name in hot_names:
                assert x == float(indicator.get(key, 0)), key
            elif name == "is_weekend":
                assert x == weekend[rec.match_api_id], key
            elif key in numeric:
                assert x == pytest.approx(numeric[key], rel=1e-12, abs=1e-12), key
            else:
                # A feature with no training value in its fold is a constant 0.
                assert x == 0.0, key

"""Folds that are fitted together get the trees that MLlib fits for each alone, in few jobs."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from matchday.operators import boosting as B
from matchday.session import small_table


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows of three folds: three predictors, and a label that depends on two of them and on chance.
    made = [(s, i, ("train", "train", "train", "validation", "test")[i * 7 % 5], float(i % 11), float(i * 13 % 17), float(i % 3 == s), int((i % 11) + (i * 13 % 17) > 12 + s or i % 6 == 0), 1.0 + (i % 2) / 2)
            for s in range(3) for i in range(400)]
    frame = spark.createDataFrame(made, "split_id int, match_api_id long, role string, a double, b double, c double, label int, weight double")
    return frame.select("split_id", "match_api_id", "role", "label", "weight", array_to_vector(F.array("a", "b", "c")).alias("features")).cache()


def design(frame) -> B.Design:
    path = tempfile.mkdtemp(prefix="design-") + "/rows"
    frame.write.partitionBy("split_id").parquet(path)
    return B.Design(path, ("a", "b", "c"), None, ())


def backtest(spark, frame, settings) -> dict:
    out = B.backtest(spark, design(frame), [0, 1, 2], tempfile.mkdtemp(prefix="out-") + "/out", settings)
    return {(r.split_id, r.match_api_id): (r.rounds, r.p_home_win, r.label) for r in out.collect()}


def test_chances_equal_those_of_single_fits(spark, rows):
    settings = B.BoostSettings(max_rounds=12, depth=3, subsample=1.0, patience=4)
    found = backtest(spark, rows, settings)
    assert len(found) == 240
    for fold in range(3):
        train, validation, test = (rows.where((F.col("split_id") == fold) & (F.col("role") == r)) for r in ("train", "validation", "test"))
        model, rounds = B.fit_all_rounds(train, validation, settings)
        for r in B.first_rounds_probability(model, rounds, test).collect():
            assert found[fold, r.match_api_id] == (rounds, pytest.approx(r.p_home_win, abs=1e-4), r.label)


def test_jobs_do_not_grow_with_the_folds(spark, rows):
    settings, jobs = B.BoostSettings(max_rounds=3, depth=2), []
    for folds in (1, 3):
        spark.sparkContext.setJobGroup(f"{folds} folds", "")
        B.backtest(spark, design(rows), list(range(folds)), tempfile.mkdtemp(prefix="out-") + "/out", settings)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{folds} folds")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] <= jobs[0] + 2


def test_jobs_do_not_grow_with_the_rounds_of_small_folds(spark, rows):
    jobs = []
    for rounds in (1, 6):
        spark.sparkContext.setJobGroup(f"{rounds} rounds", "")
        B.backtest(spark, design(rows), [0, 1, 2], tempfile.mkdtemp(prefix="out-") + "/out", B.BoostSettings(max_rounds=rounds, depth=3))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{rounds} rounds")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[0] == jobs[1]


def test_small_tables_need_no_python_worker(spark):
    made = small_table(spark, [(1, [1, 2], None), (2, [], "b")], "id int, parts array<int>, name string")
    assert [tuple(r) for r in made.collect()] == [(1, [1, 2], None), (2, [], "b")]
    assert "ExistingRDD" not in made._jdf.queryExecution().executedPlan().toString()
    assert small_table(spark, [], "id int, name string").count() == 0

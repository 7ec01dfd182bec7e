"""Statistics of nested training sets against plain ones computed fold by fold."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from matchday.operators import nested as N
from matchday.operators import preprocess as P
from matchday.operators.drift import drift
from matchday.plans import feature_jobs, model_jobs
from matchday.plans.features import CATEGORICAL, PREDICTORS
from matchday.session import materialize

NUMERIC = ("smooth", "coarse", "hot", "empty", "late")


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up rows of 6 folds: one stage tested and one left out after the training rows, which grow stage by stage."""
    draw = np.random.default_rng(7)
    n = 900
    stage = np.where(np.arange(n) < 500, 0, draw.integers(1, 9, n))
    frame = pd.DataFrame({
        "match_api_id": np.arange(n), "smooth": draw.normal(size=n) + stage, "coarse": draw.integers(0, 5, n).astype(float),
        "hot": np.where(draw.random(n) < 0.5, 7.0, draw.normal(size=n) * 100), "empty": np.nan, "late": np.where(stage > 3, stage, np.nan),
        "day": np.where(draw.random(n) < 0.1, None, np.where(stage > 6, "Sun", draw.choice(["Mon", "Sat"], n))),
    })
    frame.loc[::13, ["smooth", "hot"]] = np.nan
    roles = [(f, int(m), "train" if s < f + 1 else "test") for f in range(6) for m, s in enumerate(stage) if s != f + 1 and s <= f + 2]
    rows = [tuple(None if v is None or v != v else v for v in r) for r in frame.astype(object).itertuples(index=False)]
    features = spark.createDataFrame(rows, "match_api_id long, " + ", ".join(f"{c} double" for c in NUMERIC) + ", day string")
    splits = spark.createDataFrame(roles, "split_id int, match_api_id long, role string")
    return frame, pd.DataFrame(roles, columns=["split_id", "match_api_id", "role"]), features, splits


def _parts(frame, roles, split_id):
    own = roles[roles.split_id == split_id]
    return tuple(frame[frame.match_api_id.isin(own[own.role == role].match_api_id)] for role in ("train", "test"))


@pytest.mark.parametrize("buckets", [128, 3])
def test_fences_and_medians(made_up, buckets):
    frame, roles, features, splits = made_up
    values = N.nested_values(P.numeric_long(features, NUMERIC), splits, NUMERIC, buckets=buckets)
    bounds = materialize(N.fences(values, NUMERIC[:4]))
    fences = {(r.split_id, r.feature): (r.lower, r.upper) for r in bounds.collect()}
    medians = {(r.split_id, r.feature): r.median for r in N.masked_medians(values, bounds).collect()}
    assert set(fences) == {(s, f) for s in range(6) for f in NUMERIC[:4]}
    for split_id in range(6):
        train, _ = _parts(frame, roles, split_id)
        for feature in NUMERIC:
            x = train[feature].astype(float).dropna()
            if feature != "late":
                low, high = x.quantile(0.1), x.quantile(0.9)
                expected = (low - 1.5 * (high - low), high + 1.5 * (high - low)) if len(x) else (None, None)
                assert fences[split_id, feature] == pytest.approx(expected)
                x = x[x.between(*expected)] if len(x) else x
            assert medians.get((split_id, feature)) == (pytest.approx(x.median()) if len(x) else None)


def test_drift(made_up):
    frame, roles, features, splits = made_up
    predictors = [*NUMERIC, "day"]
    found = {(r.split_id, r.feature): r for r in drift(features, splits, predictors, ["day"]).collect()}
    assert set(found) == {(s, f) for s in range(6) for f in predictors}
    for (split_id, feature), r in found.items():
        train, test = (p[feature] for p in _parts(frame, roles, split_id))
        assert (r.train_null_share, r.test_null_share) == pytest.approx((train.isna().mean(), test.isna().mean()))
        a, b = train.dropna(), test.dropna()
        if not (len(a) and len(b)):
            assert r.distance is None
        elif feature == "day":
            shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0)
            assert r.distance == pytest.approx((shares.iloc[:, 0] - shares.iloc[:, 1]).abs().sum() / 2)
        else:
            points = np.union1d(a.astype(float), b.astype(float))
            up_to = [np.searchsorted(np.sort(x.astype(float)), points, "right") / len(x) for x in (a, b)]
            assert r.distance == pytest.approx(np.abs(up_to[0] - up_to[1]).max())
    assert found[5, "late"].distance == 1 and found[0, "late"].distance is None


def test_folds_that_leave_out_earlier_rows_fail(spark):
    splits = spark.createDataFrame([(0, 1, "train"), (0, 2, "train"), (1, 2, "train")], "split_id int, match_api_id long, role string")
    with pytest.raises(ValueError, match="not nested"):
        N.first_folds(splits)


def test_drift_of_real_folds(spark, odd_dir):
    rows = model_jobs.feature_drift(spark, odd_dir).toPandas()
    assert rows.groupby("split_id").feature.apply(set).map(lambda f: f == set(PREDICTORS)).all()
    assert rows.distance.dropna().between(0, 1).all()
    features = materialize(feature_jobs.feature_table(spark, odd_dir))
    assert drift(features, spark.createDataFrame([], "split_id int, match_api_id long, role string"), PREDICTORS, CATEGORICAL).count() == 0


@pytest.mark.parametrize("task_rows", [1 << 20, 100])
def test_ranges_equal_fences_and_medians(spark, made_up, task_rows):
    _, _, features, splits = made_up
    long = P.numeric_long(features, NUMERIC)
    spark.sparkContext.setJobGroup(f"ranges {task_rows}", "")
    rows = N.fitted_ranges(long, splits, NUMERIC, NUMERIC[:4], task_rows=task_rows).collect()
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"ranges {task_rows}"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    found = {(r.split_id, r.feature): (r.lower, r.upper, r.median) for r in rows if (r.lower, r.median) != (None, None)}
    values = N.nested_values(long, splits, NUMERIC, buckets=3)
    bounds = materialize(N.fences(values, NUMERIC[:4]))
    fences = {(r.split_id, r.feature): (r.lower, r.upper) for r in bounds.collect()}
    medians = {(r.split_id, r.feature): r.median for r in N.masked_medians(values, bounds).collect()}
    assert found == {at: (*fences.get(at, (None, None)), median) for at, median in medians.items()}
    # Few matches take few jobs: most of such a job's time is the cost of starting it.
    assert task_rows == 100 or jobs <= 12

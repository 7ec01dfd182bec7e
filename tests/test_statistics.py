"""Percentiles, preprocessing, metrics and the stationarity test against brute-force versions."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd
import pytest
from matchday.operators import preprocess as P
from matchday.operators import stationarity
from matchday.operators.boosting import best_round_count
from matchday.operators.quantiles import approx_percentiles, exact_percentiles
from matchday.operators.stationarity import adf_test, mackinnon_p, max_lags


def _groups(rng):
    rows = []
    sizes = [1, 2, 5, 50, 900, 4]
    for g, n in enumerate(sizes):
        vals = rng.integers(0, 40, n).astype(float) if g % 2 else rng.normal(size=n)
        if g == 4:
            vals[: n // 3] = 7.0  # one value holds a third of the group
        rows += [(g, float(v)) for v in vals]
    rows += [(6, None), (1, None), (1, float("nan"))]
    return rows


@pytest.mark.parametrize("buckets", [128, 3])
def test_exact_percentiles_match_numpy(spark, buckets):
    rows = _groups(np.random.default_rng(1))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", [0.1, 0.5, 0.9], buckets=buckets).collect()}
    assert 6 not in got  # a group of nulls only has no percentiles
    for g in range(6):
        vals = np.array([v for gg, v in rows if gg == g and v is not None and not math.isnan(v)])
        assert got[g].n == len(vals)
        assert np.allclose([got[g].p10, got[g].p50, got[g].p90], np.percentile(vals, [10, 50, 90]))


def test_approx_percentiles_rank_within_one_percent(spark):
    rng = np.random.default_rng(2)
    vals = rng.normal(size=5000)
    df = spark.createDataFrame([(0, float(v)) for v in vals], "g int, v double")
    r = approx_percentiles(df, ["g"], "v", [0.1, 0.9]).first()
    s = np.sort(vals)
    for p, q in ((0.1, r.p10), (0.9, r.p90)):
        rank = np.searchsorted(s, q)
        assert abs(rank - p * (len(s) - 1)) <= 0.01 * len(s)


def _fold_long(spark):
    # Made-up fold rows: two folds, a feature with an outlier, one all-null in training.
    rows = []
    for split in (0, 1):
        for m in range(12):
            role = "train" if m < 9 else "test"
            x = float(m) if m != 4 else 500.0
            rows.append((split, m, role, "x", x + split))
            rows.append((split, m, role, "empty", None if role == "train" else 3.0))
    return spark.createDataFrame(rows, "split_id int, match_api_id bigint, role string, feature string, value double")


def test_bounds_mask_and_median_match_pandas(spark):
    long = _fold_long(spark)
    bounds = P.outlier_bounds(long).toPandas().set_index(["split_id", "feature"])
    pdf = long.toPandas()
    for split in (0, 1):
        train = pdf[(pdf.split_id == split) & (pdf.role == "train") & (pdf.feature == "x")].value
        p10, p90 = train.quantile(0.1), train.quantile(0.9)
        lo, hi = p10 - 1.5 * (p90 - p10), p90 + 1.5 * (p90 - p10)
        assert bounds.loc[(split, "x")].lower == pytest.approx(lo)
        assert bounds.loc[(split, "x")].upper == pytest.approx(hi)
        assert pd.isna(bounds.loc[(split, "empty")].lower)
    masked = P.outlier_mask(long, P.outlier_bounds(long))
    mpdf = masked.toPandas()
    assert len(mpdf) == len(pdf)
    outlier = mpdf[(mpdf.match_api_id == 4) & (mpdf.feature == "x")]
    assert outlier.value.isna().all()
    filled = P.median_impute(masked).toPandas()
    assert set(filled.feature) == {"x"}  # a feature with no training value is dropped
    for split in (0, 1):
        kept = mpdf[(mpdf.split_id == split) & (mpdf.role == "train") & (mpdf.feature == "x")].value.dropna()
        got = filled[(filled.split_id == split) & (filled.match_api_id == 4)].value.iloc[0]
        assert got == pytest.approx(kept.median())


def test_mode_impute_and_one_hot(spark):
    rows = [(0, 1, "train", "day", "Sat"), (0, 2, "train", "day", "Sun"), (0, 3, "train", "day", None),
            (0, 4, "test", "day", None), (0, 5, "test", "day", "Mon")]
    long = spark.createDataFrame(rows, "split_id int, match_api_id bigint, role string, feature string, value string")
    filled = {r.match_api_id: r.value for r in P.mode_impute(long).collect()}
    assert filled == {1: "Sat", 2: "Sun", 3: "Sat", 4: "Sat", 5: "Mon"}  # a tie goes to the smaller text
    hot = P.one_hot(P.mode_impute(long)).toPandas()
    assert sorted(set(hot.category)) == ["Sat", "Sun"]
    assert hot[hot.match_api_id == 5].indicator.tolist() == [0, 0]  # unseen value: all zeros
    assert hot[(hot.match_api_id == 4) & (hot.category == "Sat")].indicator.iloc[0] == 1


def test_best_round_count_applies_patience():
    assert best_round_count([5, 4, 3, 3.5, 2], patience=75) == 5
    assert best_round_count([5, 4, 6, 7, 1], patience=2) == 2
    assert best_round_count([1.0] * 10, patience=3) == 1


def _adf_brute(y):
    n = len(y)
    pmax = max_lags(n)
    if pmax < 0 or np.ptp(y) == 0:
        return None

    def design(p, start):
        rows = range(start, n)
        x = np.array([[1.0, y[t - 1]] + [y[t - i] - y[t - i - 1] for i in range(1, p + 1)] for t in rows])
        return x, np.array([y[t] - y[t - 1] for t in rows])

    best = None
    for p in range(pmax + 1):
        x, t = design(p, pmax + 1)
        b, *_ = np.linalg.lstsq(x, t, rcond=None)
        ssr = float(((t - x @ b) ** 2).sum())
        aic = len(t) * math.log(ssr / len(t)) + 2 * (p + 2)
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    x, t = design(p, p + 1)
    b, *_ = np.linalg.lstsq(x, t, rcond=None)
    r = t - x @ b
    cov = (r @ r) / (len(t) - x.shape[1]) * np.linalg.inv(x.T @ x)
    stat = b[1] / math.sqrt(cov[1, 1])
    return n, p, stat, mackinnon_p(stat)


@pytest.mark.parametrize("block", [stationarity.BLOCK, 40])
def test_adf_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(stationarity, "BLOCK", block)
    rng = np.random.default_rng(3)
    series = {"walk": np.cumsum(rng.normal(size=200)), "noise": rng.normal(size=150), "short": rng.normal(size=5),
              "flat": np.ones(30), "tiny": rng.normal(size=3)}
    cols = list(series)
    rows = []
    for i in range(200):
        day = datetime.datetime(2010, 8, 1) + datetime.timedelta(days=i // 3)
        vals = [float(series[c][i]) if i < len(series[c]) else None for c in cols]
        rows.append(("2010/2011", day, i % 3, 1000 + i, *vals))
    df = spark.createDataFrame(rows, "season string, date timestamp, stage int, match_api_id bigint, "
                               + ", ".join(f"{c} double" for c in cols))
    got = {r.feature: r for r in adf_test(df, cols).collect()}
    for c in cols:
        expected = _adf_brute(series[c])
        r = got[c]
        if expected is None:
            assert r.adf_stat is None and r.p_value is None and r.is_stationary is None
            continue
        n, p, stat, pval = expected
        assert (r.n, r.lags) == (n, p)
        assert r.adf_stat == pytest.approx(stat, rel=1e-8)
        assert r.p_value == pytest.approx(pval, rel=1e-8, abs=1e-12)
        assert r.is_stationary == (pval < 0.05)


def test_mackinnon_p_at_critical_values():
    assert mackinnon_p(-3.43) == pytest.approx(0.010, abs=1e-3)
    assert mackinnon_p(-2.86) == pytest.approx(0.050, abs=1e-3)
    assert mackinnon_p(-2.57) == pytest.approx(0.099, abs=2e-3)
    assert mackinnon_p(-20) == 0.0 and mackinnon_p(3) == 1.0

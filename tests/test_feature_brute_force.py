"""Feature and lineup jobs against plain-Python versions of their definitions.

Each job is checked on the test tables and on the odd tables (nulls, copies,
repeated keys). Inputs to the plain versions are either read straight from
the Parquet files or taken from upstream jobs that the SQL agreement tests
already pin down (extraction, lagged features, long lineup), so every check
covers one step.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from matchday.plans import extract, feature_jobs, match_jobs
from matchday.sources.tables import table_path

from frames import assert_same_rows

RATINGS = ("overall_rating", "acceleration", "strength", "aggression")
SHORT = {"overall_rating": "overall", "acceleration": "acceleration", "strength": "strength",
         "aggression": "aggression"}


def _none(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


# Recurrences exactly as defined: ``o`` is the weight of the old mean.

def ewm_means(values, alpha, ignore_nulls=False):
    """Mean after each value (None before the first); nulls decay ``o`` unless ignored."""
    out, m, o = [], None, 1.0
    for x in values:
        x = _none(x)
        if x is None:
            if m is not None and not ignore_nulls:
                o *= 1 - alpha
        elif m is None:
            m, o = float(x), 1.0
        else:
            r = alpha / (o * (1 - alpha) + alpha)
            m, o = m + r * (x - m), 1.0
        out.append(m)
    return out


def ewm_mean_std(values, alpha):
    """(mean, deviation) per row; null rows repeat the previous outputs."""
    out, m, v, q, o = [], None, 0.0, 1.0, 1.0
    last = (None, None)
    for x in values:
        x = _none(x)
        if x is None:
            if m is not None:
                o *= 1 - alpha
            out.append(last)
            continue
        if m is None:
            m, v, q, o = float(x), 0.0, 1.0, 1.0
        else:
            r = alpha / (o * (1 - alpha) + alpha)
            old = m
            m = old + r * (x - old)
            v = (1 - r) * (v + r * (x - old) ** 2)
            q = (1 - r) ** 2 * q + r ** 2
            o = 1.0
        last = (m, math.sqrt(v / (1 - q)) if q < 1 else None)
        out.append(last)
    return out


def test_ewm_recurrence_matches_pandas():
    # Made-up series with leading, inner and trailing gaps.
    xs = [None, 2.0, None, None, 5.0, 1.0, None, 4.0, None]
    s = pd.Series(xs, dtype="float64")
    mean = s.ewm(alpha=1 / 3, adjust=False, ignore_na=False).mean()
    std = s.ewm(alpha=1 / 3, adjust=False, ignore_na=False).std(bias=False)
    ours = ewm_mean_std(xs, 1 / 3)
    for (m, d), pm, pd_ in zip(ours, mean, std):
        assert (m is None) == math.isnan(pm) and (m is None or math.isclose(m, pm, rel_tol=1e-12))
        assert (d is None) == math.isnan(pd_) and (d is None or math.isclose(d, pd_, rel_tol=1e-9))
    skipped = s.ewm(alpha=0.7, adjust=False, ignore_na=True).mean()
    for m, pm in zip(ewm_means(xs, 0.7, ignore_nulls=True), skipped):
        assert (m is None) == math.isnan(pm) and (m is None or math.isclose(m, pm, rel_tol=1e-12))


# Team series: conversion, weighted form and efficiency.

@pytest.fixture(scope="module")
def team_inputs(spark, folder):
    details = extract.extract_matches_job(spark, folder).toPandas()
    lagged = feature_jobs.lagged_match_features(spark, folder).toPandas()
    return details.merge(lagged, on="match_api_id", how="inner")


def conversion(goals, shots):
    goals, shots = _none(goals), _none(shots)
    if shots is None or shots <= 0:
        return 0.0
    return None if goals is None else goals / shots


def test_conversion_rate(spark, folder, team_inputs):
    expected = pd.DataFrame({
        "match_api_id": team_inputs.match_api_id,
        **{f"goals_conversion_rate_{s}": [conversion(g, n) for g, n in
                                          zip(team_inputs[f"{s}_goals_shifted"], team_inputs[f"{s}_shots_shifted"])]
           for s in ("home", "away")}})
    assert_same_rows(feature_jobs.conversion_rate(spark, folder).toPandas(), expected)


def team_form(inputs: pd.DataFrame) -> pd.DataFrame:
    """(match_api_id, is_home, means and deviations) from the long team series."""
    rows = []
    for side, is_home in (("home", 1), ("away", 0)):
        for rec in inputs.itertuples(index=False):
            rows.append({"match_api_id": rec.match_api_id, "is_home": is_home,
                         "team": _none(getattr(rec, f"{side}_team")), "season": rec.season,
                         "stage": rec.stage, "date": rec.date,
                         "goals_shifted": _none(getattr(rec, f"{side}_goals_shifted")),
                         "shots_shifted": _none(getattr(rec, f"{side}_shots_shifted")),
                         "goals_conversion_rate": conversion(getattr(rec, f"{side}_goals_shifted"),
                                                             getattr(rec, f"{side}_shots_shifted"))})
    long = pd.DataFrame(rows)
    out = []
    for team, g in long.groupby("team", dropna=False):
        g = g.sort_values(["season", "stage", "date", "match_api_id"])
        cols = {}
        for series in ("goals_shifted", "shots_shifted", "goals_conversion_rate"):
            if _none(team) is None:
                cols[series] = [(None, None)] * len(g)
            else:
                cols[series] = ewm_mean_std(list(g[series]), 1 / 3)
        for i, rec in enumerate(g.itertuples(index=False)):
            row = {"match_api_id": rec.match_api_id, "is_home": rec.is_home}
            for series, states in cols.items():
                row[f"rolling_avg_{series}"], row[f"rolling_stability_{series}"] = states[i]
            out.append(row)
    return pd.DataFrame(out)


@pytest.fixture(scope="module")
def form(team_inputs):
    return team_form(team_inputs)


def test_ewm_mean(spark, folder, form):
    cols = ["match_api_id", "is_home", "rolling_avg_goals_shifted", "rolling_avg_shots_shifted",
            "rolling_avg_goals_conversion_rate"]
    assert_same_rows(feature_jobs.ewm_mean(spark, folder).toPandas(), form[cols], rel=1e-9, abs_=1e-12)


def test_ewm_std(spark, folder, form):
    cols = ["match_api_id", "is_home", "rolling_stability_goals_shifted", "rolling_stability_shots_shifted",
            "rolling_stability_goals_conversion_rate"]
    assert_same_rows(feature_jobs.ewm_std(spark, folder).toPandas(), form[cols], rel=1e-7, abs_=1e-9)


def test_shot_efficiency(spark, folder, form):
    rows = {}
    for rec in form.itertuples(index=False):
        g, s = rec.rolling_stability_goals_shifted, rec.rolling_stability_shots_shifted
        ratio = None if _none(g) is None or _none(s) is None else g / (s + 0.00001)
        side = "home" if rec.is_home == 1 else "away"
        rows.setdefault(rec.match_api_id, {"match_api_id": rec.match_api_id})[
            f"shot_efficiency_ratio_{side}"] = ratio
    expected = pd.DataFrame(list(rows.values()))
    assert_same_rows(feature_jobs.shot_efficiency(spark, folder).toPandas(), expected, rel=1e-7, abs_=1e-9)


# Player ratings and lineups.

@pytest.fixture(scope="module")
def snapshots(folder):
    raw = pd.read_parquet(table_path(folder, "player_attributes"))
    others = [c for c in raw.columns if c != "id"]
    # Rows equal in every column but id are one snapshot; the smaller id stays.
    snaps = raw.groupby(others, dropna=False, as_index=False)["id"].min()
    snaps["_date"] = pd.to_datetime(snaps["date"], format="%Y-%m-%d %H:%M:%S")
    return snaps.sort_values(["player_api_id", "_date", "id"])


@pytest.fixture(scope="module")
def player_ewm(snapshots):
    out = []
    for player, g in snapshots.groupby("player_api_id"):
        row = {"player_api_id": player}
        for r in RATINGS:
            row[r] = ewm_means(list(g[r]), 0.7)[-1]
        out.append(row)
    return pd.DataFrame(out)


def test_player_rating_ewm(spark, folder, player_ewm):
    assert_same_rows(feature_jobs.player_rating_ewm(spark, folder).toPandas(), player_ewm)


@pytest.fixture(scope="module")
def lineup(spark, folder):
    return match_jobs.lineup_lookup(spark, folder).toPandas()


@pytest.fixture(scope="module")
def rated(lineup, player_ewm):
    return lineup.merge(player_ewm, on="player_api_id", how="left")


def test_lineup_ratings(spark, folder, rated):
    assert_same_rows(feature_jobs.lineup_ratings(spark, folder).toPandas(), rated)


@pytest.fixture(scope="module")
def current_matches(folder):
    m = pd.read_parquet(table_path(folder, "matches"))
    m = m.sort_values("id").drop_duplicates("match_api_id", keep="last")
    m["_date"] = pd.to_datetime(m["date"], format="%Y-%m-%d %H:%M:%S")
    return m.set_index("match_api_id")


def test_lineup_ratings_asof(spark, folder, lineup, snapshots, current_matches):
    history = {}
    for player, g in snapshots.groupby("player_api_id"):
        dates = list(g["_date"])
        states = {r: ewm_means(list(g[r]), 0.7, ignore_nulls=True) for r in RATINGS}
        history[player] = (dates, states)
    rows = []
    for rec in lineup.itertuples(index=False):
        row = {"match_api_id": rec.match_api_id, "side": rec.side, "slot": rec.slot,
               "player_api_id": _none(rec.player_api_id), **{r: None for r in RATINGS}}
        if row["player_api_id"] is not None and row["player_api_id"] in history:
            dates, states = history[row["player_api_id"]]
            n = bisect.bisect_left(dates, current_matches.loc[rec.match_api_id, "_date"])
            if n > 0:
                row.update({r: states[r][n - 1] for r in RATINGS})
        rows.append(row)
    expected = pd.DataFrame(rows)
    assert_same_rows(feature_jobs.lineup_ratings_asof(spark, folder).toPandas(), expected)


def test_lineup_fill(spark, folder, lineup, current_matches):
    m = current_matches
    teams = {(k, "home"): _none(v) for k, v in m["home_team_api_id"].items()}
    teams |= {(k, "away"): _none(v) for k, v in m["away_team_api_id"].items()}
    rows = lineup.assign(team=[teams[(k, s)] for k, s in zip(lineup.match_api_id, lineup.side)],
                         _date=[m.loc[k, "_date"] for k in lineup.match_api_id])
    filled = {}
    for (team, slot), g in rows[rows.team.notna()].groupby(["team", "slot"]):
        counts: Counter = Counter()
        for _, day in g.sort_values("_date").groupby("_date", sort=True):
            for rec in day.itertuples(index=False):
                if _none(rec.player_api_id) is None and counts:
                    top = max(counts.values())
                    filled[(rec.match_api_id, rec.side, rec.slot)] = min(p for p, c in counts.items() if c == top)
            # Only original values count, and only for later dates.
            counts.update(int(p) for p in day.player_api_id if _none(p) is not None)
    expected = lineup.copy()
    expected["player_api_id"] = [
        _none(p) if _none(p) is not None else filled.get((k, s, n))
        for k, s, n, p in zip(lineup.match_api_id, lineup.side, lineup.slot, lineup.player_api_id)]
    assert_same_rows(feature_jobs.lineup_fill(spark, folder).toPandas(), expected)


def _mean(xs):
    xs = [x for x in xs if _none(x) is not None]
    return sum(xs) / len(xs) if xs else None


@pytest.fixture(scope="module")
def squads(spark, folder):
    actual = feature_jobs.lineup_ratings(spark, folder).toPandas()
    by_match: dict = defaultdict(lambda: defaultdict(list))
    for rec in actual.itertuples(index=False):
        for r in RATINGS:
            by_match[rec.match_api_id][(rec.side, r)].append(getattr(rec, r))
    rows = []
    for key, values in by_match.items():
        row = {"match_api_id": key}
        for r in RATINGS:
            h, a = _mean(values[("home", r)]), _mean(values[("away", r)])
            row |= {f"avg_{SHORT[r]}_home": h, f"avg_{SHORT[r]}_away": a,
                    f"{SHORT[r]}_difference": None if h is None or a is None else h - a}
        rows.append(row)
    return pd.DataFrame(rows)


def test_squad_ratings(spark, folder, squads):
    assert_same_rows(feature_jobs.squad_ratings(spark, folder).toPandas(), squads, rel=1e-9, abs_=1e-9)


def test_rating_interaction(spark, folder, squads):
    expected = pd.DataFrame({"match_api_id": squads.match_api_id, **{
        f"{s}_strength_x_acceleration": [
            None if _none(x) is None or _none(y) is None else x * y
            for x, y in zip(squads[f"avg_strength_{s}"], squads[f"avg_acceleration_{s}"])]
        for s in ("home", "away")}})
    assert_same_rows(feature_jobs.rating_interaction(spark, folder).toPandas(), expected, rel=1e-9, abs_=1e-9)


def test_lineup_wide(spark, folder, rated):
    wide = feature_jobs.lineup_wide(spark, folder).toPandas()
    assert len(wide.columns) == 89 and wide.match_api_id.is_unique
    got = {(k, name): _none(v) for k, name, v in
           wide.melt(id_vars="match_api_id").itertuples(index=False, name=None)}
    want = {(rec.match_api_id, f"{r}_{rec.side}_player_{rec.slot}"): _none(getattr(rec, r))
            for rec in rated.itertuples(index=False) for r in RATINGS}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, rel_tol=1e-9)), k


# The assembled feature table: every column group against its step or a plain version.

def _close(a, b, rel=1e-7, abs_=1e-9):
    a, b = _none(a), _none(b)
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)


def test_feature_table_assembles_its_steps(spark, folder, team_inputs, form, player_ewm):
    table = feature_jobs.feature_table(spark, folder).toPandas().set_index("match_api_id")
    details = team_inputs.set_index("match_api_id")
    assert len(table.columns) == 51 and table.index.is_unique
    assert set(table.index) == set(details.index)

    # Lagged values, conversion, weighted form and efficiency: the step jobs, by side.
    lagged = feature_jobs.lagged_match_features(spark, folder).toPandas().set_index("match_api_id")
    conv = feature_jobs.conversion_rate(spark, folder).toPandas().set_index("match_api_id")
    eff = feature_jobs.shot_efficiency(spark, folder).toPandas().set_index("match_api_id")
    for part in (lagged, conv, eff):
        for c in part.columns:
            assert all(_close(table.loc[k, c], v) for k, v in part[c].items()), c
    for rec in form.itertuples(index=False):
        side = "home" if rec.is_home == 1 else "away"
        for m in ("goals_shifted", "shots_shifted", "goals_conversion_rate"):
            for kind in ("avg", "stability"):
                name = f"rolling_{kind}_{m}"
                assert _close(table.loc[rec.match_api_id, f"{name}_{side}"], getattr(rec, name)), name

    # Season points strictly before the match date, over this table's own matches.
    by_team = defaultdict(list)
    for k, r in details.iterrows():
        res = _none(r.result_match)
        for side, team in (("home", _none(r.home_team)), ("away", _none(r.away_team))):
            pts = 3 if res == ("H" if side == "home" else "A") else 1 if res == "D" else 0
            if team is not None:
                by_team[(team, r.season)].append((r.date, pts))
    for k, r in details.iterrows():
        for side, team in (("home", _none(r.home_team)), ("away", _none(r.away_team))):
            want = 0 if team is None else sum(p for d, p in by_team[(team, r.season)] if d < r.date)
            assert table.loc[k, f"points_{side}"] == want, (k, side)

    # Squad means: empty slots filled from the team's earlier lineups, whole-history ratings.
    slots = [(k, side, n, _none(r[f"{side}_team"]), r.date, _none(r[f"{side}_player_{n}"]))
             for k, r in details.iterrows() for side in ("home", "away") for n in range(1, 12)]
    seen = defaultdict(list)
    for k, side, n, team, date, p in slots:
        if team is not None and p is not None:
            seen[(team, n)].append((date, int(p)))
    ratings = player_ewm.set_index("player_api_id")
    values = defaultdict(list)
    for k, side, n, team, date, p in slots:
        if p is None and team is not None:
            counts = Counter(q for d, q in seen[(team, n)] if d < date)
            if counts:
                top = max(counts.values())
                p = min(q for q, c in counts.items() if c == top)
        for r in RATINGS:
            v = _none(ratings.loc[p, r]) if p is not None and p in ratings.index else None
            values[(k, side, r)].append(v)
    for k in details.index:
        for r in RATINGS:
            h, a = _mean(values[(k, "home", r)]), _mean(values[(k, "away", r)])
            assert _close(table.loc[k, f"avg_{SHORT[r]}_home"], h), (k, r)
            assert _close(table.loc[k, f"avg_{SHORT[r]}_away"], a), (k, r)
            assert _close(table.loc[k, f"{SHORT[r]}_difference"], None if h is None or a is None else h - a)
        for s in ("home", "away"):
            x, y = table.loc[k, f"avg_strength_{s}"], table.loc[k, f"avg_acceleration_{s}"]
            want = None if _none(x) is None or _none(y) is None else x * y
            assert _close(table.loc[k, f"{s}_strength_x_acceleration"], want)

    # Calendar columns from the match date.
    for k, r in details.iterrows():
        month = r.date.month
        phase = "early" if month in (8, 9, 10) else "mid" if month in (11, 12, 1) else "late"
        assert table.loc[k, "seasonal_context"] == phase
        assert table.loc[k, "day_of_week"] == r.date.day_name()
        assert bool(table.loc[k, "is_weekend"]) == (r.date.weekday() >= 5)

"""Player impacts solve their equations; season forecasts add up and know nothing of the season."""

from __future__ import annotations

import itertools
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from matchday.operators.boosting import BoostSettings
from matchday.operators import ridge
from matchday.operators.ridge import additive_effects
from matchday.plans.impact import player_impact
from matchday.plans.title_race import final_tables, forecast_title_race
from matchday.session import materialize
from matchday.sources.tables import SLOT_COLUMNS, Tables, table_path

SEASON = "2015/2016"


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-") + "/run"


def current(folder: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(folder, "matches")).sort_values("id").drop_duplicates("match_api_id", keep="last")


def solved_impacts(folder: str, penalty: float = 100.0) -> pd.DataFrame:
    """The same least squares as one dense system of equations."""
    matches = current(folder).dropna(subset=["home_team_goal", "away_team_goal"])
    known = np.sort(pd.read_parquet(table_path(folder, "players")).player_api_id.unique())
    slots = matches[list(SLOT_COLUMNS)].to_numpy(dtype=float)
    row, slot = np.nonzero(np.isin(slots, known))
    item = np.searchsorted(known, slots[row, slot])
    design = np.zeros((len(matches), len(known) + 1))
    np.add.at(design, (row, item), np.where(slot < 11, 1.0, -1.0))
    design[:, -1] = 1
    squares = design.T @ design + penalty * np.diag([1.0] * len(known) + [0.0])
    values = np.linalg.solve(squares, design.T @ (matches.home_team_goal - matches.away_team_goal).to_numpy(dtype=float))
    pairs = pd.DataFrame({"item": item, "row": row}).drop_duplicates().groupby("item").size()
    return pd.DataFrame({"player_api_id": known[pairs.index], "matches": pairs.to_numpy(), "impact": values[pairs.index]})


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_impacts_are_the_least_squares_solution(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = Tables(spark, folder)
    assert_same_rows(player_impact(tables.matches, tables.players).toPandas(), solved_impacts(folder), rel=0, abs_=1e-8)


def test_small_and_empty_effects(spark):
    # Item 2 is on both sides of row 1; row 3 has no items.
    entries = spark.createDataFrame([(1, 1, 1.0), (1, 2, 0.0), (2, 1, -1.0), (2, 3, 2.0)], "row long, item long, weight double")
    targets = spark.createDataFrame([(1, 3.0), (2, -1.0), (3, 1.0)], "row long, target double")
    design = np.array([[1, 0, 0, 1], [-1, 0, 2, 1], [0, 0, 0, 1.0]])
    expected = np.linalg.solve(design.T @ design + np.diag([5, 5, 5, 0.0]), design.T @ [3, -1, 1])
    found = dict(additive_effects(entries, targets, 5.0).collect())
    assert found == pytest.approx(dict(zip((1, 2, 3), expected)), abs=1e-9)
    assert additive_effects(entries.limit(0), targets, 5.0).count() == additive_effects(entries, targets.limit(0), 5.0).count() == 0
    with pytest.raises(ValueError):
        additive_effects(entries, targets, 0.0)


def test_title_chances_equal_those_of_all_outcomes(spark):
    # Made-up chances of four matches between three teams; all 81 outcomes are counted.
    games = [(1, 1, 10, 20, 0.5, 0.3), (1, 2, 20, 30, 0.2, 0.2), (1, 3, 30, 10, 0.6, 0.1), (1, 4, 20, 10, 0.3, 0.4), (2, 5, 7, 8, 1.0, 0.0)]
    columns = "league_id long, match_api_id long, home_team_api_id long, away_team_api_id long, p_home double, p_draw double"
    frame = spark.createDataFrame(games, columns).withColumn("p_away", 1 - F.col("p_home") - F.col("p_draw"))
    expected, titles = dict.fromkeys((10, 20, 30), 0.0), dict.fromkeys((10, 20, 30), 0.0)
    for outcomes in itertools.product(range(3), repeat=4):
        chance, points = 1.0, dict.fromkeys(titles, 0)
        for outcome, (_, _, home, away, win, draw) in zip(outcomes, games):
            chance *= (win, draw, 1 - win - draw)[outcome]
            points[home] += (3, 1, 0)[outcome]
            points[away] += (0, 1, 3)[outcome]
        first = [t for t, p in points.items() if p == max(points.values())]
        for team, won in points.items():
            expected[team] += chance * won
            titles[team] += chance * (team in first) / len(first)
    rows = {(r.league_id, r.team): r for r in final_tables(frame).collect()}
    assert {k: r.matches for k, r in rows.items()} == {(1, 10): 3, (1, 20): 3, (1, 30): 2, (2, 7): 1, (2, 8): 1}
    assert {t: rows[1, t].expected_points for t in expected} == pytest.approx(expected)
    assert {t: rows[1, t].title_chance for t in titles} == pytest.approx(titles, abs=0.02)
    assert (rows[2, 7].title_chance, rows[2, 8].title_chance) == (1.0, 0.0)
    # The points of all runs are too many to be sent to every task.
    assert "Broadcast" not in final_tables(frame)._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_the_season_itself_changes_no_forecast(spark, request, which):
    folder = request.getfixturevalue(which)
    tables = Tables(spark, folder)
    first = forecast_title_race(tables.matches, tables.leagues, new_folder(), runs=2000)
    coming = F.col("season") == SEASON
    changed = tables.matches.withColumns({"home_team_goal": F.when(coming, 9).otherwise(F.col("home_team_goal")), "home_player_1": F.lit(None).cast("long")})
    again = forecast_title_race(changed.repartition(5), tables.leagues, new_folder(), runs=2000).table.toPandas()
    table = first.table.toPandas()
    assert_same_rows(again, table)
    assert table.groupby("league_id").title_chance.sum().to_numpy() == pytest.approx(1.0)
    matches = current(folder).query("season == @SEASON")
    matches = matches[matches.league_id.isin(pd.read_parquet(table_path(folder, "leagues")).id)]
    counts = pd.concat([matches[["league_id", f"{s}_team_api_id"]].set_axis(["league_id", "team"], axis=1) for s in ("home", "away")]).value_counts()
    assert table.set_index(["league_id", "team"]).matches.to_dict() == counts.to_dict()
    chances = first.chances.toPandas()
    assert sorted(chances.match_api_id) == sorted(matches.match_api_id)
    assert (chances.p_home + chances.p_draw + chances.p_away).to_numpy() == pytest.approx(1.0)
    # Past results tell something: the chances beat those of a coin with three sides.
    margin = np.sign(matches.set_index("match_api_id").eval("home_team_goal - away_team_goal").dropna())
    chances = chances.set_index("match_api_id").loc[margin.index]
    assert -np.log(np.select([margin > 0, margin == 0], [chances.p_home, chances.p_draw], chances.p_away)).mean() < np.log(3)


def test_seasons_without_fixtures_or_history(spark, tables_dir):
    tables = Tables(spark, tables_dir)
    none = forecast_title_race(tables.matches, tables.leagues, new_folder(), season="1999/2000", runs=10)
    assert none.chances.count() == none.table.count() == 0
    first = forecast_title_race(tables.matches, tables.leagues, new_folder(), season="2008/2009", runs=500).chances.toPandas()
    assert len(first) and first[["p_home", "p_draw", "p_away"]].to_numpy() == pytest.approx(1 / 3, abs=1e-6)


def test_effects_are_never_broadcast(spark, monkeypatch):
    entries = spark.createDataFrame([(1, 1, 1.0), (1, 2, -1.0), (2, 1, -1.0), (2, 3, 2.0)], "row long, item long, weight double")
    plans = []

    def noted(frame):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return materialize(frame)

    monkeypatch.setattr(ridge, "materialize", noted)
    additive_effects(entries, spark.createDataFrame([(1, 3.0), (2, -1.0)], "row long, target double"), 5.0)
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans)

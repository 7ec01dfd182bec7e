"""Final tables forecast before a season starts, from its fixtures and earlier seasons.

A team's strength before a season is its mean goal difference in earlier seasons, recent ones weighing
more, drawn towards 0 while it has few matches. A logistic regression on the difference of both
strengths gives the chances of each match. The season is then played many times by these chances.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.calendar import parse_timestamp
from matchday.operators.matches import DEFAULT_EXCLUDED_SEASON, known_league, latest_match_rows
from matchday.session import materialize

#: Weight of a season against the one after it, and matches without goals that are added to every team's record.
FADE, PRIOR_MATCHES = 0.6, 10.0
#: Times that a season is played. Chances are then within 0.004 of their true values two times out of three.
RUNS = 20_000
#: Runs whose points lie in one row.
RUNS_TOGETHER = 1000
_BEST = "league_id long, part int, top array<int>, teams array<int>"
#: Outcomes in the order of the model's classes.
HOME, DRAW, AWAY = 0, 1, 2


@dataclass(frozen=True)
class TitleRace:
    """``chances``: one row per match of the season; ``table``: one row per league and team."""

    chances: DataFrame
    table: DataFrame


def strengths(played: DataFrame, last: int) -> DataFrame:
    """(team, number, strength) before each season up to number ``last``, for teams with an earlier match.

    ``played`` has one row per match, with the number of its season, both teams and both goals.
    """
    difference = F.col("home_team_goal") - F.col("away_team_goal")
    sides = F.array(F.struct(F.col("home_team_api_id").alias("team"), difference.alias("goals")),
                    F.struct(F.col("away_team_api_id").alias("team"), (-difference).alias("goals")))
    seasons = played.select("number", F.inline(sides)).groupBy("team", "number").agg(F.sum("goals").alias("goals"), F.count("*").alias("matches"))
    # Each season's record counts for all seasons after it.
    later = seasons.where(F.col("number") < last).withColumn("_for", F.explode(F.sequence(F.col("number") + 1, F.lit(last))))
    weight = F.pow(F.lit(FADE), F.col("_for") - F.col("number") - 1)
    return later.groupBy("team", F.col("_for").alias("number")).agg(
        (F.sum(weight * F.col("goals")) / (F.sum(weight * F.col("matches")) + PRIOR_MATCHES)).alias("strength"))


def with_edge(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``edge``, the home team's strength less the away team's before the season; an unknown team's is 0."""
    for side in ("home", "away"):
        one = known.select(F.col("team").alias(f"{side}_team_api_id"), "number", F.col("strength").alias(f"_{side}"))
        matches = matches.join(one, [f"{side}_team_api_id", "number"], "left")
    return matches.withColumn("edge", F.coalesce("_home", F.lit(0.0)) - F.coalesce("_away", F.lit(0.0))).drop("_home", "_away")


def outcome_chances(past: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with the chances ``p_home``, ``p_draw`` and ``p_away``, learnt from the ``past`` matches' edges.

    One made-up match of each outcome between equal teams joins the past, so that no outcome is impossible.
    """
    margin = F.col("home_team_goal") - F.col("away_team_goal")
    outcome = F.when(margin > 0, HOME).when(margin == 0, DRAW).otherwise(AWAY).cast("double")
    equal = past.sparkSession.range(3).select(F.lit(0.0).alias("edge"), F.col("id").cast("double").alias("label"))
    rows = past.select("edge", outcome.alias("label")).unionByName(equal)
    vector = array_to_vector(F.array("edge"))
    model = LogisticRegression(family="multinomial", regParam=1e-4).fit(materialize(rows.withColumn("features", vector)))
    chances = model.transform(wanted.withColumn("features", vector)).withColumn("_p", vector_to_array("probability"))
    # Sums over tasks may differ in their last digits between runs; rounding hides that.
    home, away = (F.round(F.col("_p")[i], 9) for i in (HOME, AWAY))
    return chances.select(*wanted.columns, home.alias("p_home"), (1.0 - home - away).alias("p_draw"), away.alias("p_away"))


def played_points(match_ids: Iterable[int], at_home: Iterable[bool], p_home: Iterable[float], p_draw: Iterable[float],
                  seed: int, runs: int) -> np.ndarray:
    """A team's points in each run. A match's draws follow from the seed and its id, so both teams see one outcome."""
    points = np.zeros(runs, dtype=np.int32)
    for match, home, win, draw in zip(match_ids, at_home, p_home, p_draw):
        luck = np.random.default_rng([seed, int(match) & 0xFFFF_FFFF_FFFF_FFFF]).random(runs)
        points += np.where((luck >= win) & (luck < win + draw), 1, np.where((luck < win) == home, 3, 0)).astype(np.int32)
    return points


def _best(rows: pd.DataFrame) -> pd.DataFrame:
    """The most points in each run of one league and part, and how many teams have them, from several such rows."""
    points = np.stack(rows["top"])
    top = points.max(axis=0)
    teams = np.where(points == top, np.stack(rows["teams"]), 0).sum(axis=0)
    return pd.DataFrame({"league_id": rows["league_id"].iloc[0], "part": rows["part"].iloc[0], "top": [top], "teams": [teams]})


def _best_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby(["league_id", "part"]):
            yield _best(rows)


def _titles(points: pd.Series, top: pd.Series, teams: pd.Series) -> pd.Series:
    """A team's titles in some runs; of one that several teams share, it gets its part."""
    return pd.Series([((own == most) / level).sum() for own, most, level in zip(points, top, teams)], dtype="float64")


def final_tables(chances: DataFrame, seed: int = 42, runs: int = RUNS) -> DataFrame:
    """(league_id, team, matches, expected_points, title_chance) from the chances of a season's matches.

    ``title_chance`` is the share of runs in which the team has its league's most points; teams level at
    the top share a run equally.
    """
    def side(name: str, other: str) -> F.Column:
        return F.struct(F.col(f"{name}_team_api_id").alias("team"), F.lit(name == "home").alias("at_home"),
                        (3 * F.col(f"p_{name}") + F.col("p_draw")).alias("expected"))

    sides = chances.select("league_id", "match_api_id", "p_home", "p_draw", F.inline(F.array(side("home", "away"), side("away", "home"))))
    totals = sides.groupBy("league_id", "team").agg(F.count("*").alias("matches"), F.sum("expected").alias("expected_points"))

    def play(team: pd.DataFrame) -> pd.DataFrame:
        points = played_points(team.match_api_id, team.at_home, team.p_home, team.p_draw, seed, runs)
        parts = [points[i : i + RUNS_TOGETHER] for i in range(0, runs, RUNS_TOGETHER)]
        return pd.DataFrame({"league_id": team.league_id.iloc[0], "team": team.team.iloc[0], "part": range(len(parts)), "points": parts})

    # A group is one team's matches in one season.
    played = materialize(sides.groupBy("league_id", "team").applyInPandas(play, "league_id long, team long, part int, points array<int>"))
    best = played.select("league_id", "part", F.col("points").alias("top"), F.transform("points", lambda p: F.lit(1)).alias("teams"))
    # Tasks compare their own teams first, so only one row per task, league and part is compared across tasks.
    best = best.mapInPandas(_best_of_batches, _BEST).groupBy("league_id", "part").applyInPandas(_best, _BEST)
    # Points of all runs are far larger than the planner can tell, so they are never to be broadcast.
    titles = F.pandas_udf(_titles, "double")
    shares = played.join(best.hint("merge"), ["league_id", "part"]).select("league_id", "team", titles("points", "top", "teams").alias("titles"))
    titles = shares.groupBy("league_id", "team").agg((F.sum("titles") / runs).alias("title_chance"))
    return totals.join(titles.hint("merge"), ["league_id", "team"]).select("league_id", "team", "matches", "expected_points", "title_chance")


def forecast_title_race(matches: DataFrame, leagues: DataFrame, folder: str, season: str = DEFAULT_EXCLUDED_SEASON,
                        seed: int = 42, runs: int = RUNS) -> TitleRace:
    """Forecast the final table of every known league in ``season``, before its first match.

    Only matches of earlier seasons dated before that match are learnt from. The chances of every match are
    written to the new folder ``folder`` first, and the season is played from there.
    """
    columns = ["league_id", "season", "date", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal"]
    current = known_league(latest_match_rows(matches, columns), leagues).withColumn("date", parse_timestamp("date")).drop("id")
    current = materialize(current.where(F.col("season") <= season))
    # One row per season.
    numbers = current.select("season").distinct().withColumn("number", F.row_number().over(Window.orderBy("season")))
    current = current.join(F.broadcast(numbers), "season")
    coming = current.where(F.col("season") == season).drop("home_team_goal", "away_team_goal")
    start, last = coming.agg(F.min("date"), F.coalesce(F.max("number"), F.lit(0))).first()
    past = current.where((F.col("season") < season) & (F.col("date") < F.lit(start)) & F.col("home_team_goal").isNotNull() & F.col("away_team_goal").isNotNull())
    known = materialize(strengths(past, last))
    # Nothing is known before the first season, so its matches say nothing about edges.
    chances = outcome_chances(with_edge(past.where("number > 1"), known), with_edge(coming, known))
    chances.select("match_api_id", "league_id", "date", "home_team_api_id", "away_team_api_id", "p_home", "p_draw", "p_away").write.mode("errorifexists").parquet(f"{folder}/chances")
    chances = matches.sparkSession.read.parquet(f"{folder}/chances")
    return TitleRace(chances, final_tables(chances, seed, runs))

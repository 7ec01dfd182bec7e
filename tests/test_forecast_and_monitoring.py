"""Season forecasts use nothing from the future; logged predictions get their results."""

from __future__ import annotations

import tempfile
from collections import Counter
from dataclasses import dataclass

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frames import assert_same_rows
from matchday.operators.boosting import BoostSettings
from matchday.plans.features import FEATURE_COLUMNS
from matchday.plans.forecast import forecast_features, forecast_season
from matchday.plans.monitoring import fill_results, prediction_report
from matchday.sources.bundle import append_prediction_log, read_prediction_log
from matchday.sources.tables import PAYLOAD_COLUMNS, Tables, table_path

SEASON = "2015/2016"


@dataclass(frozen=True)
class ChangedTables(Tables):
    """The tables as if every match and snapshot dated ``since`` or later had gone quite differently."""

    since: str = ""

    @property
    def matches(self) -> DataFrame:
        late = F.col("date") >= self.since
        rows = super().matches
        swapped = {f"{a}_team_goal": F.when(late, F.col(f"{b}_team_goal") + 3).otherwise(F.col(f"{a}_team_goal")) for a, b in (("home", "away"), ("away", "home"))}
        other = {c: F.when(late, F.lit(f"<{c}><value><team>1</team><homepos>99</homepos></value></{c}>")).otherwise(F.col(c)) for c in PAYLOAD_COLUMNS if c != "possession"}
        return rows.withColumns(swapped | other)

    @property
    def player_attributes(self) -> DataFrame:
        return super().player_attributes.withColumn("strength", F.when(F.col("date") >= self.since, F.lit(1.0)).otherwise(F.col("strength")))


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_the_future_changes_no_predictor(spark, request, which):
    folder = request.getfixturevalue(which)
    dates = sorted(pd.read_parquet(table_path(folder, "matches"), columns=["date", "season"]).query("season == @SEASON").date)
    since = dates[len(dates) // 2]
    before, after = (forecast_features(t).where(F.col("date") <= F.lit(since).cast("timestamp_ntz")).drop("result_match").toPandas()
                     for t in (Tables(spark, folder), ChangedTables(spark, folder, since=since)))
    assert (before.season == SEASON).any() and set(before.columns) == {*FEATURE_COLUMNS, "league_id", "measured"} - {"result_match"}
    assert before.momentum_home.notna().any() and before.avg_strength_home.notna().any() and (before.streak_home > 0).any()
    assert_same_rows(after, before, rel=0, abs_=0)


def test_every_match_of_the_season_is_forecast(spark, tables_dir):
    out = forecast_season(Tables(spark, tables_dir), tempfile.mkdtemp(prefix="forecast-") + "/run", settings=BoostSettings(max_rounds=3, patience=2))
    rows = out.forecasts.toPandas().set_index("match_api_id")
    matches = pd.read_parquet(table_path(tables_dir, "matches")).sort_values("id").drop_duplicates("match_api_id", keep="last")
    leagues = pd.read_parquet(table_path(tables_dir, "leagues"))
    matches = matches[(matches.season == SEASON) & matches.league_id.isin(leagues.id)].set_index("match_api_id")
    assert sorted(rows.index) == sorted(matches.index) and matches.possession.isna().any()
    assert rows.p_home_win.between(0, 1).all() and ((rows.p_home_win > 0.5) == (rows.prediction == "H")).all()
    margin = (matches.home_team_goal - matches.away_team_goal).dropna()
    assert rows.result_match.dropna().to_dict() == {i: "H" if d > 0 else "A" if d < 0 else "D" for i, d in margin.items()}
    metrics, judged = out.metrics.first(), rows[rows.result_match.notna()]
    assert metrics.rows == len(judged) and metrics.tp == ((judged.prediction == "H") & (judged.result_match == "H")).sum()


def test_a_season_without_matches(spark, tables_dir):
    out = forecast_season(Tables(spark, tables_dir), tempfile.mkdtemp(prefix="forecast-") + "/run", season="1999/2000")
    assert out.forecasts.count() == out.metrics.count() == 0


MATCHES = "id long, match_api_id long, home_team_goal int, away_team_goal int"


def test_results_are_filled_in_once(spark):
    # Made-up matches: a corrected score, a missing goal, and one that the match table doesn't have.
    matches = [(1, 10, 2, 0), (2, 11, 0, 1), (3, 12, 1, 1), (4, 13, None, 1), (5, 10, 0, 0), (6, 14, 3, 1)]
    scored = [(10, "s1", 1, "H"), (11, "s1", 1, "H"), (12, "s1", 2, "not_H"), (13, "s1", 2, "H"), (14, "s1", 1, "not_H"), (99, "s2", 1, "H"), (14, "s2", 1, "H")]
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    batch = spark.createDataFrame([(*r, 0.6) for r in scored], "match_api_id long, season string, stage int, prediction string, confidence double")
    append_prediction_log(batch, log)
    append_prediction_log(batch.limit(1), log)
    first = {r.uuid: r for r in read_prediction_log(spark, log).collect()}
    frame = spark.createDataFrame(matches, MATCHES)

    def results() -> dict:
        rows = {r.uuid: r for r in read_prediction_log(spark, log).collect()}
        assert rows.keys() == first.keys()
        assert all(r.asDict() | {"result_match": None} == first[i].asDict() for i, r in rows.items())
        return {r.match_api_id: r.result_match for r in rows.values()}

    assert fill_results(log, frame) == 6 and fill_results(log, frame) == 0
    assert results() == {10: "D", 11: "A", 12: "D", 13: None, 14: "H", 99: None}
    report = {(r.season, r.stage): r[2:] for r in prediction_report(read_prediction_log(spark, log)).collect()}
    assert report == {("s1", 1): (4, 4, 1, 0, 3, 1, 0.0), ("s1", 2): (2, 1, 0, 0, 0, 0, 0.0), ("s2", 1): (2, 1, 1, 1, 0, 0, 1.0)}
    # A later correction replaces results, also by nothing.
    corrected = frame.unionByName(spark.createDataFrame([(7, 11, 4, 1), (8, 12, None, None)], MATCHES))
    assert fill_results(log, corrected) == 2 and fill_results(log, corrected) == 0
    assert results() == {10: "D", 11: "H", 12: None, 13: None, 14: "H", 99: None}
    append_prediction_log(batch.limit(2), log)
    assert Counter(r.result_match for r in read_prediction_log(spark, log).collect())[None] == 5


def test_report_of_an_empty_log(spark):
    log = tempfile.mkdtemp(prefix="log-") + "/log"
    append_prediction_log(spark.createDataFrame([], "match_api_id long, season string, stage int, prediction string, confidence double"), log)
    assert fill_results(log, spark.createDataFrame([], MATCHES)) == 0
    assert prediction_report(read_prediction_log(spark, log)).count() == 0

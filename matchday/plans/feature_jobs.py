"""Jobs for the feature steps, each taking ``(spark, tables_dir)``.

Steps that start from the match details build them with the extraction plan
of the default league. Lineup and rating jobs work on the current version
of every match in the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.calendar import parse_timestamp
from matchday.operators import lineups as L
from matchday.operators import matches as M
from matchday.plans import features as FT
from matchday.plans.extract import extract_matches, match_details
from matchday.session import ensure_checkpoint_dir, materialize
from matchday.sources.checked_csv import read_checked_csv, write_csv
from matchday.sources.staging import new_run_folder
from matchday.sources.tables import SIDES, SLOT_COLUMNS, load_tables

LINEUP_COLUMNS = ("match_api_id", "side", "slot", "player_api_id")


def details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_details(load_tables(spark, tables_dir))


def clip_possession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extracted possession shares clamped into 0 to 100."""
    return FT.clip_possession(details(spark, tables_dir)).select(
        "match_api_id", "home_possession", "away_possession")


def lagged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.lagged_rows(FT.team_series(FT.clip_possession(details(spark, tables_dir))))


def lagged_match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's goals, shots and possession from its team's previous match."""
    from matchday.operators.timeline import attach_sides

    rows = lagged_rows(spark, tables_dir)
    return attach_sides(rows, ["goals_shifted", "shots_shifted", "possession_shifted"]).select(
        "match_api_id", *FT.LAGGED_COLUMNS)


def conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's lagged goals over its lagged shots."""
    lagged = lagged_match_features(spark, tables_dir)
    return lagged.select("match_api_id", *[
        FT.conversion_rate(f"{s}_goals_shifted", f"{s}_shots_shifted").alias(f"goals_conversion_rate_{s}")
        for s in SIDES])


def form_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.form_rows(lagged_rows(spark, tables_dir))


def ewm_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running weighted means (span 5) of each team's lagged goals, shots and conversion."""
    return form_rows(spark, tables_dir).select(
        "match_api_id", "is_home", "rolling_avg_goals_shifted", "rolling_avg_shots_shifted",
        "rolling_avg_goals_conversion_rate")


def ewm_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias-corrected weighted deviations (span 5) of the same team series."""
    return form_rows(spark, tables_dir).select(
        "match_api_id", "is_home", "rolling_stability_goals_shifted",
        "rolling_stability_shots_shifted", "rolling_stability_goals_conversion_rate")


def shot_efficiency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted deviation of lagged goals over that of lagged shots, per side."""
    from matchday.operators.timeline import attach_sides

    rows = form_rows(spark, tables_dir).withColumn(
        "ratio", F.col("rolling_stability_goals_shifted")
        / (F.col("rolling_stability_shots_shifted") + F.lit(FT.EFFICIENCY_EPSILON)))
    return attach_sides(rows, ["ratio"], names={"ratio": ("shot_efficiency_ratio_home",
                                                          "shot_efficiency_ratio_away")})


def feature_table(spark: SparkSession, tables_dir: str, point_in_time: bool = False) -> DataFrame:
    """The 52-column feature table of the default league, one row per match.

    The extraction is staged as a written table first, so the feature plan
    starts from files rather than from the extraction's lineage.
    """
    t = load_tables(spark, tables_dir)
    staged = extract_matches(spark, tables_dir)
    return FT.feature_table(staged, t.player_attributes, point_in_time=point_in_time)


def feature_table_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table with squad ratings from snapshots dated before each match."""
    return feature_table(spark, tables_dir, point_in_time=True)


def feature_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table written as CSV and read back, with rows that break its schema set aside."""
    folder = new_run_folder(ensure_checkpoint_dir(spark), "feature_table_csv")
    path = write_csv(feature_table(spark, tables_dir), f"{folder}/files")
    return read_checked_csv(spark, path, FT.FEATURE_SCHEMA, "match_api_id", f"{folder}/checked").rows


def materialized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table checkpointed in the shared folder, for jobs that read it many times."""
    return materialize(feature_table(spark, tables_dir))


def team_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's teams and lagged numbers with squad, conversion, form, efficiency, calendar,
    rest, momentum and streak columns; the feature table adds season points and drops the teams.
    """
    attributes = load_tables(spark, tables_dir).player_attributes
    return FT.team_features(extract_matches(spark, tables_dir), attributes)


def current_lineup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked long lineup of the current matches, with each side's team and the match date."""
    t = load_tables(spark, tables_dir)
    m = M.latest_match_rows(t.matches, ["date", "home_team_api_id", "away_team_api_id", *SLOT_COLUMNS])
    m = m.withColumn("date", parse_timestamp("date"))
    long = M.lineup_lookup(m, t.players, carry=("date", "home_team_api_id", "away_team_api_id"))
    return (long.withColumn("team", F.when(F.col("side") == "home", F.col("home_team_api_id"))
                            .otherwise(F.col("away_team_api_id")))
            .drop("home_team_api_id", "away_team_api_id"))


def lineup_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty slots filled with the team's most frequent earlier player in that slot."""
    return L.lineup_fill(current_lineup(spark, tables_dir)).select(*LINEUP_COLUMNS)


def player_rating_ewm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's weighted mean of four ratings over the whole snapshot history."""
    return L.player_rating_ewm(load_tables(spark, tables_dir).player_attributes)


def lineup_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four ratings for every lineup slot from the player's whole history."""
    rated = L.lineup_ratings(current_lineup(spark, tables_dir).select(*LINEUP_COLUMNS),
                             player_rating_ewm(spark, tables_dir))
    return rated.select(*LINEUP_COLUMNS, *L.LINEUP_RATINGS)


def lineup_ratings_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot ratings from snapshots dated strictly before the match."""
    lineup = current_lineup(spark, tables_dir).select(*LINEUP_COLUMNS, "date")
    rated = L.lineup_ratings_asof(lineup, load_tables(spark, tables_dir).player_attributes)
    return rated.select(*LINEUP_COLUMNS, *L.LINEUP_RATINGS)


def squad_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-side squad means of four ratings and home minus away."""
    out = L.squad_ratings(lineup_ratings(spark, tables_dir))
    return out.select("match_api_id", *[c for r in ("overall", "strength", "aggression", "acceleration")
                                        for c in (f"avg_{r}_home", f"avg_{r}_away", f"{r}_difference")])


def rating_interaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squad strength times mean squad acceleration, per side."""
    sq = L.squad_ratings(lineup_ratings(spark, tables_dir))
    return sq.select("match_api_id", *[
        L.interaction(f"avg_strength_{s}", f"avg_acceleration_{s}").alias(f"{s}_strength_x_acceleration")
        for s in SIDES])


def lineup_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot ratings pivoted to one row per match with 88 named columns."""
    return L.lineup_wide(lineup_ratings(spark, tables_dir))

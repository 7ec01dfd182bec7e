"""Jobs over the raw match table: results, calendar, payloads, profiles, lookups and series.

Each job takes a session and the folder holding the source tables and
returns a lazy DataFrame. Unless a job says otherwise it works on the
current version of each match: one row per ``match_api_id``, the row with
the largest ``id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.calendar import day_name, is_weekend, parse_timestamp, season_phase
from matchday.functions.results import match_points as points_expr
from matchday.functions.results import match_result as result_expr
from matchday.functions.results import win_flag as win_expr
from matchday.functions.xml import count_equal, element_texts, last_int
from matchday.operators import matches as M
from matchday.operators import profile as P
from matchday.operators import series as S
from matchday.operators.asof import previous_match, probe_points
from matchday.operators.audit import broken_references
from matchday.operators.events import match_events as flat_events
from matchday.operators.timeline import match_team_rows, with_series_key
from matchday.session import ensure_checkpoint_dir
from matchday.sources.staging import new_run_folder
from matchday.sources.tables import SIDES, SLOT_COLUMNS, load_tables, table_path
from matchday.streaming.standings import follow_standings, match_stream, standings

TIMELINE_COLUMNS = ("match_api_id", "is_home", "team", "season", "stage", "date",
                    "team_goal", "opponent_goal")


def current_matches(spark: SparkSession, tables_dir: str, columns: Sequence[str]) -> DataFrame:
    """The current row of every match, narrowed to ``columns`` before the exchange."""
    return M.latest_match_rows(load_tables(spark, tables_dir).matches, columns)


def match_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-way result of each match from its two scores."""
    m = current_matches(spark, tables_dir, ["home_team_goal", "away_team_goal"])
    return m.select("match_api_id", result_expr().alias("result_match"))


def xml_shot_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shots on target per side, counted in each match's own shoton payload."""
    # Payloads become two numbers before the exchange that picks current rows.
    counted = (load_tables(spark, tables_dir).matches
               .select("id", "match_api_id", "home_team_api_id", "away_team_api_id",
                       element_texts("shoton", "team").alias("_teams"))
               .withColumns({f"{s}_shots": count_equal("_teams", f"{s}_team_api_id") for s in SIDES})
               .drop("_teams"))
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(f"{s}_team_api_id").alias("team"),
                               F.col(f"{s}_shots").alias("shots")) for s in SIDES])
    return M.latest_match_rows(counted).select("match_api_id", F.inline(sides))


def xml_last_possession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last home and away possession reading of each match's own payload."""
    readings = load_tables(spark, tables_dir).matches.select(
        "id", "match_api_id", last_int("possession", "homepos").alias("homepos"),
        last_int("possession", "awaypos").alias("awaypos"))
    return M.latest_match_rows(readings).drop("id")


def season_phase_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season phase of each match from its month."""
    m = current_matches(spark, tables_dir, ["date"])
    return m.select("match_api_id", season_phase(parse_timestamp("date")).alias("seasonal_context"))


def weekday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English weekday name and weekend flag of each match date."""
    m = current_matches(spark, tables_dir, ["date"]).withColumn("_d", parse_timestamp("date"))
    return m.select("match_api_id", day_name("_d").alias("day_of_week"),
                    is_weekend("_d").alias("is_weekend"))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, distinct match ids and sorted seasons of the raw match table."""
    return P.table_profile(load_tables(spark, tables_dir).matches)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw match table."""
    return P.null_profile(load_tables(spark, tables_dir).matches)


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows and repeated copies in the raw match table."""
    return P.duplicate_profile(load_tables(spark, tables_dir).matches)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per three-way result, null included."""
    return P.class_counts(match_result(spark, tables_dir), "result_match", "matches")


def match_filter(spark: SparkSession, tables_dir: str, league_id: int = M.DEFAULT_LEAGUE_ID,
                 excluded_season: str = M.DEFAULT_EXCLUDED_SEASON) -> DataFrame:
    """Current matches of one league carrying a possession payload, one season excluded."""
    t = load_tables(spark, tables_dir)
    # Only the payload's presence matters, so carry a flag instead of the text.
    m = M.latest_match_rows(t.matches.withColumn("_has_possession", F.col("possession").isNotNull()),
                            ["league_id", "season", "_has_possession"])
    kept = M.match_filter(m, t.leagues, league_id, excluded_season,
                          present=F.col("_has_possession"))
    return kept.select("match_api_id", "league_id", "season")


def parse_match_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text dates of matches and player snapshots as timestamps; bad text fails the job."""
    t = load_tables(spark, tables_dir)
    m = current_matches(spark, tables_dir, ["date"]).select(
        F.lit("matches").alias("source"), "id", "date")
    a = t.player_attributes.select(F.lit("player_attributes").alias("source"), "id", "date")
    return m.unionByName(a).select("source", "id", parse_timestamp("date").alias("date"))


def timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Team timeline of the current matches: one row per team per match."""
    m = current_matches(spark, tables_dir, ["season", "stage", "date", "home_team_api_id",
                                            "away_team_api_id", "home_team_goal", "away_team_goal"])
    m = m.withColumn("date", parse_timestamp("date")).withColumn("result_match", result_expr())
    return match_team_rows(m, keep=("match_api_id", "season", "stage", "date", "result_match"))


def team_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long table with one row per team per match, own and opponent goals."""
    return timeline(spark, tables_dir).select(*TIMELINE_COLUMNS)


def match_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League points each side earned: 3 for a win, 1 for a draw, 0 otherwise."""
    return timeline(spark, tables_dir).select("match_api_id", "is_home", "team",
                                              points_expr().alias("points"))


def win_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each side won its match."""
    return timeline(spark, tables_dir).select("match_api_id", "is_home", "team",
                                              win_expr().alias("win"))


def scored_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timeline with points and win flags, partitioned once by team for every window."""
    tl = timeline(spark, tables_dir).withColumns({"points": points_expr(), "win": win_expr()})
    return with_series_key(tl)


def season_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's season points from matches strictly before its date."""
    tl = S.season_points(scored_timeline(spark, tables_dir), out="points_before")
    return tl.select("match_api_id", "is_home", "team", F.col("points_before").alias("points"))


def win_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive wins just before each match, across venues and seasons."""
    tl = S.win_streak(scored_timeline(spark, tables_dir))
    return tl.select("match_api_id", "is_home", "team", "streak")


def rest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole days since the team's previous match in the same role."""
    tl = S.rest_days(scored_timeline(spark, tables_dir))
    return tl.select("match_api_id", "is_home", "team", "rest_period")


def momentum_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope of season points over the five earlier same-role matches, lagged one more row."""
    tl = S.season_points(scored_timeline(spark, tables_dir), out="points_before")
    tl = S.momentum_slope(tl, points="points_before")
    return tl.select("match_api_id", "is_home", "team", "momentum")


def points_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season points of every team of a season on every match date of that season."""
    return probe_points(scored_timeline(spark, tables_dir))


def previous_match_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each side's latest earlier match at either venue, any season."""
    tl = previous_match(scored_timeline(spark, tables_dir))
    return tl.select("match_api_id", F.when(F.col("is_home") == 1, F.lit("home"))
                     .otherwise(F.lit("away")).alias("side"), "team",
                     F.col("previous.match_api_id").alias("previous_match_api_id"))


def distinct_match_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-row duplicates of the raw match table collapsed, with their copy counts."""
    return M.distinct_rows_with_copies(load_tables(spark, tables_dir).matches, ["id", "match_api_id"])


def conflicting_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match ids with more than one distinct row."""
    return M.conflicting_match_ids(load_tables(spark, tables_dir).matches)


def league_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current matches joined to their league."""
    m = current_matches(spark, tables_dir, ["league_id"])
    return (M.league_matches(m, load_tables(spark, tables_dir).leagues)
            .select("match_api_id", "league_id", "league_name"))


def team_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home and away team ids resolved against the team table."""
    m = current_matches(spark, tables_dir, ["home_team_api_id", "away_team_api_id"])
    out = M.team_lookup(m, load_tables(spark, tables_dir).teams)
    return out.select("match_api_id", "home_team", "away_team", "home_team_name", "away_team_name")


def lineup_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long lineup with every slot checked against the player table."""
    m = current_matches(spark, tables_dir, list(SLOT_COLUMNS))
    out = M.lineup_lookup(m, load_tables(spark, tables_dir).players)
    return out.select("match_api_id", "side", "slot", "player_api_id")


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown leagues, teams and players, and players without ratings, that current matches mention."""
    t = load_tables(spark, tables_dir)
    m = current_matches(spark, tables_dir, ["league_id", "home_team_api_id", "away_team_api_id", *SLOT_COLUMNS])
    return broken_references(m, t.leagues, t.teams, t.players, t.player_attributes)


def match_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every goal, shot, foul, card, cross, corner and possession reading of all current matches."""
    out = new_run_folder(ensure_checkpoint_dir(spark), "match_events")
    return flat_events(load_tables(spark, tables_dir).matches, out).events


def live_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of every league and season, kept current over a stream of all match deliveries."""
    table = new_run_folder(ensure_checkpoint_dir(spark), "standings")
    follow_standings(match_stream(spark, table_path(tables_dir, "matches")), table)
    return standings(spark, table)

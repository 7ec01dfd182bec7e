"""Extraction: raw source tables to the match details table of one league.

The league filter reaches the scan, payloads of the rows it leaves
are read into four numbers before any exchange (so no XML text is shuffled),
rows that a later row of their match replaces are dropped and the rest is
stored once. Then team and player ids are checked against
their tables, and each side takes the shots and possession of its team's
previous kept match from a window over the team timeline.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.calendar import parse_timestamp
from matchday.functions.results import match_result
from matchday.functions.xml import count_equal, element_texts, last_int
from matchday.operators import matches as M
from matchday.operators.asof import previous_match
from matchday.operators.timeline import attach_sides, team_rows, with_series_key
from matchday.session import ensure_checkpoint_dir, materialize
from matchday.sources.staging import (MATCH_DETAILS, new_run_folder, read_match_details, replace_table,
                                        write_match_details)
from matchday.sources.tables import SIDES, SLOT_COLUMNS, SLOTS, Tables, load_tables

PAYLOAD_NUMBERS = ("home_team_shots", "away_team_shots", "last_homepos", "last_awaypos")


def payload_numbers(matches: DataFrame) -> DataFrame:
    """Replace the shoton and possession payloads by the numbers extraction needs.

    Shots count ``team`` elements equal to each side's team id; possession is
    the last ``homepos`` and ``awaypos`` reading.
    """
    teams = element_texts("shoton", "team")
    return (matches
            .withColumn("_teams", teams)
            .withColumns({
                "home_team_shots": count_equal("_teams", "home_team_api_id"),
                "away_team_shots": count_equal("_teams", "away_team_api_id"),
                "last_homepos": last_int("possession", "homepos"),
                "last_awaypos": last_int("possession", "awaypos"),
            })
            .drop("_teams", "shoton", "possession"))


def check_lineups(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Null every slot whose player is not in the player table, keeping each slot's own column."""
    long = M.lineup_lookup(matches.select("match_api_id", *SLOT_COLUMNS), players)
    wide = long.groupBy("match_api_id").agg(*[
        F.max(F.when((F.col("side") == side) & (F.col("slot") == slot), F.col("player_api_id")))
        .alias(M.slot_column(side, slot))
        for side in SIDES for slot in SLOTS])
    return matches.drop(*SLOT_COLUMNS).join(wide, "match_api_id", "left")


def previous_payloads(details: DataFrame) -> DataFrame:
    """Shots and possession of each side's previous kept match, one row per match.

    ``{side}_shoton`` counts the team's own shots in that match; possession
    reads that match's last ``homepos`` for the home side and ``awaypos`` for
    the away side, whichever side the team had there. No previous match, or
    a null team, gives 0.
    """
    rows = team_rows(
        details,
        home={"team": "home_team", "team_shots": "home_team_shots"},
        away={"team": "away_team", "team_shots": "away_team_shots"},
        keep=("match_api_id", "date", "last_homepos", "last_awaypos"))
    rows = previous_match(with_series_key(rows), carry=("team_shots", "last_homepos", "last_awaypos"))
    prev = F.col("previous")
    rows = rows.select(
        "match_api_id", "is_home",
        F.coalesce(prev["team_shots"], F.lit(0)).cast("int").alias("shoton"),
        F.coalesce(F.when(F.col("is_home") == 1, prev["last_homepos"])
                   .otherwise(prev["last_awaypos"]), F.lit(0)).cast("int").alias("possession"))
    return attach_sides(rows, ["shoton", "possession"])


def kept_matches(tables: Tables, columns: Sequence[str], league_id: int | None = M.DEFAULT_LEAGUE_ID,
                 excluded_season: str | None = M.DEFAULT_EXCLUDED_SEASON, payload: str | None = "possession",
                 prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """The current rows that extraction keeps, narrowed to ``columns``; ``prepare`` runs before rows are shuffled."""
    raw = tables.matches.select("id", "match_api_id", "league_id", "season", *columns, *({payload} - {None, *columns}))
    wanted = M.match_filter(raw, tables.leagues, league_id, excluded_season, payload)
    # A row outside the filter may be the current one, so versions are told from all rows' ids.
    newest = tables.matches.groupBy(F.col("match_api_id").alias("_match")).agg(F.max("id").alias("_newest"))
    if payload not in columns:
        wanted = wanted.drop(payload or "")
    return M.latest_match_rows(prepare(wanted)).join(
        newest, F.col("match_api_id").eqNullSafe(F.col("_match")) & F.col("id").eqNullSafe(F.col("_newest")),
        "left_semi")


def split_keys(tables: Tables) -> DataFrame:
    """(match_api_id, season, stage, result_match) of the matches that the feature table has: all that splits need."""
    kept = kept_matches(tables, ["stage", "home_team_goal", "away_team_goal"])
    return kept.select("match_api_id", "season", "stage", match_result().alias("result_match"))


def match_details(tables: Tables, league_id: int | None = M.DEFAULT_LEAGUE_ID,
                  excluded_season: str | None = M.DEFAULT_EXCLUDED_SEASON, payload: str | None = "possession") -> DataFrame:
    """The match details table of one league, with the fixed 35-column schema.

    ``None`` lifts a condition: all known leagues, no excluded season, matches with or without the payload.
    """
    columns = ["stage", "date", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal", *SLOT_COLUMNS, "shoton", "possession"]
    # The joins below read these rows several times, and reading payloads is the dearest step.
    kept = materialize(kept_matches(tables, columns, league_id, excluded_season, payload, payload_numbers))
    kept = kept.withColumn("date", parse_timestamp("date"))
    kept = M.team_lookup(kept, tables.teams).drop("home_team_name", "away_team_name")
    kept = check_lineups(kept, tables.players)
    kept = kept.withColumn("result_match", match_result())
    out = kept.join(previous_payloads(kept), "match_api_id", "left")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in MATCH_DETAILS.fields])


def extract_matches(spark: SparkSession, tables_dir: str, league_id: int = M.DEFAULT_LEAGUE_ID,
                    excluded_season: str | None = M.DEFAULT_EXCLUDED_SEASON,
                    staging_dir: str | None = None) -> DataFrame:
    """Build, stage and read back the match details table of one league.

    The table ``match_details`` in ``staging_dir`` (by default the session's
    shared checkpoint folder) is replaced, in date order, and the written copy
    is returned, so later steps start from it instead of recomputing the
    extraction.
    """
    details = match_details(load_tables(spark, tables_dir), league_id, excluded_season)
    table = f"{(staging_dir or ensure_checkpoint_dir(spark)).rstrip('/')}/match_details"
    return replace_table(details.orderBy("date", "match_api_id"), table)


def extract_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match details of the default league, staged and read back."""
    return extract_matches(spark, tables_dir)


def match_details_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the default league's match details as CSV, then read every file back by header."""
    details = match_details(load_tables(spark, tables_dir))
    path = write_match_details(details, new_run_folder(ensure_checkpoint_dir(spark), "match_details_csv"))
    return read_match_details(spark, path)

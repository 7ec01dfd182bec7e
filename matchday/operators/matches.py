"""Cleaning, filtering and lookups on the raw match table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.sources.tables import SIDES, SLOTS

DEFAULT_LEAGUE_ID = 1729
DEFAULT_EXCLUDED_SEASON = "2015/2016"


def latest_match_rows(matches: DataFrame, columns: Sequence[str] | None = None,
                      key: str = "match_api_id", version: str = "id") -> DataFrame:
    """One row per match key: the row with the largest row id.

    A corrected match arrives as a later row under a new id, and rows that
    share an id are identical copies, so the largest id is the current
    version. Pass ``columns`` to keep the shuffle narrow; the row-number
    filter lets Spark drop older versions before the exchange.
    """
    cols = list(columns) if columns is not None else matches.columns
    for c in (key, version):
        if c not in cols:
            cols.append(c)
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return (matches.select(*cols)
            .withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse rows identical in every column; nulls compare equal."""
    return df.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a whole row, nulls included; equal exactly for rows equal in every column.

    Grouping on it compares rows with long payload texts without shuffling the texts.
    """
    return F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)


def distinct_rows_with_copies(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns of each distinct row of ``df``, with ``copies``, the number of identical raw rows."""
    rows = df.select(*keep, row_digest(df).alias("_digest"))
    return rows.groupBy(*keep, "_digest").agg(F.count(F.lit(1)).alias("copies")).drop("_digest")


def conflicting_match_ids(matches: DataFrame, key: str = "match_api_id",
                          version: str = "id") -> DataFrame:
    """Keys that still carry several distinct rows once exact copies are removed.

    Such keys would multiply rows in every merge on the key. Rows are compared
    whole, by their digests; only keys with two or more versions survive the
    second aggregation.
    """
    return (distinct_rows_with_copies(matches, [key, version])
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min(version).alias("first_id"),
                 F.max(version).alias("last_id"))
            .filter(F.col("versions") > 1))


def known_league(matches: DataFrame, leagues: DataFrame, league_col: str = "league_id") -> DataFrame:
    """Matches whose league exists in the league table (a semi join on a small dimension)."""
    # Leagues are a fixed dimension (one per country) that does not grow with
    # the match data, so broadcasting it is bounded.
    league_ids = leagues.select(F.col("id").alias("_league_key")).distinct()
    return matches.join(F.broadcast(league_ids), F.col(league_col) == F.col("_league_key"),
                        "left_semi")


def match_filter(matches: DataFrame, leagues: DataFrame, league_id: int | None = DEFAULT_LEAGUE_ID,
                 excluded_season: str | None = DEFAULT_EXCLUDED_SEASON,
                 payload: str | None = "possession", present: Column | None = None) -> DataFrame:
    """Matches of one known league that carry a payload, minus one excluded season.

    Without a ``league_id``, a ``payload`` or an ``excluded_season`` that part isn't asked for; the
    league has to be known in any case.

    An empty payload element still counts as present; only null is absent.
    ``present`` may replace the null test, for inputs that carry a presence
    flag instead of the payload text. On a plain scan the predicates reach
    the Parquet reader as pushed filters.
    """
    cond = F.lit(True) if present is None else present
    if payload is not None and present is None:
        cond = F.col(payload).isNotNull()
    if league_id is not None:
        cond = (F.col("league_id") == F.lit(league_id)) & cond
    if excluded_season is not None:
        cond = cond & (F.col("season").isNull() | (F.col("season") != F.lit(excluded_season)))
    return known_league(matches.filter(cond), leagues)


def league_matches(matches: DataFrame, leagues: DataFrame) -> DataFrame:
    """Inner join of matches to their league, carrying the league name."""
    names = leagues.select(F.col("id").alias("_league_key"), F.col("name").alias("league_name"))
    return (matches.join(F.broadcast(names), F.col("league_id") == F.col("_league_key"), "inner")
            .drop("_league_key"))


def team_lookup(matches: DataFrame, teams: DataFrame, home_col: str = "home_team_api_id",
                away_col: str = "away_team_api_id") -> DataFrame:
    """Resolve both team ids against the team table; unknown ids become null.

    Adds ``home_team``, ``away_team`` and their long names. The team table
    grows with the data, so the joins are left to the planner (broadcast
    only under its size threshold, sort-merge otherwise).
    """
    t = teams.select("team_api_id", "team_long_name").dropDuplicates(["team_api_id"])
    out = matches
    for side, col in (("home", home_col), ("away", away_col)):
        side_t = t.select(F.col("team_api_id").alias(f"{side}_team"),
                          F.col("team_long_name").alias(f"{side}_team_name"))
        out = out.join(side_t, F.col(col) == F.col(f"{side}_team"), "left")
    return out


def slot_column(side: str, slot: int) -> str:
    return f"{side}_player_{slot}"


def lineup_long(matches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per match, side and slot with the slot's raw player id.

    The 22 slot columns become rows with one generator over the scan instead
    of 22 separate projections, so a single join can check them.
    """
    entries = [F.struct(F.lit(side).alias("side"), F.lit(slot).alias("slot"),
                        F.col(slot_column(side, slot)).alias("player_api_id"))
               for side in SIDES for slot in SLOTS]
    return matches.select("match_api_id", *carry, F.inline(F.array(*entries)))


def left_join_nullable_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where many left keys may be null.

    Null keys never match, yet an outer join would send all of them to one
    reducer. They bypass the join and come back with null right columns.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    unmatched = left.filter(F.col(key).isNull()).select(
        "*", *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols])
    return matched.unionByName(unmatched)


def lineup_lookup(matches: DataFrame, players: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Long lineup with each slot checked against the player table.

    ``player_api_id`` keeps the slot's own id when the player exists, else
    null. One left join serves all 22 slots.
    """
    known = players.select(F.col("player_api_id").alias("_known_player")).distinct()
    long = lineup_long(matches, carry).withColumnRenamed("player_api_id", "_raw_player")
    checked = left_join_nullable_key(
        long.withColumnRenamed("_raw_player", "_known_player"),
        known.withColumn("_hit", F.lit(True)), "_known_player")
    return (checked.withColumn("player_api_id",
                               F.when(F.col("_hit"), F.col("_known_player")))
            .drop("_hit", "_known_player"))

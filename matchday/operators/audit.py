"""Checks of the references between source tables before an extraction relies on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.tables import SIDES, SLOT_COLUMNS


def broken_references(matches: DataFrame, leagues: DataFrame, teams: DataFrame, players: DataFrame,
                      player_attributes: DataFrame) -> DataFrame:
    """(finding, id, matches): ids that an extraction would drop or blank, and how many matches mention them.

    ``matches`` has one row per match. Findings are ``unknown_league``,
    ``unknown_team``, ``unknown_player`` and, for known players without a
    rating snapshot, ``unrated_player``. Mentions are counted before they meet
    the lookup tables, so a busy league is one row in the join.
    """
    columns = {"league_id": "league", **{f"{s}_team_api_id": "team" for s in SIDES},
               **{c: "player" for c in SLOT_COLUMNS}}
    named = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("id")) for c, kind in columns.items()])
    mentions = (matches.select(F.inline(F.array_distinct(named))).filter(F.col("id").isNotNull())
                .groupBy("kind", "id").agg(F.count(F.lit(1)).alias("matches")))

    def ids(table: DataFrame, column: str, kind: str, listed: bool) -> DataFrame:
        return table.select(F.lit(kind).alias("kind"), F.col(column).alias("id"), F.lit(listed).alias("listed"))

    known = (ids(leagues, "id", "league", True).unionByName(ids(teams, "team_api_id", "team", True))
             .unionByName(ids(players, "player_api_id", "player", True))
             .unionByName(ids(player_attributes, "player_api_id", "player", False))
             .groupBy("kind", "id").agg(F.max("listed").alias("listed"), F.min("listed").alias("unrated")))
    finding = (F.when(~F.coalesce("listed", F.lit(False)), F.concat(F.lit("unknown_"), "kind"))
               .when((F.col("kind") == "player") & F.col("unrated"), F.lit("unrated_player")))
    return (mentions.join(known, ["kind", "id"], "left").select(finding.alias("finding"), "id", "matches")
            .filter(F.col("finding").isNotNull()))

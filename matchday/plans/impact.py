"""What players are worth by the results of the matches that they play in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.matches import latest_match_rows, lineup_long
from matchday.operators.ridge import additive_effects
from matchday.session import materialize
from matchday.sources.tables import SLOT_COLUMNS

PENALTY = 100.0


def player_impact(matches: DataFrame, players: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(player_api_id, matches, impact) of every known player in a lineup of a match with a result.

    ``impact`` is the number of goals by which the player's presence shifts a match towards their side,
    allowing for the home side's advantage, team-mates and opponents. The penalty draws players with few
    matches towards 0; those who always play together share what their side achieves. ``matches`` counts
    each match once, also when a player fills several of its slots.
    """
    current = latest_match_rows(matches, ["home_team_goal", "away_team_goal", *SLOT_COLUMNS])
    current = current.withColumn("target", (F.col("home_team_goal") - F.col("away_team_goal")).cast("double"))
    current = materialize(current.where("target IS NOT NULL").drop("id", "home_team_goal", "away_team_goal"))
    lineup = lineup_long(current).join(players.select("player_api_id"), "player_api_id", "left_semi")
    weight = F.when(F.col("side") == "home", 1.0).otherwise(-1.0)
    entries = materialize(lineup.groupBy(F.col("match_api_id").alias("row"), F.col("player_api_id").alias("item")).agg(F.sum(weight).alias("weight")))
    effects = additive_effects(entries, current.select(F.col("match_api_id").alias("row"), "target"), penalty)
    return entries.groupBy("item").agg(F.count("*").alias("matches")).join(effects.hint("merge"), "item").select(
        F.col("item").alias("player_api_id"), "matches", F.col("effect").alias("impact"))

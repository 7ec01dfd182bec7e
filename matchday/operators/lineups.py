"""Lineups and player ratings: slot fill, rating histories, slot ratings and squad means.

Lineups are long: one row per match, side and slot. That turns 22 joins or
lookups per match into one join on the player key and one aggregation back
to the match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.functions.calendar import as_timestamp_ntz, epoch_micros, parse_timestamp
from matchday.operators.matches import left_join_nullable_key
from matchday.operators.series import ewm
from matchday.operators.timeline import series_key
from matchday.sources.tables import SIDES, SLOTS

# The four ratings carried into match features, in the order they are reported.
LINEUP_RATINGS = ("overall_rating", "acceleration", "strength", "aggression")
RATING_ALPHA = 0.7


def lineup_fill(lineup: DataFrame, team: str = "team", date: str = "date",
                player: str = "player_api_id") -> DataFrame:
    """Fill empty slots with the team's most frequent earlier player in that slot number.

    Counts cover the team's matches dated strictly before this one, at either
    venue and in any season, and only original (unfilled) values; a tie goes
    to the smallest id. ``mode`` runs over a growing strictly-before range
    frame per (team, slot), so each row updates the counts once.
    """
    key = series_key(team, ("match_api_id", "side"))
    w = (Window.partitionBy(key, F.col("slot")).orderBy(epoch_micros(date))
         .rangeBetween(Window.unboundedPreceding, -1))
    earlier = F.mode(F.col(player), True).over(w)
    known = F.col(team).isNotNull() & F.col(date).isNotNull()
    return lineup.withColumn(player, F.coalesce(F.col(player), F.when(known, earlier)))


def distinct_snapshots(attributes: DataFrame, ratings: Sequence[str] = LINEUP_RATINGS) -> DataFrame:
    """Player snapshots with re-imported copies removed, dates parsed.

    Rows equal in every column but ``id`` are one snapshot; the smaller id
    stays, which also orders snapshots that share a date.
    """
    others = [c for c in attributes.columns if c != "id"]
    snaps = attributes.groupBy(*others).agg(F.min("id").alias("id"))
    return snaps.select("id", "player_api_id", parse_timestamp("date").alias("date"), *ratings)


def rating_states(snapshots: DataFrame, ratings: Sequence[str] = LINEUP_RATINGS,
                  alpha: float = RATING_ALPHA, ignore_nulls: bool = False) -> DataFrame:
    """Running weighted mean of each rating at every snapshot of a player, in (date, id) order."""
    return ewm(snapshots, {r: r for r in ratings}, alpha, order=("date", "id"),
               key=[F.col("player_api_id")], ignore_nulls=ignore_nulls)


def player_rating_ewm(attributes: DataFrame, ratings: Sequence[str] = LINEUP_RATINGS,
                      alpha: float = RATING_ALPHA) -> DataFrame:
    """Each player's weighted mean of each rating after the last snapshot (whole history).

    A null rating between values decays the older weight (``o`` times
    ``1 - alpha`` per null); a rating that never has a value gives null.
    """
    states = rating_states(distinct_snapshots(attributes, ratings), ratings, alpha)
    last = F.max_by(F.struct(*ratings), F.struct("date", "id"))
    return (states.filter(F.col("player_api_id").isNotNull())
            .groupBy("player_api_id").agg(last.alias("_r"))
            .select("player_api_id", *[F.col(f"_r.{r}").alias(r) for r in ratings]))


def lineup_ratings(lineup: DataFrame, ratings_by_player: DataFrame,
                   player: str = "player_api_id") -> DataFrame:
    """Attach each slot's player ratings; a null or unknown player gives nulls."""
    return left_join_nullable_key(lineup, ratings_by_player, player)


def lineup_ratings_asof(lineup: DataFrame, attributes: DataFrame, date: str = "date",
                        ratings: Sequence[str] = LINEUP_RATINGS, alpha: float = RATING_ALPHA,
                        player: str = "player_api_id") -> DataFrame:
    """Slot ratings from the player's snapshots dated strictly before the match.

    Running states at each snapshot (nulls skipped without changing later
    weights) are unioned with the slot rows, and each slot row takes the
    latest state of a strictly earlier date per player: an as-of join as one
    window. Of snapshots that share a date, the one with the largest id counts. A slot without such a snapshot gets nulls.
    """
    # Slot rows carry a null state (not a struct of nulls), so ``last`` skips them.
    state_type = T.StructType([T.StructField(r, T.DoubleType()) for r in ratings])
    states = (rating_states(distinct_snapshots(attributes, ratings), ratings, alpha,
                            ignore_nulls=True)
              .filter(F.col("player_api_id").isNotNull())
              .groupBy(F.col("player_api_id").alias(player), F.col("date").alias("_at"))
              .agg(F.max_by(F.struct(*[F.col(r).cast("double").alias(r) for r in ratings]), "id").alias("_state"))
              .withColumn("_slot", F.lit(False)))
    slots = (lineup.filter(F.col(player).isNotNull())
             .withColumns({"_at": as_timestamp_ntz(date), "_state": F.lit(None).cast(state_type),
                           "_slot": F.lit(True)}))
    w = (Window.partitionBy(player).orderBy(epoch_micros("_at"))
         .rangeBetween(Window.unboundedPreceding, -1))
    rated = (slots.unionByName(states, allowMissingColumns=True)
             .withColumn("_prior", F.last("_state", ignorenulls=True).over(w))
             .filter(F.col("_slot"))
             .select(*lineup.columns, *[F.col(f"_prior.{r}").alias(r) for r in ratings]))
    empty = lineup.filter(F.col(player).isNull()).select(
        "*", *[F.lit(None).cast("double").alias(r) for r in ratings])
    return rated.unionByName(empty)


def squad_ratings(rated_lineup: DataFrame, ratings: Sequence[str] = LINEUP_RATINGS,
                  names: dict[str, str] | None = None) -> DataFrame:
    """Per match, each side's mean of each rating over its slots, and home minus away.

    Means skip null slots and are null when a side has no value. ``names``
    maps a rating column to its short name in the output (``overall`` for
    ``overall_rating`` by default).
    """
    short = {r: r.removesuffix("_rating") for r in ratings} | dict(names or {})
    aggs = []
    for r in ratings:
        for side in SIDES:
            aggs.append(F.avg(F.when(F.col("side") == side, F.col(r))).alias(f"avg_{short[r]}_{side}"))
    out = rated_lineup.groupBy("match_api_id").agg(*aggs)
    return out.withColumns({f"{short[r]}_difference":
                            F.col(f"avg_{short[r]}_home") - F.col(f"avg_{short[r]}_away")
                            for r in ratings})


def lineup_wide(rated_lineup: DataFrame, ratings: Sequence[str] = LINEUP_RATINGS) -> DataFrame:
    """One row per match with a column per rating, side and slot (88 for 4 ratings).

    Names look like ``overall_rating_home_player_1``. The slot values are
    known in advance, so this is one aggregation with explicit columns rather
    than a pivot that first scans for its values.
    """
    aggs = [F.max(F.when((F.col("side") == side) & (F.col("slot") == slot), F.col(r)))
            .alias(f"{r}_{side}_player_{slot}")
            for r in ratings for side in SIDES for slot in SLOTS]
    return rated_lineup.groupBy("match_api_id").agg(*aggs)


def interaction(a: str | Column, b: str | Column) -> Column:
    """Product of two squad means; null when either is null."""
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    return ca * cb

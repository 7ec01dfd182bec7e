"""Feature plans: match details and player history to the 52-column feature table.

The plan has two branches that each end in one aggregation on the match id:

* the team branch turns every match into two team rows, exchanges them once
  on the team key, and computes every per-team column there: lagged goals,
  shots and possession, conversion, weighted form and its deviation, shot
  efficiency, season points, momentum, rest and streak;
* the lineup branch turns the 22 slots into rows, fills empty slots,
  attaches player ratings by one join on the player key and averages them
  per side.

Both meet the per-match columns (result, calendar) in two joins on the match id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.functions.calendar import clip_range, day_name, is_weekend, season_phase
from matchday.functions.folds import span_to_alpha
from matchday.functions.results import match_points, win_flag
from matchday.operators import lineups as L
from matchday.operators import matches as M
from matchday.operators import series as S
from matchday.operators.asof import previous_match
from matchday.operators.timeline import attach_sides, team_rows, with_series_key
from matchday.sources.tables import SIDES, SLOTS

FORM_SPAN = 5
MOMENTUM_WINDOW = 5
EFFICIENCY_EPSILON = 0.00001
FORM_SERIES = ("goals_shifted", "goals_conversion_rate", "shots_shifted")
SQUAD_NAMES = ("overall", "strength", "aggression", "acceleration")
KEY_COLUMNS = ("match_api_id", "season", "stage", "date", "result_match")
LAGGED_COLUMNS = tuple(f"{s}_{m}_shifted" for s in SIDES for m in ("goals", "shots", "possession"))

# Column order of the feature table.
FEATURE_COLUMNS = (
    *KEY_COLUMNS,
    "points_home", "points_away",
    *LAGGED_COLUMNS,
    *[c for r in SQUAD_NAMES for c in (f"avg_{r}_home", f"avg_{r}_away", f"{r}_difference")],
    "goals_conversion_rate_home", "goals_conversion_rate_away",
    "home_strength_x_acceleration", "away_strength_x_acceleration",
    *[f"rolling_{kind}_{m}_{s}" for m in FORM_SERIES for kind in ("avg", "stability") for s in SIDES],
    "shot_efficiency_ratio_home", "shot_efficiency_ratio_away",
    "seasonal_context", "day_of_week", "is_weekend",
    *[f"{c}_{s}" for c in ("rest_period", "momentum", "streak") for s in SIDES],
)
_FEATURE_TYPES = {
    **{c: T.LongType() for c in ("match_api_id", "points_home", "points_away")},
    **{c: T.StringType() for c in ("season", "result_match", "seasonal_context", "day_of_week")},
    **{c: T.IntegerType() for c in ("stage", *LAGGED_COLUMNS, *[f"{c}_{s}" for c in ("rest_period", "streak") for s in SIDES])},
    "date": T.TimestampNTZType(),
    "is_weekend": T.BooleanType(),
}
FEATURE_SCHEMA = T.StructType([T.StructField(c, _FEATURE_TYPES.get(c, T.DoubleType())) for c in FEATURE_COLUMNS])
# The lagged match table with what is known of each side's team; season points come later.
TEAM_FEATURE_COLUMNS = (*KEY_COLUMNS, "home_team", "away_team",
                        *[c for c in FEATURE_COLUMNS if c not in (*KEY_COLUMNS, "points_home", "points_away")])
# Bookkeeping and leakage columns kept out of the predictors.
NON_PREDICTORS = ("match_api_id", "season", "stage", "date", "result_match", "points_home", "points_away")
PREDICTORS = tuple(c for c in FEATURE_COLUMNS if c not in NON_PREDICTORS)
CATEGORICAL = ("seasonal_context", "day_of_week", "is_weekend")


def clip_possession(details: DataFrame, lo: int = 0, hi: int = 100) -> DataFrame:
    """Clamp both possession shares into ``[lo, hi]``; nulls stay null."""
    return details.withColumns({f"{s}_possession": clip_range(f"{s}_possession", lo, hi)
                                for s in SIDES})


def clean_details(details: DataFrame) -> DataFrame:
    """Drop whole-row repeats and clamp possession before any feature is computed."""
    return clip_possession(M.distinct_rows(details))


def team_series(details: DataFrame) -> DataFrame:
    """Team rows of the match details, exchanged once on the team key."""
    rows = team_rows(
        details,
        home={"team": "home_team", "goals": "home_team_goal", "shots": "home_shoton",
              "possession": "home_possession"},
        away={"team": "away_team", "goals": "away_team_goal", "shots": "away_shoton",
              "possession": "away_possession"},
        keep=("match_api_id", "season", "stage", "date", "result_match"))
    rows = rows.withColumns({"points": match_points(), "win": win_flag()})
    return with_series_key(rows)


def lagged_rows(series: DataFrame) -> DataFrame:
    """Each team's goals, shots and possession on its previous row in season, stage, date order."""
    return S.lag_values(series, {"goals_shifted": "goals", "shots_shifted": "shots",
                                 "possession_shifted": "possession"},
                        order=S.SEASON_STAGE_ORDER)


def lagged_rows_before(series: DataFrame) -> DataFrame:
    """The same from each team's latest match dated before this one, and its run of wins up to then.

    A postponed match is played after later stages; by date, no row ever sees it too early.
    """
    runs = S.win_streak(series).withColumn("_run", F.when(F.col("win") == 1, F.col("streak") + 1).otherwise(F.lit(0)))
    rows = previous_match(runs, carry=("goals", "shots", "possession", "_run"))
    rows = rows.withColumns({f"{c}_shifted": F.col(f"previous.{c}") for c in ("goals", "shots", "possession")})
    return rows.withColumn("streak", F.when(F.col("team").isNotNull(), F.coalesce("previous._run", F.lit(0))).cast("int")).drop("previous", "_run")


def conversion_rate(goals: str, shots: str) -> F.Column:
    """Goals over shots when shots > 0, else 0 (also for null shots); null goals with shots stay null."""
    g, s = F.col(goals).cast("double"), F.col(shots)
    return F.when(s > 0, g / s.cast("double")).otherwise(F.lit(0.0))


def form_rows(lagged: DataFrame, span: float = FORM_SPAN, order: Sequence[str] = S.SEASON_STAGE_ORDER) -> DataFrame:
    """Weighted means and deviations of lagged goals, conversion and lagged shots per team."""
    rows = lagged.withColumn("goals_conversion_rate", conversion_rate("goals_shifted", "shots_shifted"))
    return S.ewm(rows, {f"rolling_avg_{m}": m for m in FORM_SERIES}, span_to_alpha(span),
                 order=order,
                 std={f"rolling_stability_{m}": m for m in FORM_SERIES})


def team_side_columns(details: DataFrame, span: float = FORM_SPAN,
                      momentum_window: int = MOMENTUM_WINDOW, by_date: bool = False) -> DataFrame:
    """Every per-team feature, computed on one team-partitioned timeline, back on the match row."""
    series = team_series(details)
    rows = lagged_rows_before(series) if by_date else S.win_streak(lagged_rows(series))
    rows = S.season_points(rows, out="points_before")
    rows = S.momentum_slope(rows, points="points_before", window=momentum_window)
    rows = S.rest_days(rows)
    # Weighted form comes last: the planner can't see that its rows still lie by team.
    rows = form_rows(rows, span, S.DATE_ORDER if by_date else S.SEASON_STAGE_ORDER)
    rows = rows.withColumn(
        "shot_efficiency_ratio",
        F.col("rolling_stability_goals_shifted")
        / (F.col("rolling_stability_shots_shifted") + F.lit(EFFICIENCY_EPSILON)))
    per_team = ["points_before", "goals_shifted", "shots_shifted", "possession_shifted",
                "goals_conversion_rate", *[f"rolling_{k}_{m}" for m in FORM_SERIES for k in ("avg", "stability")],
                "shot_efficiency_ratio", "rest_period", "momentum", "streak"]
    names = {
        "points_before": ("points_home", "points_away"),
        "goals_conversion_rate": ("goals_conversion_rate_home", "goals_conversion_rate_away"),
    }
    for c in per_team:
        if c in ("goals_shifted", "shots_shifted", "possession_shifted"):
            names[c] = (f"home_{c}", f"away_{c}")
        elif c not in names:
            names[c] = (f"{c}_home", f"{c}_away")
    return attach_sides(rows, per_team, names=names)


def details_lineup(details: DataFrame) -> DataFrame:
    """Long lineup of the match details with each side's team and the match date."""
    entries = [F.struct(F.lit(side).alias("side"), F.lit(slot).alias("slot"),
                        F.col(f"{side}_team").alias("team"),
                        F.col(f"{side}_player_{slot}").alias("player_api_id"))
               for side in SIDES for slot in SLOTS]
    return details.select("match_api_id", "date", F.inline(F.array(*entries)))


def squad_columns(details: DataFrame, attributes: DataFrame, point_in_time: bool = False,
                  fill: bool = True) -> DataFrame:
    """Per-side squad means of four ratings, and their differences, per match.

    Empty slots are filled from the team's earlier lineups first. Ratings use
    the player's whole history by default; ``point_in_time`` uses only
    snapshots dated before the match, which any honest backtest needs.
    """
    lineup = details_lineup(details)
    if fill:
        lineup = L.lineup_fill(lineup)
    if point_in_time:
        rated = L.lineup_ratings_asof(lineup, attributes)
    else:
        rated = L.lineup_ratings(lineup, L.player_rating_ewm(attributes))
    return L.squad_ratings(rated)


def match_features(details: DataFrame, attributes: DataFrame, point_in_time: bool = False,
                   span: float = FORM_SPAN, momentum_window: int = MOMENTUM_WINDOW, by_date: bool = False) -> DataFrame:
    """Every feature column beside the match's keys and teams, one row per match of the details table.

    Team columns follow seasons and stages. With ``by_date`` they use only matches dated before each
    match, as a forecast has to.
    """
    details = clean_details(details)
    base = details.select(*KEY_COLUMNS, "home_team", "away_team")
    team = team_side_columns(details, span, momentum_window, by_date)
    squad = squad_columns(details, attributes, point_in_time)
    return (base.join(team, "match_api_id", "left").join(squad, "match_api_id", "left")
            .withColumns({
                "home_strength_x_acceleration": L.interaction("avg_strength_home", "avg_acceleration_home"),
                "away_strength_x_acceleration": L.interaction("avg_strength_away", "avg_acceleration_away"),
                "seasonal_context": season_phase("date"),
                "day_of_week": day_name("date"),
                "is_weekend": is_weekend("date"),
            }))


def feature_table(details: DataFrame, attributes: DataFrame, point_in_time: bool = False,
                  span: float = FORM_SPAN, momentum_window: int = MOMENTUM_WINDOW, by_date: bool = False) -> DataFrame:
    """The 52-column feature table, one row per match of the details table."""
    return match_features(details, attributes, point_in_time, span, momentum_window, by_date).select(*FEATURE_COLUMNS)


def team_features(details: DataFrame, attributes: DataFrame) -> DataFrame:
    """The lagged match table with both teams' squad, form, calendar, rest, momentum and streak columns."""
    return match_features(details, attributes).select(*TEAM_FEATURE_COLUMNS)

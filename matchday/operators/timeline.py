"""The team timeline: two rows per match, one per side, and the way back.

Most features are time series per team. Turning each match into a home row
and an away row gives one long table that a single exchange on the team key
serves for every per-team window; ``attach_sides`` folds the results back to
one row per match with one aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEAM_KEY = "_team_key"


def team_rows(df: DataFrame, home: Mapping[str, str | Column], away: Mapping[str, str | Column],
              keep: Sequence[str] = ()) -> DataFrame:
    """Union-all of the home and away views of each row, in one pass over ``df``.

    ``home`` and ``away`` map output names to source columns; they must name
    the same outputs. ``is_home`` is 1 for the home view and 0 for the away one.
    """
    if set(home) != set(away):
        raise ValueError(f"home and away views differ: {sorted(set(home) ^ set(away))}")
    names = list(home)

    def view(mapping: Mapping[str, str | Column], flag: int) -> Column:
        fields = [F.lit(flag).alias("is_home")]
        for n in names:
            src = mapping[n]
            fields.append((F.col(src) if isinstance(src, str) else src).alias(n))
        return F.struct(*fields)

    # The two views must agree in type; cast each field to the wider of the two.
    probe = df.select(view(home, 1).alias("h"), view(away, 0).alias("a")).schema
    h_type, a_type = probe["h"].dataType, probe["a"].dataType
    for hf, af in zip(h_type.fields, a_type.fields):
        if hf.dataType != af.dataType:
            raise ValueError(f"home and away types differ for {hf.name}: {hf.dataType} vs {af.dataType}")
    return df.select(*keep, F.inline(F.array(view(home, 1), view(away, 0))))


def match_team_rows(matches: DataFrame, home_team: str = "home_team_api_id",
                    away_team: str = "away_team_api_id",
                    home_goal: str = "home_team_goal", away_goal: str = "away_team_goal",
                    keep: Sequence[str] = ("match_api_id", "season", "stage", "date"),
                    extra: Mapping[str, tuple[str | Column, str | Column]] | None = None) -> DataFrame:
    """Team timeline of a match table: own and opponent goals per side.

    ``extra`` maps further output names to a (home source, away source) pair.
    """
    home = {"team": home_team, "team_goal": home_goal, "opponent_goal": away_goal}
    away = {"team": away_team, "team_goal": away_goal, "opponent_goal": home_goal}
    for name, (h, a) in (extra or {}).items():
        home[name] = h
        away[name] = a
    return team_rows(matches, home, away, keep)


def series_key(team: str = "team", row_id: Sequence[str] = ("match_api_id", "is_home")) -> Column:
    """Window partition key for per-team series.

    A known team is its own series. A row with a null team belongs to no
    series, so it gets a key of its own; grouping all null teams together
    would both mix unrelated rows and pile them into one task.
    """
    t = F.col(team)
    return F.struct(t.alias("team"),
                    *[F.when(t.isNull(), F.col(c)).alias(c) for c in row_id])


def with_series_key(df: DataFrame, team: str = "team",
                    row_id: Sequence[str] = ("match_api_id", "is_home")) -> DataFrame:
    """Add the series key and hash-partition on it once for all later windows."""
    return df.withColumn(TEAM_KEY, series_key(team, row_id)).repartition(F.col(TEAM_KEY))


def attach_sides(team_df: DataFrame, columns: Sequence[str], key: str = "match_api_id",
                 names: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """Put per-team values back on the match row, under home and away names.

    By default ``c`` becomes ``home_c`` and ``away_c``; ``names`` overrides
    that per column with a (home name, away name) pair. One aggregation on
    the match key serves every column.
    """
    names = dict(names or {})
    aggs = []
    for c in columns:
        h, a = names.get(c, (f"home_{c}", f"away_{c}"))
        aggs.append(F.max(F.when(F.col("is_home") == 1, F.col(c))).alias(h))
        aggs.append(F.max(F.when(F.col("is_home") == 0, F.col(c))).alias(a))
    return team_df.groupBy(key).agg(*aggs)

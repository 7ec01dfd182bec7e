"""As-of lookups on the team timeline, expressed as windows instead of self joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions.calendar import epoch_micros
from matchday.operators.series import running_sum_before
from matchday.operators.timeline import TEAM_KEY, series_key


def previous_match(timeline: DataFrame, carry: Sequence[str] = (), team: str = "team",
                   date: str = "date", out: str = "previous") -> DataFrame:
    """Add ``out``: the team's latest row dated strictly before this one, at either venue.

    Among several rows on that date the larger ``match_api_id`` wins. The
    result is a struct of ``match_api_id`` and the ``carry`` columns of that
    row, null when there is none. A running ``max`` of a struct ordered by
    (date, match id) over a strictly-before range frame replaces the sort and
    head per row of a self join.
    """
    key = F.col(TEAM_KEY) if TEAM_KEY in timeline.columns else series_key(team)
    us = epoch_micros(date)
    w = Window.partitionBy(key).orderBy(us).rangeBetween(Window.unboundedPreceding, -1)
    packed = F.struct(us.alias("_us"), F.col("match_api_id"), *[F.col(c) for c in carry])
    latest = F.max(F.when(F.col(team).isNotNull() & F.col(date).isNotNull(), packed)).over(w)
    fields = ["match_api_id", *carry]
    return timeline.withColumn(
        out, F.when(F.col(team).isNotNull() & F.col(date).isNotNull() & latest.isNotNull(),
                    F.struct(*[latest[c].alias(c) for c in fields])))


def probe_points(timeline: DataFrame, points: str = "points", team: str = "team",
                 season: str = "season", date: str = "date") -> DataFrame:
    """Season points of every team of a season on every match date of that season.

    Probes are (team, season, date) for each team seen in a season and each
    date with a match in it, played that day or not. They are unioned into
    the timeline with no points, one strictly-before running sum per
    (team, season) serves probes and matches alike, and only probes are kept.
    Teams and dates meet by an equi-join on season.
    """
    played = timeline.filter(F.col(team).isNotNull() & F.col(date).isNotNull())
    teams = played.select(team, season).distinct()
    dates = played.select(season, date).distinct()
    probes = (teams.join(dates, season)
              .select(team, season, date, F.lit(0).alias(points), F.lit(True).alias("_probe")))
    rows = played.select(team, season, date, F.col(points).cast("int").alias(points),
                         F.lit(False).alias("_probe"))
    both = probes.unionByName(rows)
    summed = running_sum_before(both, points, "_before", [F.col(team), F.col(season)], date)
    return summed.filter("_probe").select(team, season, date, F.col("_before").alias("points"))

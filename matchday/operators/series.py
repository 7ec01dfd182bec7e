"""Per-series window operators: lags, running points, streaks, rest, momentum, weighted form.

Every operator takes a long table with one row per entity and event, a key
column naming the series, and order columns; all but weighted form use built-in
window functions, so the work is one exchange on the key plus a sort per distinct
ordering. Frames that must not see rows sharing the current timestamp use a
range frame on epoch microseconds ending one microsecond before the row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.functions.calendar import epoch_micros, whole_days_between
from matchday.functions.folds import WeightedFold
from matchday.operators.timeline import TEAM_KEY, series_key

SEASON_STAGE_ORDER = ("season", "stage", "date", "match_api_id")
DATE_ORDER = ("date", "match_api_id")


def _key(df: DataFrame, team: str) -> tuple[DataFrame, Column]:
    if TEAM_KEY in df.columns:
        return df, F.col(TEAM_KEY)
    return df, series_key(team)


def _known(team: str, date: str | None = None) -> Column:
    cond = F.col(team).isNotNull()
    if date is not None:
        cond = cond & F.col(date).isNotNull()
    return cond


def lag_values(df: DataFrame, columns: Mapping[str, str], order: Sequence[str] = SEASON_STAGE_ORDER,
               team: str = "team", offset: int = 1) -> DataFrame:
    """Add ``out = lag(src, offset)`` per series for each ``out: src`` pair.

    Null for the series' first rows and for rows without a team. An unknown
    source column raises before any job runs.
    """
    missing = [src for src in columns.values() if src not in df.columns]
    if missing:
        raise ValueError(f"columns to lag are missing: {missing}")
    df, key = _key(df, team)
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumns({out: F.when(_known(team), F.lag(src, offset).over(w))
                           for out, src in columns.items()})


def running_sum_before(df: DataFrame, value: str, out: str, partition: Sequence[str | Column],
                       date: str = "date") -> DataFrame:
    """Sum of ``value`` over the partition's rows dated strictly before this row; 0 without any."""
    us = epoch_micros(date)
    w = (Window.partitionBy(*partition).orderBy(us)
         .rangeBetween(Window.unboundedPreceding, -1))
    return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0)).cast("bigint"))


def season_points(df: DataFrame, points: str = "points", out: str = "points_before",
                  team: str = "team", season: str = "season", date: str = "date") -> DataFrame:
    """Points from the team's same-season matches strictly before this date, either venue.

    Same-date matches do not count; no history, a null team or a null date gives 0.
    """
    df, key = _key(df, team)
    df = running_sum_before(df, points, out, [key, F.col(season)], date)
    return df.withColumn(out, F.when(_known(team, date), F.col(out)).otherwise(F.lit(0)).cast("bigint"))


def win_streak(df: DataFrame, win: str = "win", out: str = "streak",
               order: Sequence[str] = DATE_ORDER, team: str = "team") -> DataFrame:
    """Consecutive wins directly before each row, across venues and seasons.

    ``rn - 1 - (row number of the latest earlier non-win)`` counts the run
    without collecting it; draws, losses and unknown results break it.
    """
    df, key = _key(df, team)
    w = Window.partitionBy(key).orderBy(*order)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_rn", F.row_number().over(w))
    last_break = F.max(F.when(F.coalesce(F.col(win), F.lit(0)) != 1, F.col("_rn"))).over(earlier)
    streak = F.col("_rn") - 1 - F.coalesce(last_break, F.lit(0))
    return df.withColumn(out, F.when(_known(team), streak).cast("int")).drop("_rn")


def rest_days(df: DataFrame, out: str = "rest_period", role: Sequence[str] = ("is_home",),
              order: Sequence[str] = DATE_ORDER, team: str = "team", date: str = "date") -> DataFrame:
    """Whole days since the previous row of the same team and role; null for the first."""
    df, key = _key(df, team)
    w = Window.partitionBy(key, *role).orderBy(*order)
    prev = F.lag(date, 1).over(w)
    return df.withColumn(out, F.when(_known(team, date), whole_days_between(prev, F.col(date))))


def momentum_slope(df: DataFrame, points: str = "points_before", out: str = "momentum",
                   window: int = 5, role: Sequence[str] = ("is_home",),
                   order: Sequence[str] = DATE_ORDER, team: str = "team") -> DataFrame:
    """Least-squares slope of ``points`` over the ``window`` rows ending two rows back.

    The frame is rows ``-(window + 1)`` to ``-2`` of the team and role; the
    slope is null unless all ``window`` rows exist with values. Positions are
    row numbers, which the slope does not depend on beyond their spacing.
    """
    df, key = _key(df, team)
    w = Window.partitionBy(key, *role).orderBy(*order)
    frame = w.rowsBetween(-(window + 1), -2)
    df = df.withColumn("_rn", F.row_number().over(w).cast("double"))
    y = F.col(points).cast("double")
    slope = F.regr_slope(y, F.col("_rn")).over(frame)
    full = F.count(y).over(frame) == window
    return df.withColumn(out, F.when(_known(team) & full, slope)).drop("_rn")


def ewm(df: DataFrame, columns: Mapping[str, str], alpha: float, order: Sequence[str],
        key: Sequence[str | Column] | None = None, team: str = "team",
        std: Mapping[str, str] | None = None, ignore_nulls: bool = False) -> DataFrame:
    """Running exponentially weighted mean (and deviation) per series, current row included.

    ``columns`` maps output mean names to source columns and ``std`` maps
    output deviation names to source columns; outputs replace columns of
    their names. Rows without a value repeat
    the outputs of the one before. With ``ignore_nulls`` missing values do
    not decay the weight of older ones.

    Every series is read once, in order, and only a few numbers are carried
    from row to row, so neither time nor memory depends on how long it is.
    """
    std = dict(std or {})
    sources = sorted(set(columns.values()) | set(std.values()))
    missing = [s for s in sources if s not in df.columns]
    if missing:
        raise ValueError(f"columns to smooth are missing: {missing}")
    if key is None:
        df, k = _key(df, team)
        part: list[str | Column] = [k]
        known = _known(team)
    else:
        part = list(key)
        known = F.lit(True)
    outputs, n_means = [*columns.items(), *std.items()], len(columns)
    kept = [c for c in df.columns if c not in columns and c not in std]
    # The window brings each series together in order; the sort says that this order is relied on.
    series = df.withColumn("_start", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) == 1)
    series = series.sortWithinPartitions(*part, *order)

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = {s: WeightedFold(alpha, ignore_nulls) for s in sources}
        for b in batches:
            starts = b["_start"].to_pylist()
            found = {s: folds[s].outputs(starts, b[s].cast(pa.float64()).to_pylist()) for s in sources}
            values = [found[source][i >= n_means] for i, (_, source) in enumerate(outputs)]
            arrays = [*[b[c] for c in kept], *[pa.array(v, pa.float64()) for v in values]]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, *[name for name, _ in outputs]])

    schema = T.StructType([*[df.schema[c] for c in kept], *[T.StructField(name, T.DoubleType()) for name, _ in outputs]])
    out = series.mapInArrow(folded, schema)
    return out.withColumns({name: F.when(known, F.col(name)) for name, _ in outputs}) if key is None else out

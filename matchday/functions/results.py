"""Match outcome expressions: three-way result, league points and win flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOME_WIN, DRAW, AWAY_WIN = "H", "D", "A"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_result(home_goal: str | Column = "home_team_goal",
                 away_goal: str | Column = "away_team_goal") -> Column:
    """``H``, ``A`` or ``D`` from the two scores; null when either score is null."""
    h, a = _col(home_goal), _col(away_goal)
    return F.when(h > a, F.lit(HOME_WIN)).when(h < a, F.lit(AWAY_WIN)).when(h == a, F.lit(DRAW))


def win_flag(result: str | Column = "result_match", is_home: str | Column = "is_home") -> Column:
    """1 for the home side with ``H`` or the away side with ``A``, else 0 (draws and nulls too)."""
    r, home = _col(result), _col(is_home)
    won = ((home == 1) & (r == HOME_WIN)) | ((home == 0) & (r == AWAY_WIN))
    return F.when(won, F.lit(1)).otherwise(F.lit(0))


def match_points(result: str | Column = "result_match", is_home: str | Column = "is_home") -> Column:
    """League points of one side: 3 for a win, 1 for a draw, 0 for a loss or unknown result."""
    r = _col(result)
    return (F.when(win_flag(result, is_home) == 1, F.lit(3))
            .when(r == DRAW, F.lit(1))
            .otherwise(F.lit(0)))

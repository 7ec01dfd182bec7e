"""Reference SQL (DuckDB dialect) for the weighted form of each team.

Per team, rows run in season, stage, date, match id order. Each series
(lagged goals, lagged shots, conversion) is folded one row at a time in a
recursive query with alpha 1/3 (span 5) and the state (m, v, q, o): the
first value starts m with v = 0 and q = 1; a null decays o by 2/3 and
leaves the outputs as they were; a value x with r = alpha / (o (1 - alpha) + alpha)
sets m += r (x - m), v = (1 - r) (v + r (x - m_old)^2), q = (1 - r)^2 q + r^2
and o = 1. The deviation is sqrt(v / (1 - q)) once q < 1.
"""

from __future__ import annotations

from matchday.plans.extract_sql import MATCH_DETAILS_CTE

_ALPHA = "(CAST(1 AS DOUBLE) / 3)"
_SERIES = {"goals_shifted": "g", "shots_shifted": "s", "goals_conversion_rate": "c"}


def _first(x: str) -> str:
    return (f"CAST({x} AS DOUBLE) AS m_{x}, CAST(0 AS DOUBLE) AS v_{x}, "
            f"CAST(1 AS DOUBLE) AS q_{x}, CAST(1 AS DOUBLE) AS o_{x}")


def _step(x: str) -> str:
    m, v, q, o, new = f"e.m_{x}", f"e.v_{x}", f"e.q_{x}", f"e.o_{x}", f"n.{x}"
    r = f"({_ALPHA} / ({o} * (1 - {_ALPHA}) + {_ALPHA}))"
    value = f"{new} IS NOT NULL AND {m} IS NOT NULL"
    return ",\n         ".join([
        f"CASE WHEN {new} IS NULL THEN {m} WHEN {m} IS NULL THEN {new} "
        f"ELSE {m} + {r} * ({new} - {m}) END AS m_{x}",
        f"CASE WHEN {value} THEN (1 - {r}) * ({v} + {r} * ({new} - {m}) * ({new} - {m})) "
        f"WHEN {new} IS NULL THEN {v} ELSE CAST(0 AS DOUBLE) END AS v_{x}",
        f"CASE WHEN {value} THEN (1 - {r}) * (1 - {r}) * {q} + {r} * {r} "
        f"WHEN {new} IS NULL THEN {q} ELSE CAST(1 AS DOUBLE) END AS q_{x}",
        f"CASE WHEN {new} IS NULL AND {m} IS NOT NULL THEN {o} * (1 - {_ALPHA}) "
        f"ELSE CAST(1 AS DOUBLE) END AS o_{x}",
    ])


_FORM_CTE = MATCH_DETAILS_CTE + f""",
team_rows AS (
  SELECT match_api_id, 1 AS is_home, home_team AS team, season, stage, date,
         home_team_goal AS goals, home_shoton AS shots FROM details
  UNION ALL
  SELECT match_api_id, 0, away_team, season, stage, date, away_team_goal, away_shoton FROM details
),
lagged AS (
  SELECT match_api_id, is_home, team,
         row_number() OVER w AS rn, lag(goals) OVER w AS g, lag(shots) OVER w AS s
  FROM team_rows WHERE team IS NOT NULL
  WINDOW w AS (PARTITION BY team ORDER BY season, stage, date, match_api_id)
),
series AS (
  SELECT *, CASE WHEN s > 0 THEN CAST(g AS DOUBLE) / s ELSE CAST(0 AS DOUBLE) END AS c FROM lagged
),
folded AS (
  SELECT team, rn, match_api_id, is_home,
         {", ".join(_first(x) for x in _SERIES.values())}
  FROM series WHERE rn = 1
  UNION ALL
  SELECT n.team, n.rn, n.match_api_id, n.is_home,
         {",\n         ".join(_step(x) for x in _SERIES.values())}
  FROM folded e JOIN series n ON n.team = e.team AND n.rn = e.rn + 1
),
form AS (
  SELECT match_api_id, is_home,
         {", ".join(f"m_{x} AS rolling_avg_{name}" for name, x in _SERIES.items())},
         {", ".join(f"CASE WHEN q_{x} < 1 THEN sqrt(v_{x} / (1 - q_{x})) END AS rolling_stability_{name}"
                    for name, x in _SERIES.items())}
  FROM folded
  UNION ALL
  SELECT match_api_id, is_home,
         {", ".join(f"CAST(NULL AS DOUBLE) AS rolling_avg_{name}" for name in _SERIES)},
         {", ".join(f"CAST(NULL AS DOUBLE) AS rolling_stability_{name}" for name in _SERIES)}
  FROM team_rows WHERE team IS NULL
)"""

EWM_MEAN_SQL = f"""WITH RECURSIVE {_FORM_CTE}
SELECT match_api_id, is_home, rolling_avg_goals_shifted, rolling_avg_shots_shifted,
       rolling_avg_goals_conversion_rate
FROM form
"""

EWM_STD_SQL = f"""WITH RECURSIVE {_FORM_CTE}
SELECT match_api_id, is_home, rolling_stability_goals_shifted, rolling_stability_shots_shifted,
       rolling_stability_goals_conversion_rate
FROM form
"""

SHOT_EFFICIENCY_SQL = f"""WITH RECURSIVE {_FORM_CTE},
ratio AS (
  SELECT match_api_id, is_home,
         rolling_stability_goals_shifted / (rolling_stability_shots_shifted + 0.00001) AS r
  FROM form
)
SELECT match_api_id,
       max(CASE WHEN is_home = 1 THEN r END) AS shot_efficiency_ratio_home,
       max(CASE WHEN is_home = 0 THEN r END) AS shot_efficiency_ratio_away
FROM ratio GROUP BY match_api_id
"""

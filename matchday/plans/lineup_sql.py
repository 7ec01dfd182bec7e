"""Reference SQL (DuckDB dialect) for player ratings, slot ratings and squad means.

The weighted mean is stated as its recurrence, one snapshot at a time, in a
recursive query: per player, snapshots in (date, id) order after removing
rows equal in every column but id. With alpha 0.7, the first value starts
the mean; a later value x moves it by r (x - m) with
r = alpha / (o (1 - alpha) + alpha), where o is 1 after a value and shrinks
by (1 - alpha) for each null in between.
"""

from __future__ import annotations

from matchday.plans.match_sql import LINEUP
from matchday.sources.tables import SCHEMAS

_RATINGS = ("overall_rating", "acceleration", "strength", "aggression")
_SHORT = {"overall_rating": "overall", "acceleration": "acceleration", "strength": "strength",
          "aggression": "aggression"}
_ALPHA = 0.7
# Snapshots equal in every column but the row id are one snapshot.
_SNAPSHOT_KEY = ", ".join(f.name for f in SCHEMAS["player_attributes"].fields if f.name != "id")


def _step(r: str, ignore_nulls: bool = False) -> str:
    m, o, x = f"e.m_{r}", f"e.o_{r}", f"s.{r}"
    mean = (f"CASE WHEN {x} IS NULL THEN {m} WHEN {m} IS NULL THEN {x} "
            f"ELSE {m} + ({_ALPHA} / ({o} * (1 - {_ALPHA}) + {_ALPHA})) * ({x} - {m}) END AS m_{r}")
    decay = "CAST(1 AS DOUBLE)" if ignore_nulls else f"{o} * (1 - {_ALPHA})"
    weight = (f"CASE WHEN {x} IS NULL AND {m} IS NOT NULL THEN {decay} "
              f"ELSE CAST(1 AS DOUBLE) END AS o_{r}")
    return f"{mean},\n         {weight}"


# The state is typed DOUBLE: a bare 1.0 would make the weight a one-digit decimal.
_FIRST = ",\n         ".join(f"CAST({r} AS DOUBLE) AS m_{r}, CAST(1 AS DOUBLE) AS o_{r}" for r in _RATINGS)
_LAST = ", ".join(f"m_{r} AS {r}" for r in _RATINGS)


def _state_ctes(ignore_nulls: bool) -> str:
    """Distinct snapshots in (date, id) order and the running state after each one."""
    step = ",\n         ".join(_step(r, ignore_nulls) for r in _RATINGS)
    return f"""
snaps AS (
  SELECT player_api_id, strptime(date, '%Y-%m-%d %H:%M:%S') AS ts, min(id) AS id,
         {", ".join(_RATINGS)}
  FROM player_attributes
  GROUP BY {_SNAPSHOT_KEY}
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY player_api_id ORDER BY ts, id) AS rn FROM snaps
),
states AS (
  SELECT player_api_id, rn, ts,
         {_FIRST}
  FROM ordered WHERE rn = 1
  UNION ALL
  SELECT s.player_api_id, s.rn, s.ts,
         {step}
  FROM states e JOIN ordered s ON s.player_api_id = e.player_api_id AND s.rn = e.rn + 1
)"""


PLAYER_EWM_CTE = _state_ctes(False) + f""",
player_ewm AS (
  SELECT player_api_id, {_LAST} FROM states
  QUALIFY rn = max(rn) OVER (PARTITION BY player_api_id)
)"""

PLAYER_RATING_EWM_SQL = f"WITH RECURSIVE {PLAYER_EWM_CTE}\nSELECT * FROM player_ewm"

_RATED = f"""{PLAYER_EWM_CTE},
{LINEUP.strip()},
rated AS (
  SELECT l.match_api_id, l.side, l.slot, l.player_api_id,
         {", ".join(f"p.{r}" for r in _RATINGS)}
  FROM lineup l LEFT JOIN player_ewm p ON l.player_api_id = p.player_api_id
)"""

LINEUP_RATINGS_SQL = f"WITH RECURSIVE {_RATED}\nSELECT * FROM rated"

_SQUAD_COLUMNS = ",\n       ".join(
    f"avg(CASE WHEN side = 'home' THEN {r} END) AS avg_{_SHORT[r]}_home,\n       "
    f"avg(CASE WHEN side = 'away' THEN {r} END) AS avg_{_SHORT[r]}_away,\n       "
    f"avg(CASE WHEN side = 'home' THEN {r} END) - avg(CASE WHEN side = 'away' THEN {r} END) "
    f"AS {_SHORT[r]}_difference"
    for r in _RATINGS)

_SQUADS = f"""{_RATED},
squads AS (
  SELECT match_api_id,
       {_SQUAD_COLUMNS}
  FROM rated GROUP BY match_api_id
)"""

SQUAD_RATINGS_SQL = f"WITH RECURSIVE {_SQUADS}\nSELECT * FROM squads"

RATING_INTERACTION_SQL = f"""WITH RECURSIVE {_SQUADS}
SELECT match_api_id,
       avg_strength_home * avg_acceleration_home AS home_strength_x_acceleration,
       avg_strength_away * avg_acceleration_away AS away_strength_x_acceleration
FROM squads
"""

# Point in time: nulls skipped without decaying older weights, and each slot
# takes the state after the player's last snapshot dated strictly before the
# match (the last of that date in id order).
LINEUP_RATINGS_ASOF_SQL = f"""WITH RECURSIVE {_state_ctes(True)},
day_states AS (
  SELECT player_api_id, ts, {_LAST} FROM states
  QUALIFY rn = max(rn) OVER (PARTITION BY player_api_id, ts)
),
{LINEUP.strip()},
dated AS (
  SELECT l.*, strptime(c.date, '%Y-%m-%d %H:%M:%S') AS match_ts
  FROM lineup l JOIN cur c USING (match_api_id)
)
SELECT d.match_api_id, d.side, d.slot, d.player_api_id, {", ".join(f"p.{r}" for r in _RATINGS)}
FROM dated d ASOF LEFT JOIN day_states p
  ON d.player_api_id = p.player_api_id AND d.match_ts > p.ts
"""

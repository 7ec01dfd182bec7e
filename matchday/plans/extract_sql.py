"""Reference SQL (DuckDB dialect) for extraction.

The previous match of a side is found with a correlated subquery, the
direct statement of "the team's latest kept match strictly before this
date, larger match id first"; XML is read with regular expressions.
"""

from __future__ import annotations

from matchday.plans.match_sql import CURRENT_MATCHES
from matchday.sources.tables import SIDES, SLOTS

_SLOTS = ",\n         ".join(
    f"CASE WHEN k.{side}_player_{i} IN (SELECT player_api_id FROM players) "
    f"THEN k.{side}_player_{i} END AS {side}_player_{i}"
    for side in SIDES for i in SLOTS)

_SLOT_NAMES = ", ".join(f"{side}_player_{i}" for side in SIDES for i in SLOTS)

MATCH_DETAILS_CTE = CURRENT_MATCHES + f""",
kept AS (
  SELECT * FROM cur
  WHERE league_id = 1729 AND league_id IN (SELECT id FROM leagues)
    AND possession IS NOT NULL AND season IS DISTINCT FROM '2015/2016'
),
base AS (
  SELECT k.match_api_id, k.season, k.stage, strptime(k.date, '%Y-%m-%d %H:%M:%S') AS date,
         h.team_api_id AS home_team, a.team_api_id AS away_team,
         k.home_team_goal, k.away_team_goal,
         CASE WHEN k.home_team_goal > k.away_team_goal THEN 'H'
              WHEN k.home_team_goal < k.away_team_goal THEN 'A'
              WHEN k.home_team_goal = k.away_team_goal THEN 'D' END AS result_match,
         {_SLOTS},
         len(list_filter(coalesce(regexp_extract_all(k.shoton, '<team>\\s*(-?[0-9]+)\\s*</team>', 1), []),
                         lambda x: CAST(x AS BIGINT) = k.home_team_api_id)) AS home_team_shots,
         len(list_filter(coalesce(regexp_extract_all(k.shoton, '<team>\\s*(-?[0-9]+)\\s*</team>', 1), []),
                         lambda x: CAST(x AS BIGINT) = k.away_team_api_id)) AS away_team_shots,
         coalesce(TRY_CAST(regexp_extract_all(k.possession, '<homepos>\\s*(-?[0-9]+)\\s*</homepos>', 1)[-1] AS INTEGER), 0) AS hp,
         coalesce(TRY_CAST(regexp_extract_all(k.possession, '<awaypos>\\s*(-?[0-9]+)\\s*</awaypos>', 1)[-1] AS INTEGER), 0) AS ap
  FROM kept k
  LEFT JOIN teams h ON k.home_team_api_id = h.team_api_id
  LEFT JOIN teams a ON k.away_team_api_id = a.team_api_id
),
sides AS (
  SELECT match_api_id, date, home_team AS team, home_team_shots AS shots, hp, ap FROM base
  UNION ALL
  SELECT match_api_id, date, away_team, away_team_shots, hp, ap FROM base
),
details AS (
  SELECT b.match_api_id, b.season, b.stage, b.date, b.away_team, b.home_team,
         b.home_team_goal, b.away_team_goal, b.result_match, {_SLOT_NAMES},
         CAST(coalesce((SELECT s.shots FROM sides s WHERE s.team = b.home_team AND s.date < b.date
                        ORDER BY s.date DESC, s.match_api_id DESC LIMIT 1), 0) AS INTEGER) AS home_shoton,
         CAST(coalesce((SELECT s.shots FROM sides s WHERE s.team = b.away_team AND s.date < b.date
                        ORDER BY s.date DESC, s.match_api_id DESC LIMIT 1), 0) AS INTEGER) AS away_shoton,
         CAST(coalesce((SELECT s.hp FROM sides s WHERE s.team = b.home_team AND s.date < b.date
                        ORDER BY s.date DESC, s.match_api_id DESC LIMIT 1), 0) AS INTEGER) AS home_possession,
         CAST(coalesce((SELECT s.ap FROM sides s WHERE s.team = b.away_team AND s.date < b.date
                        ORDER BY s.date DESC, s.match_api_id DESC LIMIT 1), 0) AS INTEGER) AS away_possession
  FROM base b
)"""

EXTRACT_MATCHES_SQL = f"WITH {MATCH_DETAILS_CTE}\nSELECT * FROM details"

CLIP_POSSESSION_SQL = f"""
WITH {MATCH_DETAILS_CTE}
SELECT match_api_id,
       CASE WHEN home_possession < 0 THEN 0 WHEN home_possession > 100 THEN 100 ELSE home_possession END AS home_possession,
       CASE WHEN away_possession < 0 THEN 0 WHEN away_possession > 100 THEN 100 ELSE away_possession END AS away_possession
FROM details
"""

LAGGED_MATCH_FEATURES_SQL = f"""
WITH {MATCH_DETAILS_CTE},
clipped AS (
  SELECT *,
         CASE WHEN home_possession < 0 THEN 0 WHEN home_possession > 100 THEN 100 ELSE home_possession END AS hpos,
         CASE WHEN away_possession < 0 THEN 0 WHEN away_possession > 100 THEN 100 ELSE away_possession END AS apos
  FROM details
),
rows AS (
  SELECT match_api_id, 1 AS is_home, home_team AS team, season, stage, date,
         home_team_goal AS goals, home_shoton AS shots, hpos AS pos FROM clipped
  UNION ALL
  SELECT match_api_id, 0, away_team, season, stage, date, away_team_goal, away_shoton, apos FROM clipped
),
lagged AS (
  SELECT match_api_id, is_home,
         CASE WHEN team IS NOT NULL THEN lag(goals) OVER w END AS g,
         CASE WHEN team IS NOT NULL THEN lag(shots) OVER w END AS s,
         CASE WHEN team IS NOT NULL THEN lag(pos) OVER w END AS p
  FROM rows
  WINDOW w AS (PARTITION BY team ORDER BY season, stage, date, match_api_id)
)
SELECT match_api_id,
       max(CASE WHEN is_home = 1 THEN g END) AS home_goals_shifted,
       max(CASE WHEN is_home = 1 THEN s END) AS home_shots_shifted,
       max(CASE WHEN is_home = 1 THEN p END) AS home_possession_shifted,
       max(CASE WHEN is_home = 0 THEN g END) AS away_goals_shifted,
       max(CASE WHEN is_home = 0 THEN s END) AS away_shots_shifted,
       max(CASE WHEN is_home = 0 THEN p END) AS away_possession_shifted
FROM lagged GROUP BY match_api_id
"""

CONVERSION_RATE_SQL = f"""
SELECT match_api_id,
       CASE WHEN home_shots_shifted > 0 THEN CAST(home_goals_shifted AS DOUBLE) / home_shots_shifted
            WHEN home_shots_shifted IS NULL OR home_shots_shifted <= 0 THEN 0.0 END AS goals_conversion_rate_home,
       CASE WHEN away_shots_shifted > 0 THEN CAST(away_goals_shifted AS DOUBLE) / away_shots_shifted
            WHEN away_shots_shifted IS NULL OR away_shots_shifted <= 0 THEN 0.0 END AS goals_conversion_rate_away
FROM ({LAGGED_MATCH_FEATURES_SQL}) lagged
"""

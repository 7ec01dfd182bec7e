"""Reference SQL (DuckDB dialect) for the match-level jobs.

Each constant states, over the source tables registered as views under
their own names, what the job of the same name returns. The tests run
both and compare. XML is read with regular expressions here, which agrees
with a real parse on well-formed payloads.
"""

from __future__ import annotations

from matchday.sources.tables import MATCHES, SIDES, SLOTS

CURRENT_MATCHES = """
cur AS (
  SELECT * FROM matches
  QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY id DESC) = 1
)"""

TIMELINE = CURRENT_MATCHES + """,
res AS (
  SELECT *, strptime(date, '%Y-%m-%d %H:%M:%S') AS ts,
         CASE WHEN home_team_goal > away_team_goal THEN 'H'
              WHEN home_team_goal < away_team_goal THEN 'A'
              WHEN home_team_goal = away_team_goal THEN 'D' END AS result_match
  FROM cur
),
tl AS (
  SELECT match_api_id, 1 AS is_home, home_team_api_id AS team, season, stage, ts AS date,
         home_team_goal AS team_goal, away_team_goal AS opponent_goal, result_match,
         CASE WHEN result_match = 'H' THEN 1 ELSE 0 END AS win,
         CASE WHEN result_match = 'H' THEN 3 WHEN result_match = 'D' THEN 1 ELSE 0 END AS points
  FROM res
  UNION ALL
  SELECT match_api_id, 0, away_team_api_id, season, stage, ts,
         away_team_goal, home_team_goal, result_match,
         CASE WHEN result_match = 'A' THEN 1 ELSE 0 END,
         CASE WHEN result_match = 'A' THEN 3 WHEN result_match = 'D' THEN 1 ELSE 0 END
  FROM res
)"""

MATCH_RESULT_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_api_id,
       CASE WHEN home_team_goal > away_team_goal THEN 'H'
            WHEN home_team_goal < away_team_goal THEN 'A'
            WHEN home_team_goal = away_team_goal THEN 'D' END AS result_match
FROM cur
"""

XML_SHOT_COUNT_SQL = f"""
WITH {CURRENT_MATCHES},
teams AS (
  SELECT match_api_id, home_team_api_id, away_team_api_id,
         coalesce(regexp_extract_all(shoton, '<team>\\s*(-?[0-9]+)\\s*</team>', 1), []) AS t
  FROM cur
)
SELECT match_api_id, 'home' AS side, home_team_api_id AS team,
       CAST(len(list_filter(t, lambda x: CAST(x AS BIGINT) = home_team_api_id)) AS INTEGER) AS shots
FROM teams
UNION ALL
SELECT match_api_id, 'away', away_team_api_id,
       CAST(len(list_filter(t, lambda x: CAST(x AS BIGINT) = away_team_api_id)) AS INTEGER)
FROM teams
"""

XML_LAST_POSSESSION_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_api_id,
       coalesce(TRY_CAST(regexp_extract_all(possession, '<homepos>\\s*(-?[0-9]+)\\s*</homepos>', 1)[-1] AS INTEGER), 0) AS homepos,
       coalesce(TRY_CAST(regexp_extract_all(possession, '<awaypos>\\s*(-?[0-9]+)\\s*</awaypos>', 1)[-1] AS INTEGER), 0) AS awaypos
FROM cur
"""

SEASON_PHASE_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_api_id,
       CASE WHEN month(strptime(date, '%Y-%m-%d %H:%M:%S')) IN (8, 9, 10) THEN 'early'
            WHEN month(strptime(date, '%Y-%m-%d %H:%M:%S')) IN (11, 12, 1) THEN 'mid'
            ELSE 'late' END AS seasonal_context
FROM cur
"""

WEEKDAY_FLAGS_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_api_id, dayname(strptime(date, '%Y-%m-%d %H:%M:%S')) AS day_of_week,
       coalesce(isodow(strptime(date, '%Y-%m-%d %H:%M:%S')) IN (6, 7), false) AS is_weekend
FROM cur
"""

TABLE_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT match_api_id) AS distinct_matches,
       list_sort(list(DISTINCT season) FILTER (WHERE season IS NOT NULL)) AS seasons
FROM matches
"""

NULL_PROFILE_SQL = "SELECT * FROM (UNPIVOT (SELECT " + ", ".join(
    f'count(*) FILTER (WHERE "{f.name}" IS NULL) AS "{f.name}"' for f in MATCHES.fields
) + " FROM matches) ON COLUMNS(*) INTO NAME column_name VALUE nulls)"

DUPLICATE_PROFILE_SQL = """
SELECT count(*) AS distinct_rows, coalesce(sum(n - 1), 0) AS repeats
FROM (SELECT *, count(*) AS n FROM matches GROUP BY ALL)
"""

CLASS_COUNTS_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT CASE WHEN home_team_goal > away_team_goal THEN 'H'
            WHEN home_team_goal < away_team_goal THEN 'A'
            WHEN home_team_goal = away_team_goal THEN 'D' END AS result_match,
       count(*) AS matches
FROM cur GROUP BY 1
"""

MATCH_FILTER_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_api_id, league_id, season FROM cur
WHERE league_id = 1729 AND league_id IN (SELECT id FROM leagues)
  AND possession IS NOT NULL AND season IS DISTINCT FROM '2015/2016'
"""

PARSE_MATCH_DATES_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT 'matches' AS source, id, strptime(date, '%Y-%m-%d %H:%M:%S') AS date FROM cur
UNION ALL
SELECT 'player_attributes', id, strptime(date, '%Y-%m-%d %H:%M:%S') FROM player_attributes
"""

TEAM_TIMELINE_SQL = f"""
WITH {TIMELINE}
SELECT match_api_id, is_home, team, season, stage, date, team_goal, opponent_goal FROM tl
"""

MATCH_POINTS_SQL = f"WITH {TIMELINE}\nSELECT match_api_id, is_home, team, points FROM tl"

WIN_FLAG_SQL = f"WITH {TIMELINE}\nSELECT match_api_id, is_home, team, win FROM tl"

SEASON_POINTS_SQL = f"""
WITH {TIMELINE}
SELECT a.match_api_id, a.is_home, a.team,
       CAST(coalesce((SELECT sum(b.points) FROM tl b
                      WHERE b.team = a.team AND b.season = a.season AND b.date < a.date), 0) AS BIGINT) AS points
FROM tl a
"""

WIN_STREAK_SQL = f"""
WITH {TIMELINE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY date, match_api_id) AS rn FROM tl
)
SELECT match_api_id, is_home, team,
       CAST(rn - 1 - coalesce(max(CASE WHEN win <> 1 THEN rn END) OVER (
         PARTITION BY team ORDER BY date, match_api_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS streak
FROM numbered
"""

REST_DAYS_SQL = f"""
WITH {TIMELINE}
SELECT match_api_id, is_home, team,
       CAST(floor(date_diff('second', lag(date) OVER (PARTITION BY team, is_home ORDER BY date, match_api_id),
                            date) / 86400) AS INTEGER) AS rest_period
FROM tl
"""

MOMENTUM_SLOPE_SQL = f"""
WITH {TIMELINE},
pts AS (
  SELECT a.*, coalesce((SELECT sum(b.points) FROM tl b
                        WHERE b.team = a.team AND b.season = a.season AND b.date < a.date), 0) AS before
  FROM tl a
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY team, is_home ORDER BY date, match_api_id) AS rn FROM pts
)
SELECT match_api_id, is_home, team,
       CASE WHEN count(before) OVER w = 5 THEN regr_slope(before, rn) OVER w END AS momentum
FROM numbered
WINDOW w AS (PARTITION BY team, is_home ORDER BY date, match_api_id ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING)
"""

POINTS_ASOF_SQL = f"""
WITH {TIMELINE},
probes AS (
  SELECT DISTINCT t.team, t.season, d.date
  FROM (SELECT DISTINCT team, season FROM tl) t
  JOIN (SELECT DISTINCT season, date FROM tl) d USING (season)
)
SELECT p.team, p.season, p.date,
       CAST(coalesce(sum(tl.points), 0) AS BIGINT) AS points
FROM probes p LEFT JOIN tl ON tl.team = p.team AND tl.season = p.season AND tl.date < p.date
GROUP BY p.team, p.season, p.date
"""

PREVIOUS_MATCH_ASOF_SQL = f"""
WITH {TIMELINE}
SELECT a.match_api_id, CASE WHEN a.is_home = 1 THEN 'home' ELSE 'away' END AS side, a.team,
       (SELECT b.match_api_id FROM tl b WHERE b.team = a.team AND b.date < a.date
        ORDER BY b.date DESC, b.match_api_id DESC LIMIT 1) AS previous_match_api_id
FROM tl a
"""

DISTINCT_MATCH_ROWS_SQL = """
SELECT id, match_api_id, copies FROM (SELECT *, count(*) AS copies FROM matches GROUP BY ALL)
"""

CONFLICTING_MATCH_IDS_SQL = """
SELECT match_api_id, count(*) AS versions, min(id) AS first_id, max(id) AS last_id
FROM (SELECT DISTINCT * FROM matches) GROUP BY match_api_id HAVING count(*) > 1
"""

LEAGUE_MATCHES_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT cur.match_api_id, cur.league_id, leagues.name AS league_name
FROM cur JOIN leagues ON cur.league_id = leagues.id
"""

TEAM_LOOKUP_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT cur.match_api_id, h.team_api_id AS home_team, a.team_api_id AS away_team,
       h.team_long_name AS home_team_name, a.team_long_name AS away_team_name
FROM cur
LEFT JOIN teams h ON cur.home_team_api_id = h.team_api_id
LEFT JOIN teams a ON cur.away_team_api_id = a.team_api_id
"""

_SLOT_ROWS = "\nUNION ALL\n".join(
    f"SELECT match_api_id, '{side}' AS side, {slot} AS slot, {side}_player_{slot} AS raw FROM cur"
    for side in SIDES for slot in SLOTS)

LINEUP = CURRENT_MATCHES + f""",
slots AS (
{_SLOT_ROWS}
),
lineup AS (
  SELECT s.match_api_id, s.side, s.slot,
         CASE WHEN s.raw IN (SELECT player_api_id FROM players) THEN s.raw END AS player_api_id
  FROM slots s
)"""

LINEUP_LOOKUP_SQL = f"WITH {LINEUP}\nSELECT match_api_id, side, slot, player_api_id FROM lineup"

LABEL_BINARIZE_SQL = f"""
WITH {CURRENT_MATCHES}
SELECT match_api_id,
       CASE WHEN home_team_goal > away_team_goal THEN 1 ELSE 0 END AS label,
       CASE WHEN home_team_goal > away_team_goal THEN 'H' ELSE 'not_H' END AS decoded
FROM cur
"""

# A null slot takes the most frequent original player of the same team and
# slot number over strictly earlier dates, the smallest id on a tie.
LINEUP_FILL_SQL = f"""
WITH {LINEUP},
dated AS (
  SELECT l.match_api_id, l.side, l.slot, l.player_api_id,
         CASE l.side WHEN 'home' THEN c.home_team_api_id ELSE c.away_team_api_id END AS team,
         strptime(c.date, '%Y-%m-%d %H:%M:%S') AS ts
  FROM lineup l JOIN cur c USING (match_api_id)
),
counts AS (
  SELECT e.match_api_id, e.side, e.slot, h.player_api_id AS candidate, count(*) AS n
  FROM dated e JOIN dated h
    ON h.team = e.team AND h.slot = e.slot AND h.ts < e.ts AND h.player_api_id IS NOT NULL
  WHERE e.player_api_id IS NULL
  GROUP BY e.match_api_id, e.side, e.slot, h.player_api_id
),
best AS (
  SELECT match_api_id, side, slot, candidate FROM counts
  QUALIFY row_number() OVER (PARTITION BY match_api_id, side, slot ORDER BY n DESC, candidate) = 1
)
SELECT d.match_api_id, d.side, d.slot, coalesce(d.player_api_id, b.candidate) AS player_api_id
FROM dated d LEFT JOIN best b USING (match_api_id, side, slot)
"""

SOURCE_AUDIT_SQL = """
WITH cur AS (
  SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY match_api_id ORDER BY id DESC) = 1
),
slots AS (
  SELECT match_api_id, unnest([
    home_player_1, home_player_2, home_player_3, home_player_4, home_player_5, home_player_6, home_player_7, home_player_8, home_player_9, home_player_10, home_player_11,
    away_player_1, away_player_2, away_player_3, away_player_4, away_player_5, away_player_6, away_player_7, away_player_8, away_player_9, away_player_10, away_player_11]) AS id
  FROM cur
),
sides AS (
  SELECT match_api_id, unnest([home_team_api_id, away_team_api_id]) AS id FROM cur
),
findings AS (
  SELECT 'unknown_league' AS finding, league_id AS id, match_api_id FROM cur
  WHERE league_id NOT IN (SELECT id FROM leagues WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'unknown_team', id, match_api_id FROM sides
  WHERE id NOT IN (SELECT team_api_id FROM teams WHERE team_api_id IS NOT NULL)
  UNION ALL
  SELECT 'unknown_player', id, match_api_id FROM slots
  WHERE id NOT IN (SELECT player_api_id FROM players WHERE player_api_id IS NOT NULL)
  UNION ALL
  SELECT 'unrated_player', id, match_api_id FROM slots
  WHERE id IN (SELECT player_api_id FROM players)
    AND id NOT IN (SELECT player_api_id FROM player_attributes WHERE player_api_id IS NOT NULL)
)
SELECT finding, id, count(DISTINCT match_api_id) AS matches FROM findings WHERE id IS NOT NULL GROUP BY ALL
"""

"""Reference SQL (DuckDB dialect) for the season list and the walk-forward folds.

The feature table holds one row per extracted match, so both statements
start from the match details and read only season, stage and match id.
"""

from __future__ import annotations

from matchday.plans.extract_sql import MATCH_DETAILS_CTE

_RECENT = MATCH_DETAILS_CTE + """,
seasons AS (
  SELECT season, CAST(row_number() OVER (ORDER BY season DESC) - 1 AS INTEGER) AS rank,
         CAST(max(stage) AS INTEGER) AS max_stage
  FROM details GROUP BY season
),
recent AS (SELECT * FROM seasons WHERE rank <= 7)"""

RECENT_SEASONS_SQL = f"WITH {_RECENT}\nSELECT season, rank, max_stage FROM recent"

# Every test stage from 4 to the newest season's last stage, each row's role
# read straight from the definition; folds missing a part are dropped.
_FOLDS = _RECENT + """,
newest AS (SELECT season, max_stage FROM recent WHERE rank = 0),
stages AS (SELECT unnest(range(4, (SELECT max_stage FROM newest) + 1)) AS t),
roles AS (
  SELECT s.t, d.match_api_id,
         CASE WHEN d.season <> n.season THEN 'train'
              WHEN d.stage = s.t THEN 'test'
              WHEN d.stage IN (s.t - 2, s.t - 1) THEN 'validation'
              WHEN d.stage < s.t - 2 THEN 'train' END AS role
  FROM stages s, newest n, details d JOIN recent r ON d.season = r.season
),
whole_folds AS (
  SELECT t FROM roles GROUP BY t
  HAVING count_if(role = 'test') > 0 AND count_if(role = 'validation') > 0 AND count_if(role = 'train') > 0
),
numbered AS (SELECT t, CAST(row_number() OVER (ORDER BY t) - 1 AS INTEGER) AS split_id FROM whole_folds),
folds AS (
  SELECT n.split_id, r.match_api_id, r.role
  FROM roles r JOIN numbered n USING (t)
  WHERE r.role IS NOT NULL
)"""

WALK_FORWARD_SPLITS_SQL = f"WITH {_FOLDS}\nSELECT split_id, match_api_id, role FROM folds"

# Home wins against the rest (a null result counts as the rest) among each
# fold's training rows.
CLASS_WEIGHT_SQL = f"""
WITH {_FOLDS},
counted AS (
  SELECT f.split_id, count_if(d.result_match = 'H') AS positives,
         count_if(d.result_match IS DISTINCT FROM 'H') AS negatives
  FROM folds f JOIN details d USING (match_api_id)
  WHERE f.role = 'train'
  GROUP BY f.split_id
)
SELECT split_id, positives, negatives,
       CASE WHEN positives > 0 THEN CAST(negatives AS DOUBLE) / positives END AS pos_weight
FROM counted
"""

"""Each match-level job agrees with its reference SQL on the test tables."""

from __future__ import annotations

import pytest

from matchday.plans import extract, feature_jobs, model_jobs
from matchday.plans import extract_sql as XQ
from matchday.plans import match_jobs as J
from matchday.plans import form_sql as FQ
from matchday.plans import lineup_sql as LQ
from matchday.plans import match_sql as Q
from matchday.plans import model_sql as MQ

from frames import assert_same_rows, duckdb_frame

CASES = [
    (J.match_result, Q.MATCH_RESULT_SQL),
    (J.xml_shot_count, Q.XML_SHOT_COUNT_SQL),
    (J.xml_last_possession, Q.XML_LAST_POSSESSION_SQL),
    (J.season_phase_job, Q.SEASON_PHASE_SQL),
    (J.weekday_flags, Q.WEEKDAY_FLAGS_SQL),
    (J.table_profile, Q.TABLE_PROFILE_SQL),
    (J.null_profile, Q.NULL_PROFILE_SQL),
    (J.duplicate_profile, Q.DUPLICATE_PROFILE_SQL),
    (J.class_counts, Q.CLASS_COUNTS_SQL),
    (J.match_filter, Q.MATCH_FILTER_SQL),
    (J.parse_match_dates, Q.PARSE_MATCH_DATES_SQL),
    (J.team_timeline, Q.TEAM_TIMELINE_SQL),
    (J.match_points, Q.MATCH_POINTS_SQL),
    (J.win_flag, Q.WIN_FLAG_SQL),
    (J.season_points, Q.SEASON_POINTS_SQL),
    (J.win_streak, Q.WIN_STREAK_SQL),
    (J.rest_days, Q.REST_DAYS_SQL),
    (J.momentum_slope, Q.MOMENTUM_SLOPE_SQL),
    (J.points_asof, Q.POINTS_ASOF_SQL),
    (J.previous_match_asof, Q.PREVIOUS_MATCH_ASOF_SQL),
    (J.distinct_match_rows, Q.DISTINCT_MATCH_ROWS_SQL),
    (J.conflicting_match_ids, Q.CONFLICTING_MATCH_IDS_SQL),
    (J.league_matches, Q.LEAGUE_MATCHES_SQL),
    (J.team_lookup, Q.TEAM_LOOKUP_SQL),
    (J.lineup_lookup, Q.LINEUP_LOOKUP_SQL),
    (J.source_audit, Q.SOURCE_AUDIT_SQL),
    (model_jobs.label_binarize, Q.LABEL_BINARIZE_SQL),
    (feature_jobs.lineup_fill, Q.LINEUP_FILL_SQL),
    (feature_jobs.player_rating_ewm, LQ.PLAYER_RATING_EWM_SQL),
    (feature_jobs.lineup_ratings, LQ.LINEUP_RATINGS_SQL),
    (feature_jobs.lineup_ratings_asof, LQ.LINEUP_RATINGS_ASOF_SQL),
    (feature_jobs.squad_ratings, LQ.SQUAD_RATINGS_SQL),
    (feature_jobs.rating_interaction, LQ.RATING_INTERACTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    actual = job(spark, folder).toPandas()
    expected = duckdb_frame(folder, sql)
    assert_same_rows(actual, expected)


EXTRACT_CASES = [
    (extract.extract_matches_job, XQ.EXTRACT_MATCHES_SQL),
    (extract.match_details_scan, XQ.EXTRACT_MATCHES_SQL),
    (feature_jobs.clip_possession, XQ.CLIP_POSSESSION_SQL),
    (feature_jobs.lagged_match_features, XQ.LAGGED_MATCH_FEATURES_SQL),
    (feature_jobs.conversion_rate, XQ.CONVERSION_RATE_SQL),
    (feature_jobs.ewm_mean, FQ.EWM_MEAN_SQL),
    (feature_jobs.ewm_std, FQ.EWM_STD_SQL),
    (feature_jobs.shot_efficiency, FQ.SHOT_EFFICIENCY_SQL),
    (model_jobs.recent_seasons, MQ.RECENT_SEASONS_SQL),
    (model_jobs.walk_forward_splits, MQ.WALK_FORWARD_SPLITS_SQL),
    (model_jobs.class_weight, MQ.CLASS_WEIGHT_SQL),
]


@pytest.mark.parametrize("job,sql", EXTRACT_CASES, ids=[c[0].__name__ for c in EXTRACT_CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_extraction_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    actual = job(spark, folder).toPandas()
    expected = duckdb_frame(folder, sql)
    assert_same_rows(actual, expected)

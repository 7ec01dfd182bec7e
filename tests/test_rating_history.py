"""Weighted means use a series' whole history, however long it is."""

from __future__ import annotations

import pandas as pd

from matchday.operators.lineups import LINEUP_RATINGS, lineup_ratings_asof
from matchday.operators.series import ewm


def snapshots(spark, values):
    rows = [(i, 7, f"2010-{1 + i // 28:02d}-{1 + i % 28:02d} 00:00:00", *[v] * 4) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, player_api_id long, date string, " + ", ".join(f"{r} double" for r in LINEUP_RATINGS))


def test_missing_ratings_do_not_push_older_ones_out(spark):
    lineup = spark.createDataFrame([(1, 7, "2012-01-01 00:00:00")], "match_api_id long, player_api_id long, date string")
    rated = lineup_ratings_asof(lineup, snapshots(spark, [10.0, *[None] * 69, 20.0])).first()
    assert abs(rated["strength"] - 17.0) < 1e-9


def test_the_largest_id_counts_on_a_shared_date(spark):
    lineup = spark.createDataFrame([(1, 7, "2012-01-01 00:00:00")], "match_api_id long, player_api_id long, date string")
    same_day = snapshots(spark, [10.0, 20.0]).selectExpr("id", "player_api_id", "'2010-01-01 00:00:00' AS date", *LINEUP_RATINGS)
    for rows in (same_day, same_day.orderBy("id", ascending=False)):
        assert abs(lineup_ratings_asof(lineup, rows).first()["strength"] - 17.0) < 1e-9


def test_one_long_series_is_read_once(spark):
    # A made-up series that holds all rows: time has to follow its length, not the square of it.
    n = 100_000
    rows = spark.range(n).selectExpr("7 AS team", "id", "IF(id % 5 = 0, NULL, CAST(id * 7919 % 101 AS double)) AS x")
    out = ewm(rows, {"mean": "x"}, 1 / 3, order=("id",), key=["team"], std={"deviation": "x"})
    expected = rows.orderBy("id").toPandas()["x"].ewm(alpha=1 / 3, adjust=False)
    found = out.orderBy("id").toPandas()
    assert len(found) == n
    pd.testing.assert_series_equal(found["mean"], expected.mean(), check_names=False)
    pd.testing.assert_series_equal(found["deviation"], expected.std(), check_names=False)

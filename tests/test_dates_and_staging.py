"""Dates under several session zones, replaced tables and CSV files with differing headers."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from matchday.functions.calendar import parse_timestamp, whole_days_between
from matchday.operators.series import running_sum_before
from matchday.plans import feature_jobs, features
from matchday.sources.staging import MATCH_DETAILS, read_match_details, read_table, replace_table


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/Sao_Paulo"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_dates_do_not_follow_the_session_zone(zoned):
    # Both dates lie in hours that a clock change skips in one of the zones.
    texts = ["2012-03-25 02:30:00", "2012-03-25 03:10:00", "2012-10-21 00:00:00", "2012-10-22 00:00:00", None]
    df = zoned.createDataFrame([(t, 1) for t in texts], "text string, n int").withColumn("date", parse_timestamp("text"))
    rows = running_sum_before(df.where("text IS NOT NULL"), "n", "before", [F.lit(1)]).select(
        F.col("date").cast("string").alias("date"), "text", "before",
        whole_days_between(F.lit("2012-10-20 00:00:00"), "date").alias("days")).orderBy("text").collect()
    assert [r["date"] for r in rows] == texts[:4]
    assert [r["before"] for r in rows] == [0, 1, 2, 3]
    assert [r["days"] for r in rows] == [-208, -208, 1, 2]
    assert df.where("date IS NULL").count() == 1


@pytest.mark.parametrize("text", ["2012-02-30 00:00:00", "2012-02-03", "soon", ""])
def test_bad_date_fails(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    with pytest.raises(PySparkException, match="unparseable date"):
        df.select(parse_timestamp("text")).collect()


def test_replaced_table_shows_the_last_version(spark):
    table = tempfile.mkdtemp(prefix="table-") + "/match_details"
    with pytest.raises(FileNotFoundError):
        read_table(spark, table)
    first = replace_table(spark.range(3), table)
    assert replace_table(spark.range(10, 12), table).count() == 2
    assert sorted(r.id for r in read_table(spark, table).collect()) == [10, 11]
    assert first.count() == 3


def _csv(folder, name, text):
    with open(f"{folder}/{name}.csv", "w") as f:
        f.write(text)


def test_csv_columns_are_aligned_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    _csv(folder, "a", "match_api_id,season,stage\n1,2008/2009,3\n")
    _csv(folder, "b", "stage,match_api_id\n4,2\n")
    rows = read_match_details(spark, folder).orderBy("match_api_id")
    assert rows.columns == MATCH_DETAILS.names
    assert [(r.match_api_id, r.season, r.stage) for r in rows.collect()] == [(1, "2008/2009", 3), (2, None, 4)]
    _csv(folder, "c", "match_api_id,referee\n3,x\n")
    with pytest.raises(ValueError, match="referee"):
        read_match_details(spark, folder)


def test_team_features_extend_the_lagged_table(spark, tables_dir):
    team = feature_jobs.team_features(spark, tables_dir).toPandas().set_index("match_api_id").sort_index()
    table = feature_jobs.feature_table(spark, tables_dir).toPandas().set_index("match_api_id").sort_index()
    assert {"home_team", "away_team"} <= set(team) and not {"points_home", "points_away"} & set(team)
    shared = [c for c in table if c in team]
    assert len(shared) == 49 and team[shared].equals(table[shared])


def test_point_in_time_table_differs_in_squad_columns_only(spark, tables_dir):
    asof = feature_jobs.feature_table_asof(spark, tables_dir).toPandas().set_index("match_api_id").sort_index()
    whole = feature_jobs.feature_table(spark, tables_dir).toPandas().set_index("match_api_id").sort_index()
    squad = [c for c in whole if c.startswith("avg_") or c.endswith(("_difference", "_x_acceleration"))]
    rest = [c for c in whole if c not in squad]
    assert list(asof.columns) == [c for c in features.FEATURE_COLUMNS if c != "match_api_id"]
    assert asof[rest].equals(whole[rest]) and not asof[squad].equals(whole[squad])

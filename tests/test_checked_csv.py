"""Feature tables read back from CSV: whole rows come back unchanged, broken ones are set aside with the reason."""

from __future__ import annotations

import tempfile

import pytest

from matchday.plans import feature_jobs
from matchday.plans.features import FEATURE_SCHEMA
from matchday.session import materialize
from matchday.sources.checked_csv import read_checked_csv, write_csv
from frames import assert_same_rows

SCHEMA = "id bigint, n int, share double, at timestamp_ntz, name string, late boolean"


def _folder(**files: str) -> str:
    folder = tempfile.mkdtemp(prefix="checked-")
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    return folder


def _read(spark, folder):
    schema = spark.createDataFrame([], SCHEMA).schema
    return read_checked_csv(spark, folder, schema, "id", tempfile.mkdtemp(prefix="checked-") + "/out")


def test_broken_rows_are_set_aside_whole(spark):
    # Made-up rows; the comments tell what is wrong with the rejected ones.
    broken = {
        "x,1,0.5,2012-01-02 03:04:05,a,true": "unreadable: id",
        "7,1.0,0.5,2012-01-02 03:04:05,a,true": "unreadable: n",
        "7,99999999999,oops,2012-01-02 03:04:05,a,true": "unreadable: n, share",
        "7,1,0.5,2012-02-30 03:04:05,a,yes": "unreadable: at, late",
        "7, 1,0.5,2012-01-02 03:04:05,a,true": "unreadable: n",
        "7,1,0.5,2012-01-02 03:04:05,a": "not 6 fields",
        "7,1,0.5,2012-01-02 03:04:05,a,true,": "not 6 fields",
        ",1,0.5,2012-01-02 03:04:05,a,true": "no id",
        "id,n,share,at,name,late": "unreadable: id, n, share, at, late",
    }
    good = ["1,2,-1.5e-3,2012-01-02 03:04:05,\"a, b\",true", "2,,,,,", "3,-4,NaN,2012-01-02 03:04:05.25,\"\",FALSE", "3,-4,1,,x,false"]
    head = "id,n,share,at,name,late\n"
    folder = _folder(a=head + "\n".join([*broken, *good]) + "\n", b="late,id,name,at,n,share\ntrue,9,z,,1,2\nz,9,true,,1,2\n", c=head, d="")
    found = _read(spark, folder)
    rejected = {(r.line, r.reason) for r in found.rejected.collect()}
    assert rejected == {*broken.items(), ("z,9,true,,1,2", "unreadable: late")}
    rows = [tuple(r) for r in found.rows.selectExpr("id", "n", "cast(share as string)", "cast(at as string)", "name", "late").collect()]
    assert sorted(rows, key=str) == [
        (1, 2, "-0.0015", "2012-01-02 03:04:05", "a, b", True), (2, None, None, None, None, None),
        (3, -4, "1.0", None, "x", False), (3, -4, "NaN", "2012-01-02 03:04:05.25", "", False), (9, 1, "2.0", None, "z", True)]
    assert len(rows) + found.rejected.count() == 15
    assert {r.file.rsplit("/", 1)[1] for r in found.rejected.collect()} == {"a.csv", "b.csv"}


@pytest.mark.parametrize("header", ["id,n,share,at,name", "id,n,share,at,name,late,more", "id,n,share,at,name,late,late", "id,n,share,at,name,later"])
def test_other_columns_stop_the_read(spark, header):
    folder = _folder(a="id,n,share,at,name,late\n1,2,,,,\n", b=f"{header}\n1,2,,,,\n")
    with pytest.raises(ValueError, match="b.csv: columns missing, unknown or repeated"):
        _read(spark, folder)


def test_no_files_give_no_rows(spark):
    found = _read(spark, _folder(a=""))
    assert found.rows.count() == found.rejected.count() == 0
    assert found.rows.columns == ["id", "n", "share", "at", "name", "late"]


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_feature_table_comes_back_unchanged(spark, request, which):
    features = materialize(feature_jobs.feature_table(spark, request.getfixturevalue(which)))
    assert [(f.name, f.dataType) for f in features.schema.fields] == [(f.name, f.dataType) for f in FEATURE_SCHEMA.fields]
    folder = tempfile.mkdtemp(prefix="features-")
    write_csv(features, f"{folder}/files/one")
    write_csv(features.select(*reversed(features.columns)), f"{folder}/files/two")
    found = read_checked_csv(spark, f"{folder}/files/*", FEATURE_SCHEMA, "match_api_id", f"{folder}/checked")
    assert found.rejected.count() == 0
    assert_same_rows(found.rows.toPandas(), features.unionByName(features).toPandas(), rel=0, abs_=0)

"""Staged match details: a Parquet table that each extraction replaces, and headed CSV folders for export.

An exported folder may hold several headed files whose column order differs
(for example after files from several writers were gathered in one place).
Spark's CSV reader aligns columns by position, so the reader first finds
each file's header in one distributed pass, then reads every group of files
sharing a header with a schema in that header's order, and unions the groups
by name under the fixed match details schema.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.sources.tables import SIDES, SLOTS

MATCH_DETAILS = T.StructType(
    [
        T.StructField("match_api_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("away_team", T.LongType()),
        T.StructField("home_team", T.LongType()),
        T.StructField("home_team_goal", T.IntegerType()),
        T.StructField("away_team_goal", T.IntegerType()),
        T.StructField("result_match", T.StringType()),
    ]
    + [T.StructField(f"{side}_player_{i}", T.LongType()) for side in SIDES for i in SLOTS]
    + [
        T.StructField("home_shoton", T.IntegerType()),
        T.StructField("away_shoton", T.IntegerType()),
        T.StructField("home_possession", T.IntegerType()),
        T.StructField("away_possession", T.IntegerType()),
    ]
)

_CSV_OPTIONS = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def new_run_folder(parent: str, name: str) -> str:
    """A fresh folder name under ``parent``; every run writes its own and never replaces another."""
    return f"{parent.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the current version of the table folder ``table``; returns it as written.

    Every version is a folder of its own and becomes current once it is complete, so readers
    of an earlier version aren't disturbed. Old versions stay until the folder's owner removes them.
    """
    path = f"{table}/version-{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    if not found:
        raise FileNotFoundError(f"{table} holds no complete version")
    return spark.read.parquet(max(f.getPath().getParent().toString() for f in found))


def write_match_details(df: DataFrame, path: str, order: Sequence[str] = ("date", "match_api_id")) -> str:
    """Write match details as headed CSV in date order; the folder must not exist yet.

    A global sort is a range exchange, so the write stays parallel and the
    part files concatenate in date order.
    """
    (df.select(*[f.name for f in MATCH_DETAILS.fields]).orderBy(*order)
     .write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path))
    return path


def file_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Header line of every CSV file under ``path``, found in one pass.

    Only the split that starts each file is read for its first line; the
    result has one short row per file.
    """
    lines = (spark.read.text(path)
             .select(F.col("value"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("start"))
             .filter(F.col("start") == 0)
             .withColumn("_pos", F.monotonically_increasing_id()))
    firsts = lines.groupBy("file").agg(F.min_by("value", "_pos").alias("header")).collect()
    return {r["file"]: [c.strip().strip('"') for c in r["header"].split(",")] for r in firsts}


def read_match_details(spark: SparkSession, path: str,
                       schema: T.StructType = MATCH_DETAILS) -> DataFrame:
    """Read every headed CSV file under ``path`` into ``schema``, aligning columns by name.

    A column missing from a file is null in its rows. A column the schema
    does not know, a repeated column or a value that does not fit its type
    fails the read.
    """
    fields = {f.name: f for f in schema.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    for file, header in file_headers(spark, path).items():
        unknown = [c for c in header if c not in fields]
        if unknown:
            raise ValueError(f"{file}: columns not in the match details schema: {unknown}")
        if len(set(header)) != len(header):
            raise ValueError(f"{file}: repeated columns in header {header}")
        groups.setdefault(tuple(header), []).append(file)
    if not groups:
        return spark.createDataFrame([], schema)
    parts = []
    for header, files in sorted(groups.items()):
        part_schema = T.StructType([fields[c] for c in header])
        parts.append(spark.read.schema(part_schema).options(**_CSV_OPTIONS)
                     .option("mode", "FAILFAST").csv(sorted(files)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])

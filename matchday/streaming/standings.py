"""League tables that stay current while match rows are delivered, repeated and corrected.

Of each match only the newest row counts, and the stream keeps it as its state. When a newer one
arrives, the stream sends on both: the old row to be taken back and the new one to be counted. So it
doesn't matter in which order or grouping rows are delivered. Matches are dealt over a fixed number of
groups and handled a group at a time, which takes far less time and memory than a state per match.

Every batch adds its changes to the totals of the batch before and writes them as a new version of
the table, named by the batch. A batch that is run again after a stop starts from the same totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchday.functions.results import match_points, match_result, win_flag
from matchday.operators.timeline import match_team_rows
from matchday.sources.tables import MATCHES

_COUNTED = ("id", "league_id", "season", "home_team_api_id", "away_team_api_id", "home_team_goal", "away_team_goal")
_CHANGES = "id long, league_id long, season string, home_team_api_id long, away_team_api_id long, home_team_goal long, away_team_goal long"
_ROWS = pa.schema([("match_api_id", pa.int64()), *[(c, pa.string() if c == "season" else pa.int64()) for c in _COUNTED]])
#: Groups that matches are dealt over. A stream that was started with another number can't be resumed.
GROUPS = 1024
_TEAM = ("league_id", "season", "team")
_TOTALS = ("matches", "played", "won", "drawn", "lost", "goals_for", "goals_against", "points")
_SCHEMA = "league_id long, season string, team long, " + ", ".join(f"{c} long" for c in _TOTALS)


def _newest(rows: pa.Table) -> pa.Table:
    """The row with the largest id of each match."""
    order = np.lexsort((rows["id"], rows["match_api_id"]))
    match = rows["match_api_id"].to_numpy()[order]
    return rows.take(order[np.append(match[1:] != match[:-1], True)]) if len(order) else rows


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as out:
        out.write_table(rows)
    return sink.getvalue().to_pybytes()


def _replaced(key: tuple, deliveries: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The newest rows of a group's matches with sign 1, and those they replace with sign -1; nothing for copies."""
    before = pa.ipc.open_stream(state.get[0]).read_all() if state.exists else _ROWS.empty_table()
    newest = before
    for rows in deliveries:
        newest = _newest(pa.concat_tables([newest, pa.Table.from_pandas(rows[_ROWS.names], _ROWS, preserve_index=False)]))
    known, ids = before["id"].to_numpy(), newest["id"].to_numpy()
    came, gone = newest.filter(~np.isin(ids, known)), before.filter(~np.isin(known, ids))
    if len(came):
        state.update((_packed(newest),))
        signed = [rows.append_column("sign", pa.array(np.full(len(rows), sign, dtype=np.int32))) for rows, sign in ((gone, -1), (came, 1))]
        yield pa.concat_tables(signed).to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)[["sign", *_COUNTED]]


def _team_totals(changes: DataFrame) -> DataFrame:
    """What the signed match rows add to each team's totals."""
    rows = match_team_rows(changes.withColumn("result_match", match_result()), keep=("league_id", "season", "sign", "result_match"))
    known = F.col("result_match").isNotNull().cast("long")
    won = win_flag()
    drawn = F.coalesce((F.col("result_match") == "D").cast("long"), F.lit(0))
    values = {"matches": F.lit(1), "played": known, "won": won, "drawn": drawn, "lost": known - won - drawn,
              "goals_for": known * F.coalesce("team_goal", F.lit(0)), "goals_against": known * F.coalesce("opponent_goal", F.lit(0)), "points": match_points()}
    return rows.groupBy(*_TEAM).agg(*[F.sum(F.col("sign") * v).cast("long").alias(c) for c, v in values.items()])


def _totals(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The totals after the last complete batch, or the last one before batch ``before``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    versions = sorted(f.getPath().getParent().toString() for f in found)
    if before is not None:
        versions = [v for v in versions if v.rsplit("/", 1)[1] < f"batch-{before:012d}"]
    return spark.read.schema(_SCHEMA).parquet(versions[-1]) if versions else spark.createDataFrame([], _SCHEMA)


def follow_standings(deliveries: DataFrame, table: str) -> None:
    """Take in all match rows that a stream has to offer, and bring the standings in ``table`` up to date.

    The stream's progress lies in the same folder. A later call goes on where this one ended, also if
    it was stopped midway: no delivery is lost or counted twice.
    """
    rows = deliveries.select("match_api_id", *_COUNTED, F.pmod(F.xxhash64("match_api_id"), F.lit(GROUPS)).alias("group")).groupBy("group")
    changes = rows.applyInPandasWithState(_replaced, f"sign int, {_CHANGES}", "newest binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        totals = _totals(batch.sparkSession, table, number).unionByName(_team_totals(batch))
        totals = totals.groupBy(*_TEAM).agg(*[F.sum(c).alias(c) for c in _TOTALS]).where("matches > 0")
        totals.write.mode("errorifexists").parquet(f"{table}/batch-{number:012d}-{uuid.uuid4().hex}")

    query = changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{table}/_progress").trigger(availableNow=True).start()
    query.awaitTermination()


def standings(spark: SparkSession, table: str) -> DataFrame:
    """The current table of every league and season.

    ``position`` goes by points, goal difference and goals scored; teams equal in all three share it.
    A match without a known score adds nothing, but its teams are listed.
    """
    order = Window.partitionBy("league_id", "season").orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return _totals(spark, table).select(*_TEAM, F.rank().over(order).alias("position"), *[c for c in _TOTALS if c != "matches"])


def match_stream(spark: SparkSession, path: str, files_at_once: int = 100) -> DataFrame:
    """Match rows of the Parquet file or folder ``path``, and of files that are added later, as a stream."""
    # A plain path has to be a folder. This pattern fits the same name, whichever it is.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(MATCHES).option("maxFilesPerTrigger", files_at_once).parquet(pattern)

"""Fixed schemas and readers for the raw football tables.

Each source table is one Parquet dataset under a tables folder. Reading with a
declared schema keeps column types stable across files and lets Spark prune
columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SIDES = ("home", "away")
SLOTS = tuple(range(1, 12))
# XML payload columns of the match table, in source order.
PAYLOAD_COLUMNS = ("goal", "shoton", "shotoff", "foulcommit", "card", "cross", "corner", "possession")
SLOT_COLUMNS = tuple(f"{side}_player_{i}" for side in SIDES for i in SLOTS)

COUNTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

LEAGUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("country_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

TEAMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("team_api_id", T.LongType()),
    T.StructField("team_fifa_api_id", T.LongType()),
    T.StructField("team_long_name", T.StringType()),
    T.StructField("team_short_name", T.StringType()),
])

PLAYERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("player_api_id", T.LongType()),
    T.StructField("player_name", T.StringType()),
    T.StructField("player_fifa_api_id", T.LongType()),
    T.StructField("birthday", T.StringType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("weight", T.LongType()),
])

RATING_COLUMNS = ("overall_rating", "potential", "acceleration", "sprint_speed", "stamina",
                  "strength", "aggression")

PLAYER_ATTRIBUTES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("player_fifa_api_id", T.LongType()),
        T.StructField("player_api_id", T.LongType()),
        T.StructField("date", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RATING_COLUMNS]
    + [T.StructField("preferred_foot", T.StringType())]
)

MATCHES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country_id", T.LongType()),
        T.StructField("league_id", T.LongType()),
        T.StructField("season", T.StringType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("match_api_id", T.LongType()),
        T.StructField("home_team_api_id", T.LongType()),
        T.StructField("away_team_api_id", T.LongType()),
        T.StructField("home_team_goal", T.IntegerType()),
        T.StructField("away_team_goal", T.IntegerType()),
    ]
    + [T.StructField(c, T.LongType()) for c in SLOT_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in PAYLOAD_COLUMNS]
)

SCHEMAS = {
    "countries": COUNTRIES,
    "leagues": LEAGUES,
    "teams": TEAMS,
    "players": PLAYERS,
    "player_attributes": PLAYER_ATTRIBUTES,
    "matches": MATCHES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown source table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """Lazily read source tables of one database folder."""

    spark: SparkSession
    tables_dir: str

    @property
    def matches(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "matches")

    @property
    def leagues(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "leagues")

    @property
    def countries(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "countries")

    @property
    def teams(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "teams")

    @property
    def players(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "players")

    @property
    def player_attributes(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "player_attributes")


def load_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)

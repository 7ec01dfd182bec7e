"""Table profiles: sizes, missing values, duplicates and class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.matches import row_digest


def table_profile(df: DataFrame, key: str = "match_api_id", period: str = "season") -> DataFrame:
    """One row: row count, distinct non-null keys and the sorted distinct periods.

    The period list is bounded by the calendar, so collecting it is safe.
    """
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(F.col(key)).alias("distinct_matches"),
                  F.sort_array(F.collect_set(F.col(period))).alias("seasons"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column, one row per column, from a single aggregation pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls")


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Distinct rows and the copies beyond the first, comparing whole rows with nulls equal."""
    groups = df.groupBy(row_digest(df).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("repeats"))


def class_counts(df: DataFrame, label: str, out: str = "rows") -> DataFrame:
    """Rows per label value, null as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(out))

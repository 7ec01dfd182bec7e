"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, documents, tables folder) and works on all rows that the one before kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchday.llm import byte_bpe, mixing, near_duplicates, quality_rules, site_quality
from matchday.llm.storage import written


def pass_rules(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(documents)


def keep_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the folder's labels, finds bad."""
    examples, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return site_quality.keep_good(documents, labels, examples)


def drop_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that each source has its share; some are taken twice."""
    return mixing.mix(documents)


def encode(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return byte_bpe.encode(documents)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", pass_rules),
    ("quality classifier", keep_quality),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    rows = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        rows = written(stage(spark, rows, tables_dir), name.replace(" ", "-"))
    return rows

"""Session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "matchday", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured the way the jobs expect.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on adaptive execution being on and a UTC session zone.
    ``checkpoint_dir`` is applied only when the session names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None:
        ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder the session names.

    The folder comes from ``spark.checkpoint.dir``. ``fallback`` is used only
    when the session names none (local runs and tests); on a cluster the
    setting must point at shared storage.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if fallback is None:
            raise ValueError(f"{CHECKPOINT_CONF} is not set and no fallback folder was given")
        spark.conf.set(CHECKPOINT_CONF, fallback)
        current = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A table of a few ``rows``, handed over as Arrow data: unlike a list of rows, it starts no Python worker."""
    fields = T.StructType.fromDDL(schema)
    return spark.createDataFrame(pa.table({f.name: pa.array([r[i] for r in rows]) for i, f in enumerate(fields)}), fields)


def materialize(df: DataFrame) -> DataFrame:
    """Cut a long lineage by a reliable checkpoint in the shared folder.

    Reliable checkpoints survive the loss of executors, unlike local ones.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

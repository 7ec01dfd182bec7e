"""Published model bundles and the prediction log.

A bundle folder holds the fitted ensemble (``model``), the fitted
preprocessing values (``parameters``, one row) and a one-row description
(``meta``): the input schema the model was trained on, the predictor
routes and the names of the vector positions. Everything is written and
read through Spark, so the folder may live on any shared file system.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.operators.fold_trees import Forest, load_forest, save_forest
from matchday.operators.preprocess import Routes
from matchday.session import small_table


# Results of logged predictions. Readers of the log's own files skip names that start like this.
_LABELS = "_results"
_LABEL_SCHEMA = "uuid string, result_match string, labelled_at timestamp"


@dataclass(frozen=True)
class Bundle:
    model: Forest
    parameters: DataFrame
    schema: T.StructType
    routes: Routes
    pairs: tuple[tuple[str, str], ...]
    names: tuple[str, ...]


def save_bundle(path: str, model: Forest, parameters: DataFrame, schema: T.StructType,
                routes: Routes, pairs, names) -> str:
    """Write a new bundle folder; an existing folder is never replaced."""
    spark = parameters.sparkSession
    save_forest(model, f"{path}/model", spark)
    parameters.write.mode("errorifexists").parquet(f"{path}/parameters")
    meta = {"schema": schema.json(), "masked": list(routes.masked), "passthrough": list(routes.passthrough),
            "categorical": list(routes.categorical), "pairs": [list(p) for p in pairs], "names": list(names)}
    small_table(spark, [(json.dumps(meta),)], "meta string").write.mode("errorifexists").text(f"{path}/meta")
    return path


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    meta = json.loads(spark.read.text(f"{path}/meta").first()["value"])
    routes = Routes(tuple(meta["masked"]), tuple(meta["passthrough"]), tuple(meta["categorical"]))
    return Bundle(load_forest(f"{path}/model", spark), spark.read.parquet(f"{path}/parameters"),
                  T.StructType.fromJson(json.loads(meta["schema"])), routes,
                  tuple(tuple(p) for p in meta["pairs"]), tuple(meta["names"]))


def check_schema(df: DataFrame, schema: T.StructType) -> None:
    """Fail when a saved input column is missing or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    wrong = [f"{f.name} ({f.dataType.simpleString()})" for f in schema.fields
             if have.get(f.name) != f.dataType]
    if wrong:
        raise ValueError(f"input does not match the saved schema; missing or mistyped: {wrong}")


def append_prediction_log(scored: DataFrame, log_path: str) -> DataFrame:
    """Append a scored batch to the log and return the batch as written.

    Adds ``captured_at`` (one time for the whole batch), a null
    ``result_match`` for later labelling and a random ``uuid``. The batch is
    written with append mode only, so earlier rows are never changed.
    """
    batch = scored.drop("result_match", "captured_at", "uuid").select(
        "*", F.current_timestamp().alias("captured_at"),
        F.lit(None).cast("string").alias("result_match"), F.expr("uuid()").alias("uuid"))
    batch.write.mode("append").parquet(log_path)
    return batch


def read_prediction_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All rows of the log, with the results that were written for them since."""
    log, labels = spark.read.parquet(log_path), f"{log_path}/{_LABELS}"
    path = spark._jvm.org.apache.hadoop.fs.Path(labels)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return log
    newest = spark.read.schema(_LABEL_SCHEMA).parquet(labels).groupBy("uuid").agg(F.max_by(F.struct("result_match"), "labelled_at").alias("label"))
    return log.drop("result_match").join(newest, "uuid", "left").withColumn("result_match", F.col("label.result_match")).select(*log.columns)


def append_results(results: DataFrame, log_path: str) -> None:
    """Write (uuid, result_match) into the log: from now on these log rows are read with these results.

    Results are appended beside the log's own files, and a later one replaces an earlier one. So no
    file is ever rewritten, and batches can be appended to the log at the same time.
    """
    results.select("uuid", "result_match", F.current_timestamp().alias("labelled_at")).write.mode("append").parquet(f"{log_path}/{_LABELS}")

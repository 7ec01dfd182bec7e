"""What became of logged predictions: results are written into the log, and reports compare both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions.results import match_result
from matchday.operators.boosting import POSITIVE
from matchday.operators.matches import latest_match_rows
from matchday.session import materialize
from matchday.sources.bundle import append_results, read_prediction_log


def fill_results(log_path: str, matches: DataFrame) -> int:
    """Write each logged match's result into the log; returns how many log rows changed.

    Only rows whose result differs from what the log holds are written, so a second run changes
    nothing, and a corrected score changes the rows of its match. The result stays null while a
    goal or the match is unknown. All other columns and the number of rows stay as they are.
    """
    results = latest_match_rows(matches, ["home_team_goal", "away_team_goal"]).select("match_api_id", match_result().alias("_result"))
    log = read_prediction_log(matches.sparkSession, log_path).select("uuid", "match_api_id", "result_match")
    changed = log.join(results, "match_api_id", "left").where(~F.col("_result").eqNullSafe(F.col("result_match")))
    changed = materialize(changed.select("uuid", F.col("_result").alias("result_match")))
    rows = changed.count()
    if rows:
        append_results(changed, log_path)
    return rows


def prediction_report(log: DataFrame) -> DataFrame:
    """(season, stage, predictions, labelled, home_wins, tp, fp, fn, f1) of a prediction log.

    ``labelled`` counts log rows with a result; only these are judged. ``f1`` is 0 when undefined.
    """
    predicted, won = F.col("prediction") == POSITIVE, F.col("result_match") == POSITIVE
    out = log.groupBy("season", "stage").agg(
        F.count("*").alias("predictions"), F.count("result_match").alias("labelled"), F.count_if(won).alias("home_wins"),
        F.count_if(predicted & won).alias("tp"), F.count_if(predicted & ~won).alias("fp"), F.count_if(~predicted & won).alias("fn"))
    return out.withColumn("f1", F.coalesce(F.try_divide(2.0 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0)))

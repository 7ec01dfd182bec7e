"""Forecasts for a whole season from what was known before it, and before each of its matches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators import boosting as B
from matchday.operators import metrics as MT
from matchday.operators.matches import DEFAULT_EXCLUDED_SEASON, latest_match_rows
from matchday.plans import training as TR
from matchday.plans.extract import match_details
from matchday.plans.features import feature_table
from matchday.session import materialize
from matchday.sources.bundle import load_bundle, save_bundle
from matchday.sources.tables import Tables


@dataclass(frozen=True)
class SeasonForecast:
    """``forecasts``: one row per match of the season; ``metrics``: F1 and log loss over those with a result."""

    forecasts: DataFrame
    metrics: DataFrame


def forecast_features(tables: Tables) -> DataFrame:
    """The feature table of all matches of known leagues, from matches and ratings dated before each match.

    Adds ``league_id`` and ``measured``, whether the match has a possession payload.
    """
    details = materialize(match_details(tables, league_id=None, excluded_season=None, payload=None))
    features = feature_table(details, tables.player_attributes, point_in_time=True, by_date=True)
    matches = tables.matches.withColumn("measured", F.col("possession").isNotNull())
    return features.join(latest_match_rows(matches, ["league_id", "measured"]).drop("id"), "match_api_id")


def forecast_season(tables: Tables, folder: str, season: str = DEFAULT_EXCLUDED_SEASON,
                    settings: B.BoostSettings = B.BoostSettings()) -> SeasonForecast:
    """Forecast every match of ``season`` with a model fitted on earlier seasons of all leagues.

    The model learns from matches with a possession payload that were played before the season's
    first match. Neither a match's own goals and payloads nor anything later changes its forecast.
    Model, forecasts and metrics are written to the new folder ``folder``. Without any match in the
    season there is nothing to forecast.
    """
    features = materialize(forecast_features(tables))
    wanted = features.where(F.col("season") == season)
    start = wanted.agg(F.min("date")).first()[0]
    if start is None:
        forecasts = features.select("match_api_id", "league_id", "date", F.lit(0.0).alias("p_home_win"), F.lit("").alias("prediction"), "result_match").limit(0)
    else:
        known = features.where((F.col("season") < season) & (F.col("date") < F.lit(start)) & F.col("measured"))
        model, _, design, routes, pairs = TR.final_fit(known, folder, settings)
        save_bundle(f"{folder}/bundle", model, design.parameters, TR.input_schema(known), routes, pairs, design.names)
        chances = TR.with_probabilities(wanted, load_bundle(tables.spark, f"{folder}/bundle"))
        p = F.col("probability")[1]
        forecasts = chances.select("match_api_id", "league_id", "date", p.alias("p_home_win"),
                                   F.when(p > 0.5, F.lit(B.POSITIVE)).otherwise(F.lit(B.NEGATIVE)).alias("prediction"), "result_match")
    forecasts.write.mode("errorifexists").parquet(f"{folder}/forecasts")
    forecasts = tables.spark.read.schema(forecasts.schema).parquet(f"{folder}/forecasts")
    judged = forecasts.where("result_match IS NOT NULL").withColumns({"split_id": F.lit(TR.FINAL_SPLIT), "label": B.binary_label()})
    metrics = MT.f1_scores(judged).join(MT.log_losses(judged), "split_id").drop("split_id")
    metrics.write.mode("errorifexists").parquet(f"{folder}/metrics")
    return SeasonForecast(forecasts, tables.spark.read.schema(metrics.schema).parquet(f"{folder}/metrics"))

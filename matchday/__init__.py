"""matchday: football match histories as Spark DataFrame jobs.

The package turns a raw football results database (matches with XML event
payloads, leagues, teams, players and dated player rating snapshots) into a
per-match feature table, profiles and tests those features, and backtests,
trains and batch-scores a home-win classifier with Spark ML.

Layout:

* ``sources``    fixed-schema readers and writers for the raw and staged tables
* ``functions``  column expressions (results, calendar, XML payloads, folds)
* ``operators``  ``DataFrame -> DataFrame`` building blocks (timelines,
  windows, lineups, profiles, splits, preprocessing, metrics, statistics)
* ``plans``      composite jobs: extraction, feature table, training, scoring,
  and one job per named query taking ``(spark, tables_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

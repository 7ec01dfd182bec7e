"""Row splits for backtesting and training: seasons, walk-forward folds, stratified and seeded orders.

Every split is a label column on the feature rows rather than a copy of
them. Seeded orders rank rows by a hash of (seed, key); ranks are computed
inside hash buckets and offset by bucket sizes, so no ranking window ever
holds a whole class or the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_OLDER_SEASONS = 7
FIRST_TEST_STAGE = 4
VALIDATION_STAGES = 2
# Rows ranked in one task, about.
ROWS_PER_BUCKET = 1 << 18
TRAIN, VALIDATION, TEST = "train", "validation", "test"


def recent_seasons(features: DataFrame, n_older: int = N_OLDER_SEASONS,
                   season: str = "season", stage: str = "stage") -> DataFrame:
    """The newest season (rank 0) and up to ``n_older`` older ones, with each season's last stage.

    Seasons sort as text. The ranking window runs over the per-season
    aggregate, one row per season, which the calendar keeps small.
    """
    per_season = features.groupBy(season).agg(F.max(stage).cast("int").alias("max_stage"))
    w = Window.orderBy(F.col(season).desc())
    return (per_season.filter(F.col(season).isNotNull())
            .withColumn("rank", (F.row_number().over(w) - 1).cast("int"))
            .filter(F.col("rank") <= n_older)
            .select(season, "rank", "max_stage"))


def fold_roles(features: DataFrame, seasons: DataFrame, max_test_stage: int | None = None,
               first_test_stage: int = FIRST_TEST_STAGE, n_validation: int = VALIDATION_STAGES,
               key: str = "match_api_id", season: str = "season", stage: str = "stage") -> DataFrame:
    """Walk-forward folds as (test_stage, key, role) rows, before empty folds are dropped.

    For test stage ``t`` of the newest season: test is stage ``t``,
    validation the ``n_validation`` stages before it, train the newest
    season's earlier stages plus every row of the older seasons. Each row
    lists the folds it belongs to with ``sequence`` and ``inline``, so no
    join against a fold table is needed.
    """
    newest_last = F.max(F.when(F.col("rank") == 0, F.col("max_stage"))).over(Window.partitionBy())
    # One row per kept season (at most n_older + 1): a bounded broadcast.
    season_info = seasons.select(season, "rank", newest_last.alias("_last"))
    rows = features.select(key, season, stage).join(F.broadcast(season_info), season, "inner")
    limit = F.lit(max_test_stage) if max_test_stage is not None else F.col("_last")
    s = F.col(stage)
    in_newest = F.col("rank") == 0
    role_type = "array<struct<t:int,role:string>>"
    evaluated = F.when(in_newest, F.array(
        F.struct(s.alias("t"), F.lit(TEST).alias("role")),
        *[F.struct((s + i).alias("t"), F.lit(VALIDATION).alias("role"))
          for i in range(1, n_validation + 1)]))
    train_from = F.greatest(F.when(in_newest, s + n_validation + 1).otherwise(F.lit(first_test_stage)),
                            F.lit(first_test_stage))
    trains = F.when(train_from <= limit, F.transform(
        F.sequence(train_from, limit), lambda t: F.struct(t.alias("t"), F.lit(TRAIN).alias("role"))))
    every = F.concat(F.coalesce(evaluated, F.array().cast(role_type)),
                     F.coalesce(trains, F.array().cast(role_type)))
    out = rows.select(key, limit.alias("_limit"), F.inline(every))
    return (out.filter((F.col("t") >= first_test_stage) & (F.col("t") <= F.col("_limit")))
            .select(F.col("t").cast("int").alias("test_stage"), key, "role"))


def walk_forward_splits(features: DataFrame, seasons: DataFrame | None = None,
                        max_test_stage: int | None = None, n_older: int = N_OLDER_SEASONS,
                        key: str = "match_api_id") -> DataFrame:
    """(split_id, key, role, test_stage) for every non-empty walk-forward fold.

    Folds missing train, validation or test rows are skipped and the rest
    are numbered from 0 in stage order. The fold table has one row per test
    stage, bounded by the season length, so it is broadcast back.
    """
    seasons = seasons if seasons is not None else recent_seasons(features, n_older)
    roles = fold_roles(features, seasons, max_test_stage, key=key)
    sizes = roles.groupBy("test_stage").agg(
        *[F.count_if(F.col("role") == r).alias(f"n_{r}") for r in (TRAIN, VALIDATION, TEST)])
    kept = sizes.filter((F.col(f"n_{TRAIN}") > 0) & (F.col(f"n_{VALIDATION}") > 0) & (F.col(f"n_{TEST}") > 0))
    numbered = kept.withColumn("split_id", (F.row_number().over(Window.orderBy("test_stage")) - 1).cast("int"))
    return roles.join(F.broadcast(numbered.select("test_stage", "split_id")), "test_stage").select(
        "split_id", key, "role", "test_stage")


def fold_sizes(splits: DataFrame) -> DataFrame:
    """Train, validation and test row counts per fold."""
    return splits.groupBy("split_id", "test_stage").agg(
        F.count_if(F.col("role") == TRAIN).alias("n_train"),
        F.count_if(F.col("role") == VALIDATION).alias("n_validation"),
        F.count_if(F.col("role") == TEST).alias("n_test"))


def seeded_hash(seed: int, key: str) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def seeded_positions(df: DataFrame, seed: int = 42, key: str = "match_api_id",
                     group: tuple[str, ...] = (), rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``position``: 0 to n-1 within ``group`` in an order fixed by the seed and the key.

    Rows are ordered by (hash, key). A bucket holds the hashes that start with the same bits, as many
    bits as the number of rows asks for. Ranks inside each bucket come from a window over that bucket
    only; bucket offsets come from a small table of bucket sizes. So positions don't depend on how
    many buckets there are.
    """
    h = seeded_hash(seed, key)
    # One bit at least: hashes of one sign sort as their bits do.
    bits = max(1, (df.count() // rows_per_bucket).bit_length())
    keyed = df.withColumns({"_h": h, "_b": F.shiftrightunsigned(h, 64 - bits)})
    sizes = keyed.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w_off), F.lit(0))).drop("_n")
    w_rank = Window.partitionBy(*group, "_b").orderBy("_h", key)
    ranked = keyed.withColumn("_r", F.row_number().over(w_rank) - 1)
    # Group values may be null, so the keys compare null-safely. The offsets
    # table has one row per bucket and group.
    offsets = offsets.select(*[F.col(g).alias(f"_o_{g}") for g in group], F.col("_b").alias("_o_b"), "_off")
    on = [ranked[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group] + [ranked["_b"] == offsets["_o_b"]]
    return (ranked.join(F.broadcast(offsets), on)
            .withColumn("position", (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_h", "_b", "_r", "_off", "_o_b", *[f"_o_{g}" for g in group]))


def stratified_split(df: DataFrame, label: str = "result_match", seed: int = 42,
                     test_size: float = 0.15, validation_size: float = 0.15,
                     key: str = "match_api_id") -> DataFrame:
    """``role`` per row: per label class, round(test_size n) rows to test, then a
    ``validation_size / (1 - test_size)`` share of the rest to validation, the rest to train.

    Which rows go where depends only on the seed and the key.
    """
    ranked = seeded_positions(df.withColumn("_class", F.col(label)), seed, key, group=("_class",))
    counts = ranked.groupBy("_class").agg(F.count(F.lit(1)).alias("_n"))
    n_test = F.round(F.col("_n") * F.lit(test_size)).cast("bigint")
    share = validation_size / (1.0 - test_size)
    n_val = F.round((F.col("_n") - n_test) * F.lit(share)).cast("bigint")
    quotas = counts.select("_class", n_test.alias("_nt"), n_val.alias("_nv"))
    pos = F.col("position")
    role = (F.when(pos < F.col("_nt"), F.lit(TEST))
            .when(pos < F.col("_nt") + F.col("_nv"), F.lit(VALIDATION))
            .otherwise(F.lit(TRAIN)))
    # One row per class: a bounded broadcast.
    joined = ranked.join(F.broadcast(quotas), ranked["_class"].eqNullSafe(quotas["_class"]))
    return joined.select(*df.columns, role.alias("role"))

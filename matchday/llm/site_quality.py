"""A quality classifier that weighs a document's own signs with what its site is like.

A logistic model turns simple measures of a text into evidence for good or bad quality. Sites add
what is known before reading: each site's share of good documents, and that of each of its
sections. Sites with few documents tell little, so their shares are drawn towards the share of all
documents, and those of sections towards their site's. How far is itself estimated from how much
sites differ (empirical Bayes), in grouped aggregations over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.storage import written
from matchday.llm.words import word_array

#: Labelled documents that the logistic model is fitted on, at most.
MOST_LABELLED = 20_000
#: Documents less likely to be good than this are rejected.
LEAST_CHANCE = 0.5


@dataclass(frozen=True)
class TextModel:
    weights: tuple[float, ...]
    intercept: float
    #: Share of good documents among those it was fitted on.
    good: float


def text_features(text: Column, words: Column) -> Column:
    """Shares of distinct words, symbols, capitals, exclamation marks and repeated lines, and word length."""
    text, n = F.coalesce(text, F.lit("")), F.greatest(F.size(words), F.lit(1))
    chars = F.greatest(F.char_length(text), F.lit(1))
    lines = F.split(text, "\n")
    share = lambda pattern, of: F.least(F.regexp_count(text, F.lit(pattern)) / of, F.lit(3.0))
    return F.array(
        F.size(F.array_distinct(words)) / F.pow(n, F.lit(0.8)), share(r"[#*$%&|<>]", n), share(r"\p{Lu}", chars), share("!", n),
        F.size(F.array_distinct(lines)) / F.size(lines), F.least(chars / n, F.lit(30.0)) / 10, F.log1p(n) / 10)


def fit_text_model(examples: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> TextModel:
    """Fit on documents with a label, 1 for good and 0 for bad; on ``most_labelled`` labels, by the hash of their ids.

    Without examples of both kinds the model has no opinion.
    """
    labels = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("__id"), F.col("quality").cast("double").alias("label"))
    labels = labels.orderBy(F.xxhash64("__id"), "label").limit(most_labelled)
    rows = _features(examples.select("doc_id", "text").join(F.broadcast(labels), F.col("doc_id") == F.col("__id")))
    rows = written(rows.select("label", array_to_vector("__features").alias("features")), "labelled")
    good = rows.agg(F.avg("label")).first()[0]
    if good is None or good in (0.0, 1.0):
        return TextModel((0.0,) * 7, 0.0, 0.5)
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(rows)
    return TextModel(tuple(model.coefficients.tolist()), float(model.intercept), good)


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _chance(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def evidence(model: TextModel, features: Column) -> Column:
    """How much the text speaks for good quality: the log of the likelihood ratio."""
    total = sum((w * features[i] for i, w in enumerate(model.weights)), F.lit(model.intercept))
    return total - _logit(F.lit(model.good))


def _prior_weight(groups: DataFrame) -> float:
    """How many documents the level above counts for, from rows of (n, good, above).

    By the method of moments: what shares differ by beyond chance tells how much groups differ.
    """
    spread = F.col("above") * (1 - F.col("above"))
    t = groups.agg(
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - F.col("above"), F.lit(2))).alias("between"), F.sum(F.col("n") * spread).alias("all"),
        F.sum(spread).alias("by_chance")).first()
    if not t["all"] or t["all"] <= t["by_chance"]:
        return 100.0
    differ = (t["between"] - t["by_chance"]) / (t["all"] - t["by_chance"])
    return 1 / min(max(differ, 1e-4), 0.9) - 1


def site_shares(chances: DataFrame) -> DataFrame:
    """Shares of good documents by site and section, from rows of (site, section, chance)."""
    sections = written(chances.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("chance").alias("good")), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = sites.agg(F.sum("good") / F.sum("n")).first()[0]
    sites = sites.withColumn("above", F.lit(0.5 if total is None else total))
    weight = _prior_weight(sites)
    sites = sites.select(F.col("site").alias("of"), ((F.col("good") + weight * F.col("above")) / (F.col("n") + weight)).alias("above"))
    sections = written(sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of"), "sections")
    return sections.withColumnRenamed("above", "site_share").withColumn("weight", F.lit(_prior_weight(sections)))


def _scored(rows: DataFrame, shares: DataFrame, site: str, section: str) -> DataFrame:
    """Add ``__site``, a struct of site_share, section_share and chance, to rows with ``__evidence`` and ``__chance``.

    A document's own chance is left out of its section's share, so that it doesn't count twice.
    """
    shares = shares.select(F.struct("*").alias("__site"))
    s = lambda name: F.col(f"__site.{name}")
    rows = rows.join(shares, F.col(site).eqNullSafe(s("site")) & F.col(section).eqNullSafe(s("section")))
    share = (s("good") - F.col("__chance") + s("weight") * s("site_share")) / (s("n") - 1 + s("weight"))
    return rows.withColumn("__site", F.struct(s("site_share").alias("site_share"), share.alias("section_share"), _chance(F.col("__evidence") + _logit(share)).alias("chance")))


def _features(documents: DataFrame) -> DataFrame:
    rows = documents.withColumn("__words", word_array(F.col("text")))
    return rows.withColumn("__features", text_features(F.col("text"), F.col("__words"))).drop("__words")


def _judged(documents: DataFrame, model: TextModel) -> DataFrame:
    """Add each text's evidence, and its chance of being good before anything is known of its site."""
    rows = _features(documents).withColumn("__evidence", evidence(model, F.col("__features"))).drop("__features")
    return rows.withColumn("__chance", _chance(F.col("__evidence") + _logit(F.lit(model.good))))


def keep_good(documents: DataFrame, labels: DataFrame, examples: DataFrame | None = None, least_chance: float = LEAST_CHANCE,
              site: str = "source", section: str = "lang") -> DataFrame:
    """The documents that are good with at least this chance, with their columns as they were.

    The labels are those of ``examples``, which by default are the documents themselves. Without
    labels of both kinds all documents stay.
    """
    model = fit_text_model(documents if examples is None else examples, labels)
    if not any(model.weights):
        return documents
    rows = _judged(documents, model)
    shares = site_shares(rows.select(F.col(site).alias("site"), F.col(section).alias("section"), F.col("__chance").alias("chance")))
    return _scored(rows, shares, site, section).where(F.col("__site.chance") >= least_chance).select(*(F.col(f"`{c}`") for c in documents.columns))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's evidence, the shares of its source and of its language there, and its chance of being good.

    Null and empty texts are judged as texts without words; a null source or language is one of its own.
    """
    rows = documents.select("doc_id", F.col("source").alias("site"), F.col("lang").alias("section"), "text")
    rows = written(_judged(rows, fit_text_model(documents, labels)).drop("text"), "judged")
    rows = _scored(rows, site_shares(rows.select("site", "section", F.col("__chance").alias("chance"))), "site", "section")
    return rows.select("doc_id", F.col("__evidence").alias("text_evidence"), "__site.site_share", "__site.section_share",
                       F.col("__site.chance").alias("good_chance"), (F.col("__site.chance") >= LEAST_CHANCE).alias("kept"))

"""One job per corpus operator, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.llm import byte_bpe, fingerprints, html_text, mixing, near_duplicates, neighbour_graph, ngram_model, quality_rules, ranked_search, site_quality, spelling, token_counts, warc


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a word-pair model learnt from four fifths of them."""
    return ngram_model.score_corpus(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of the sources by target weights takes of every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's chance of being good, from its text and from what its source is like."""
    return site_quality.quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without the templates of its site."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.report(_table(spark, tables_dir, "documents"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.length_report(_table(spark, tables_dir, "documents"))


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and the one to keep."""
    return near_duplicates.near_duplicate_components(_table(spark, tables_dir, "documents"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages archived and read back, equal ones stored once."""
    return warc.archive_report(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every 20th one."""
    return neighbour_graph.nearest_to_every_20th(_table(spark, tables_dir, "embeddings"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of similar ones it belongs to."""
    return fingerprints.fingerprint_components(_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word, its near words and the form it is a variant of."""
    return spelling.spelling_variants(_table(spark, tables_dir, "documents"))

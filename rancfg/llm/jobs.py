"""Ready-to-run corpus jobs: each takes ``(spark, folder)`` and covers the
whole ``documents``, ``pages`` or ``embeddings`` table in the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancfg.llm import decontaminate, exact, html_text, infill, jaccard, licenses, lines, mixing, paragraphs, quality, secrets, warc, whitening, winnow


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices found in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it is kept."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials and random-looking strings in every document."""
    return secrets.secret_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in a benchmark item."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mixing.mix_documents(_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that has a near copy, short ones included, with the one that stays."""
    return lines.duplicate_lines(_table(spark, folder, "documents"), least_chars=1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that has a near copy, and every passage that repeats
    inside otherwise different paragraphs, with the one that stays. ``kind``
    tells them apart: paragraphs are numbered by line, passages by word."""
    docs = _table(spark, folder, "documents")
    whole = paragraphs.duplicate_paragraphs(docs).withColumn("kind", F.lit("paragraph"))
    return whole.unionByName(winnow.verbatim_passages(docs).withColumn("kind", F.lit("passage")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard.similar_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives and read back by the index."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the four leading principal components, in
    standard deviations. A ``deviation`` beyond 64 bits is NULL."""
    found = whitening.whiten(_table(spark, folder, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to fill in its middle, with digests of
    the new text and of the original rebuilt from it."""
    return infill.infill_report(_table(spark, folder, "documents"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact.exact_copies(_table(spark, folder, "documents"))

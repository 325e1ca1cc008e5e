"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, folder)`` with the documents that the stage
before it kept, and returns those that go on, in the same columns. The last
one adds how often each document is taken. Documents are dropped by id, so one
without an id is never dropped for what a stage finds in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancfg.llm.decontaminate import find_contamination
from rancfg.llm.jaccard import similar_documents
from rancfg.llm.lines import duplicate_lines
from rancfg.llm.mixing import mix_documents
from rancfg.llm.near import small
from rancfg.llm.passages import remove_passages
from rancfg.llm.quality import judge_quality
from rancfg.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``rejected``."""
    return docs.join(small(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return _without(docs, judge_quality(docs).where(~F.col("kept")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of near-equal lines, and drop emptied documents."""
    return remove_passages(docs, duplicate_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of similar ones."""
    return _without(docs, similar_documents(docs).where("component_id != doc_id"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _without(docs, find_contamination(docs, items).where("contaminated"))


def take_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the weighted mix of sources, with their ``size`` in words
    and the words ``taken``, which exceed the size where a text is repeated."""
    # Ids may be missing or repeated, so each row gets a key, written once.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    mix = mix_documents(rows, carried=("_row",)).where("taken > 0").select("_row", F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    joined = rows.join(small(stored(mix, "mix")), "_row")
    return joined.select(*docs.columns, F.col("_size").alias("size"), F.col("_taken").alias("taken"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("mixing sources to target weights", take_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``. The result of
    each is written to the shared folder and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

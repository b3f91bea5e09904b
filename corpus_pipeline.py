"""From raw documents to training tokens: a corpus pipeline in five stages.

1. Documents that the quality classifier rejects go.
2. Of each class of near duplicates, one document stays.
3. Documents that hold a benchmark passage go.
4. Sources are mixed to equal weights.
5. The mixture is written as token files; the result describes each document in them.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the input tables. Its result is written out before the next stage
reads it, so a lost executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.decontamination import find_benchmark_passages
from starling.llm.jobs import write_and_read_tokens
from starling.llm.mixing import mix_sources
from starling.llm.near_duplicates import drop_near_duplicates
from starling.llm.quality import fit_quality_model, score_quality
from starling.llm.text import free_name, limit_batches
from starling.session import stage
from starling.sources.tables import read_table

LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score at least :data:`LEAST_QUALITY`."""
    limit_batches(spark)
    model = fit_quality_model(docs, read_table(spark, source_dir, "labels"))
    score = free_name("quality", docs.columns)
    return score_quality(docs, model, score_column=score).where(F.col(score) >= LEAST_QUALITY).drop(score)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    limit_batches(spark)
    # A document travels as one value, so that no name of its columns can clash.
    whole = docs.select("doc_id", "text", F.struct("*").alias("document"))
    found = find_benchmark_passages(whole, read_table(spark, source_dir, "benchmark"), keep=("document",))
    return found.where(F.size("items") == 0).select("document.*")


def mix_to_equal_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out at random so that all sources have the same expected share."""
    return mix_sources(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of the mixture; per document its place, length and checksum as read back."""
    limit_batches(spark)
    return write_and_read_tokens(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_to_equal_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = read_table(spark, source_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

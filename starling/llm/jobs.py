"""Runnable corpus jobs: each takes a session and the folder holding the input tables."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import alignment as A
from starling.llm import archives as W
from starling.llm import decontamination as D
from starling.llm import inner_products as I
from starling.llm import licenses as L
from starling.llm import manifest as S
from starling.llm import mixing as M
from starling.llm import near_duplicates as U
from starling.llm import neighbours as N
from starling.llm import privacy as P
from starling.llm import quality as Q
from starling.llm import repeats as R
from starling.llm import token_files as T
from starling.llm.text import limit_batches
from starling.sources.tables import read_table


def _texts(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    limit_batches(spark)
    return read_table(spark, source_dir, name)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    documents, benchmark = _texts(spark, source_dir), read_table(spark, source_dir, "benchmark")
    return D.passage_report(D.find_benchmark_passages(documents, benchmark))


def token_files(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids to binary files and return the digests of what the files hold.

    ``tokenizer_file`` defaults to the lower-casing word tokenizer in the folder ``TOKENIZER_DIR`` names.
    """
    return write_and_read_tokens(_texts(spark, source_dir), tokenizer_file)


def write_and_read_tokens(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        files = T.write_token_files(documents, f.read(), by_word=True)
    return T.read_token_digests(files)


def tokenizer_alignment(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; it defaults to the folder ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        models = a.read(), b.read()
    return A.alignment_report(A.align_tokenizers(_texts(spark, source_dir), *models))


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then read all records back."""
    index = W.write_archives(_texts(spark, source_dir, "pages"))
    return W.read_records(index).drop("payload")


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return L.scan_licenses(_texts(spark, source_dir))


def balanced_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents mixed so that every source has the same expected share; as many rows as before on average."""
    return M.mix_sources(_texts(spark, source_dir), copy_column="copy")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document from a classifier fitted on the labels that are not held out."""
    documents = _texts(spark, source_dir).select("doc_id", "text")
    model = Q.fit_quality_model(documents, read_table(spark, source_dir, "labels"))
    scored = Q.score_quality(documents, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", Q.held_out("doc_id").alias("held_out"), "score", predicted)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by exact search."""
    return N.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def largest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty embeddings with the largest inner product for every twentieth one, in steps of 1/64."""
    return I.largest_products(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return U.near_duplicate_classes(_texts(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    return R.repeat_report(R.find_repeats(_texts(spark, source_dir)))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, and the words that give it away."""
    return P.privacy_report(P.find_personal_data(_texts(spark, source_dir)))


MANIFEST_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def manifest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every document against the manifest of the table, after every fifth text has been tampered with.

    Tampering lower-cases A-Z; texts without capitals stay as they were and still pass.
    """
    documents = _texts(spark, source_dir).select(*MANIFEST_COLUMNS)
    touched = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(touched, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    received = documents.withColumn("received", S.row_digest(*MANIFEST_COLUMNS[:-1], text))
    manifest = S.build_manifest(received, S.row_digest(*MANIFEST_COLUMNS), keep=("received",))
    folded = manifest.withColumn("folded_root", S.fold_proof(F.col("received"), F.col("proof")))
    return folded.select(
        "doc_id", "leaf", "subroot", "root", S.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )

"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder), works on all that the one before kept, and returns a
DataFrame that is stored before the next stage reads it. All but the last return the columns of
`documents`. Further columns are kept, also those named like a column that an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.bpe import encode_texts, load_vocabulary
from shopcast.llm.decontamination import with_benchmark_hits
from shopcast.llm.language import UNDETERMINED, labelled_sample, train, with_language
from shopcast.llm.line_dedup import drop_repeated_lines, is_blank
from shopcast.llm.near_duplicates import near_duplicate_components
from shopcast.llm.tables import broadcast_if_small, corpus_table
from shopcast.runtime import stored_copy

#: A text in which no language is this probable over all bytes is in none that is known.
MIN_LANGUAGE_SCORE = 0.3

DOCUMENT_COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def _keeping_columns(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """stage(docs) with the columns of `docs`, of which those beyond a document's are renamed meanwhile."""
    names = [c if c in DOCUMENT_COLUMNS else f"_further_{i}" for i, c in enumerate(docs.columns)]
    return stage(docs.toDF(*names)).select(names).toDF(*docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, NULL and empty texts too, and those in no known language."""
    network = train(labelled_sample(docs))
    readable = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _keeping_columns(docs, lambda docs: with_language(docs, network).where(readable))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat an earlier one, and documents of which nothing else is left.

    NULL and empty texts have no lines and stay.
    """

    def stage(docs: DataFrame) -> DataFrame:
        kept = drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | ~is_blank("text"))
        return kept.withColumn("n_chars", F.length("text").cast("long"))

    return _keeping_columns(docs, stage)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that is at least 80% similar.

    NULL and empty texts and rows without a doc_id are in no group and stay.
    """
    groups = near_duplicate_components(docs, shingle_words=5, similarity=0.8)
    copies = stored_copy(groups.where("doc_id <> component_id").select("doc_id"), "near_duplicates")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. NULL and empty texts hold none."""
    benchmark = corpus_table(spark, folder, "benchmark")
    return _keeping_columns(docs, lambda docs: with_benchmark_hits(docs, benchmark).where(F.size("hit_words") == 0))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, with its id, language and source. NULL and empty texts have none."""
    encoded = encode_texts(docs, load_vocabulary(spark))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", identify_language),
    ("lines", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_benchmark_documents),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the table `documents` in the folder."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, folder), f"pipeline_{name}")
    return docs

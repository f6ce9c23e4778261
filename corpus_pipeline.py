"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix.

Each stage reads the previous stage's output. Results are written as Parquet to the cluster's shared storage, so
losing an executor only requires recomputing part of one stage.

Every stage drops columns other than :data:`COLUMNS`, processes texts of any length without truncation, passes null
ids and attributes through, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from staymart.llm.corpus import WORD_PATTERN, read_table
from staymart.llm.decontamination import drop_contaminated
from staymart.llm.line_dedup import remove_repeated_lines
from staymart.llm.mixing import plan_mix
from staymart.llm.near_dedup import drop_near_duplicates
from staymart.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    with_statistics,
)
from staymart.llm.queries import (
    BOILERPLATE_DOCS,
    QUALITY_THRESHOLD,
    MIX_CONFIG,
    training_labels,
)
from staymart.session import build_session
from staymart.storage.scratch import new_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Train a quality classifier on the labelled documents and filter the corpus by its score.

    Null text is scored as empty text, and duplicate rows are kept or dropped together. If there are no labels,
    all documents are kept.
    """
    docs = docs.select(COLUMNS)
    model = fit_quality_model(with_statistics(docs), training_labels(spark, corpus_dir))
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def deduplicate_lines(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and boilerplate.

    Edited documents have ``n_chars`` recomputed and are dropped if no words remain. A duplicate sequence is kept in
    the document with the smallest id. Null and empty texts are kept, and duplicate rows receive the same edits.
    """
    was_edited = col("n_removed_lines") > 0
    cleaned_docs = remove_repeated_lines(
        docs.select(COLUMNS), boilerplate_docs=BOILERPLATE_DOCS
    )
    cleaned_docs = cleaned_docs.filter(~was_edited | col("text").rlike(WORD_PATTERN))
    n_chars = when(was_edited, length("text")).otherwise(col("n_chars"))
    return cleaned_docs.withColumn("n_chars", n_chars).select(COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Identical rows are reduced to one. All null and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(COLUMNS), read_table(spark, corpus_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``shard`` and ``position`` in that shard.

    Texts without words are excluded. Null is treated as its own source, and duplicate rows as separate documents.
    """
    docs = docs.select(COLUMNS)
    return plan_mix(docs, MIX_CONFIG).rows(docs).select("doc.*", "shard", "position")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in ``corpus_dir`` and return the materialized training mix."""
    docs = read_table(spark, corpus_dir, "documents")
    scratch_dir = new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, corpus_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn a corpus into a training mix.")
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.corpus_dir).write.parquet(options.output_dir)

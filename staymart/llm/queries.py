"""Queries that run each operator with production settings over a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from staymart.llm.corpus import read_table
from staymart.llm.decontamination import find_benchmark_matches
from staymart.llm.html_extraction import extract_articles
from staymart.llm.line_dedup import remove_repeated_lines
from staymart.llm.mixing import MixConfig, plan_mix, round_robin_weights
from staymart.llm.near_dedup import cluster_near_duplicates
from staymart.llm.quality_classifier import fit_quality_model, with_statistics
from staymart.llm.quality_rules import BASE_RULES, with_rule_results
from staymart.llm.substring_dedup import remove_repeated_passages
from staymart.llm.token_counts import with_token_counts
from staymart.llm.warc import (
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from staymart.storage.scratch import checkpoint, new_scratch_path

BOILERPLATE_DOCS = 100
QUALITY_THRESHOLD = 0.3
FOLDS = 5
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIX_CONFIG = MixConfig(round_robin_weights([5, 2, 1]), scale=1.5, max_epochs=2)


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove line sequences and boilerplate lines that appear earlier in the corpus from each document."""
    deduplicated = remove_repeated_lines(
        _read_texts(spark, corpus_dir), boilerplate_docs=BOILERPLATE_DOCS
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_removed_lines",
        size("removed_runs").alias("n_removed_runs"),
    )


def article_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_articles(read_table(spark, corpus_dir, "pages"))


def archived_records(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives (in the shared scratch directory by default) and index the records read back."""
    chunks = build_page_chunks(read_table(spark, corpus_dir, "pages"))
    return build_record_index(
        read_archives(
            write_archives(chunks, archive_dir or new_scratch_path(spark, "archives"))
        )
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fold of labels for evaluation."""
    docs_with_stats = checkpoint(
        with_statistics(_read_texts(spark, corpus_dir)).drop("text")
    )
    model = fit_quality_model(docs_with_stats, training_labels(spark, corpus_dir))
    scored = docs_with_stats.select(
        "doc_id", _is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the labels outside the holdout fold."""
    return read_table(spark, corpus_dir, "labels").filter(~_is_held_out())


def leaked_items(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains an exact or edited copy of the item."""
    return find_benchmark_matches(
        _read_texts(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )


def repeated_passage_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, corpus_dir), window=13)
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def mix_usage(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under :data:`MIX_CONFIG`."""
    return plan_mix(read_table(spark, corpus_dir, "documents"), MIX_CONFIG).usage()


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes all prose rules."""
    return with_rule_results(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", lit([rule.name for rule in BASE_RULES])).alias(
            "base_failed"
        ),
        "kept",
        array_join("broken_rules", " ").alias("broken_rules"),
    )


def duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_texts(spark, corpus_dir))


def token_lengths(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    token_counts = with_token_counts(_read_texts(spark, corpus_dir), TOKENIZER_FILE)
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    """Return whether the row is in the holdout fold. Null ids belong to no fold and yield false."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)

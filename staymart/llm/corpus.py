"""Corpus table schemas and helpers shared by all corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from staymart.session import apply_runtime_defaults

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Matches a word: a run of characters other than ASCII whitespace."""

WHITE_SPACE = " \t\n\v\f\r"

MAX_DOC_ID = 2**63 - 1
"""Sentinel for a null id, so that rows without an id sort last."""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a table defined in :data:`SCHEMAS` from ``NAME.parquet`` in ``corpus_dir``."""
    apply_runtime_defaults(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def coalesce_empty(text: Column | str) -> Column:
    """Replace nulls in ``text`` with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split ``text`` into an array of words. Null yields an empty array."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def document_key(*extra_cols: str) -> Column:
    """Build the key that identifies and sorts documents: the id (nulls last), then a hash of the text and ``extra_cols``.

    The key is never null. Rows with the same id but different text are distinct documents, while
    duplicate rows share a key.
    """
    return struct(
        coalesce(col("doc_id").cast("bigint"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(isnull("text"), "text", *extra_cols).alias("content"),
    )


def to_keyed_docs(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``docs`` as ``key`` and ``doc``, a struct of all columns that prevents name collisions in joins."""
    return docs.select(document_key(*extra_cols).alias("key"), struct("*").alias("doc"))


def doc_columns(docs: DataFrame, *result_cols: str) -> list[Column]:
    """Return the columns of ``docs`` from the ``doc`` struct, plus ``result_cols``, which replace same-named columns."""
    passthrough_cols = {
        name.lower(): col("doc")[name].alias(name) for name in docs.columns
    }
    return list((passthrough_cols | {name: col(name) for name in result_cols}).values())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per array element inside a lambda.
    """
    return transform(array(value), body)[0]

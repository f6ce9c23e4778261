"""Test the queries on the sample corpus against SQL definitions, reference implementations or held-out labels."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from staymart.llm import queries
from tests.llm.made_up import run_sql_definition, sort_rows, words


def read_column_by_key(corpus_dir, table, key_col, value_col):
    return dict(
        zip(
            *pq.read_table(
                f"{corpus_dir}/{table}.parquet", columns=[key_col, value_col]
            )
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "name", ["archived_records", "repeated_passage_digests", "rule_verdicts"]
)
def test_query_matches_sql_definition(spark, sample_dir, name):
    columns, expected = run_sql_definition(name, sample_dir)
    assert (
        sort_rows(getattr(queries, name)(spark, sample_dir).select(columns).collect())
        == expected
    )


@pytest.mark.parametrize("query", [queries.mix_usage, queries.rule_verdicts])
def test_rules_and_mixing_use_no_python_udfs(spark, sample_dir, capsys, query):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_article_texts_match_html_article_elements(spark, sample_dir):
    def extract_article_text(page):
        return " ".join(
            words(
                html.unescape(
                    re.sub(
                        "<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0]
                    )
                )
            )
        )

    pages = read_column_by_key(sample_dir, "pages", "page_id", "html")
    actual = (
        queries.article_texts(spark, sample_dir).select("page_id", "text").collect()
    )
    assert dict(actual) == {
        page_id: extract_article_text(page) for page_id, page in pages.items()
    }


def test_leaked_items_detects_verbatim_contamination(spark, sample_dir):
    def read_normalized_texts(table, key_col):
        texts = read_column_by_key(sample_dir, table, key_col, "text")
        return {
            text_id: " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])
            for text_id, text in texts.items()
        }

    docs = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    exact_matches = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    actual = queries.leaked_items(spark, sample_dir).collect()
    assert exact_matches and exact_matches == {
        row[:2] for row in actual if row.similarity == 1
    }


def test_quality_scores_predict_held_out_labels(spark, large_dir):
    labels = read_column_by_key(large_dir, "labels", "doc_id", "quality")
    scores = queries.quality_scores(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in held_out]) < 0.02
    train_ids = {
        row.doc_id for row in queries.training_labels(spark, large_dir).collect()
    }
    assert train_ids == labels.keys() - {row.doc_id for row in held_out}

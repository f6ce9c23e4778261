from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, STAGES
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    table,
    words,
)

pytestmark = pytest.mark.usefixtures("uncompiled")


def write_corpus(spark, corpus_dir, texts, labels=(), benchmark_items=()):
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    table(spark, " ".join(COLUMNS), rows, CONFLICTING_COLUMNS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id quality", labels).write.parquet(f"{corpus_dir}/labels.parquet")
    table(spark, "item_id text", enumerate(benchmark_items)).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def run_pipeline_stages(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for name, stage in STAGES:
        input_df = docs_df.selectExpr(
            *COLUMNS, *(f"0 AS {column}" for column in CONFLICTING_COLUMNS)
        )
        stage(spark, input_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs_df.columns == COLUMNS + ["shard", "position"] * (name == "mixing")
        yield docs_df.collect()


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(
    spark, tmp_path, rng
):
    benchmark_item = prose(rng, 30)
    footer = "\n".join(prose(rng, 20) for _ in range(3))
    texts = {
        doc_id: "\n".join(prose(rng, 40) for _ in range(4)) for doc_id in range(60)
    }
    # Deliberately corrupted texts.
    texts |= {
        doc_id: prose(rng, 160).upper().replace(" ", "!! ") for doc_id in range(60, 80)
    }
    unique_text = texts[1]
    texts |= {
        0: f"{texts[0]}\n{footer}",
        1: f"{unique_text}\n{footer}",
        4: f"{texts[4]} {replace_random_words(rng, benchmark_item, 3)}",
    }
    texts |= {80: texts[2], 81: texts[3].replace("\n", " also\n")}
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(10, 75)]
    corpus_dir = write_corpus(spark, tmp_path, texts.items(), labels, [benchmark_item])

    filtered, trimmed, deduped, decontaminated, mixed = run_pipeline_stages(
        spark, corpus_dir
    )
    assert sorted(row.doc_id for row in filtered) == [*range(60), 80, 81]
    assert {row.doc_id: row.text for row in trimmed} == {
        doc_id: texts[doc_id] for doc_id in [*range(60), 81]
    } | {1: unique_text}
    assert all(row.n_chars == len(row.text) for row in trimmed)
    assert sorted(row.doc_id for row in deduped) == list(range(60))
    assert set(deduped) - set(decontaminated) == {
        row for row in deduped if row.doc_id == 4
    }
    sample_counts = Counter(row[: len(COLUMNS)] for row in mixed)
    assert sample_counts.keys() <= set(map(tuple, decontaminated)) and set(
        sample_counts.values()
    ) == {1, 2}
    n_words, n_mixed_words = (
        sum(len(words(row.text)) for row in rows) for rows in (decontaminated, mixed)
    )
    assert n_mixed_words == pytest.approx(1.5 * n_words, rel=0.02)


def test_every_stage_handles_edge_case_rows(spark, tmp_path, rng):
    duplicate_text = prose(rng, 50)
    long_text = prose(rng, 50_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, long_text),
        (None, "no id"),
    ]
    filtered, trimmed, deduped, decontaminated, mixed = run_pipeline_stages(
        spark, write_corpus(spark, tmp_path, rows)
    )
    assert len(filtered) == 10 and Counter(trimmed) == Counter(filtered)
    assert Counter(
        row.text for row in (Counter(trimmed) - Counter(deduped)).elements()
    ) == {"": 1, duplicate_text: 1}
    assert Counter(decontaminated) == Counter(deduped)
    assert long_text in {row.text for row in mixed} and all(
        words(row.text) for row in mixed
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    mixed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert (
        mixed_df.columns == [*COLUMNS, "shard", "position"] and mixed_df.collect() == []
    )

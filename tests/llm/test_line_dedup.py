import math

import pytest

from corpus_pipeline import deduplicate_lines
from staymart.llm.line_dedup import remove_repeated_lines
from staymart.llm.queries import deduplicated_lines
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    words,
)


def reference_line_dedup(rows, min_lines):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        nonblank = [
            (line_no, trimmed)
            for line_no, line in enumerate(lines)
            if (trimmed := line.strip(" \t\r\v\f"))
        ]
        deleted = set()
        windows = [
            nonblank[start : start + min_lines]
            for start in range(len(nonblank) - min_lines + 1)
        ]
        short_windows = [
            nonblank[end - size : end]
            for size in range(1, min_lines)
            for end in range(size, len(nonblank) + 1)
        ]
        eligible_short_windows = [
            window
            for window in short_windows
            if sum(len(words(line)) for _, line in window) >= 50
        ]
        for line_numbers, run in (
            zip(*window) for window in windows + eligible_short_windows
        ):
            deleted.update(
                range(line_numbers[0], line_numbers[-1] + 1) if run in seen else ()
            )
            seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        results[doc_id, text] = doc_id, deduped_text if deleted else text, len(deleted)
    return [results[row] for row in rows]


@pytest.mark.parametrize("min_lines", [1, 3, 4])
def test_line_dedup_matches_brute_force(spark, no_broadcasts, rng, min_lines):
    line_pool = ["a", "b", "c", "d", " a\r", "", " \t"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(150)]
    texts += [
        f"{i}\n{'word  ' * length}\n{i}"
        for i, length in enumerate([49, 49, 50, 50, 9000, 9000])
    ]
    paragraphs = ["a", "", *(prose(rng, length) for length in (17, 24, 25, 26, 49, 50))]
    texts += [
        "\n".join(rng.choices(paragraphs, k=rng.randrange(7))) for _ in range(150)
    ]
    long_text = "\n".join(map(str, range(100_000)))
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.replace("77\n", "changed\n"),
        *["p\nq\nr\ns"] * 200,
    ]
    rows = [
        *enumerate(texts, -3),
        (900, "t\nu\nv\nw"),
        (900, "t\nu\nv\nw"),
        (None, "t\nu\nv\nw\nlast"),
    ]
    actual = remove_repeated_lines(documents(spark, rows), min_lines).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert sort_rows(actual.collect()) == sort_rows(
        reference_line_dedup(rows, min_lines)
    )


def test_extends_runs_in_both_directions_and_preserves_other_columns(spark):
    rows = [(1, "a\nb\nc\nd\ne\nf"), (2, "x\nb\nc\n\nd\ne\nf\ny\na\nb\nz\na\nb\nc")]
    actual = (
        remove_repeated_lines(
            documents(spark, rows, [*CONFLICTING_COLUMNS, "n_removed_lines"])
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (actual.text, actual.n_removed_lines) == ("x\ny\na\nb\nz", 9)
    assert [tuple(run) for run in actual.removed_runs] == [(1, 6), (11, 13)]
    assert all(actual[name] == "extra" for name in CONFLICTING_COLUMNS)


@pytest.mark.parametrize("last_words", [19, 20])
def test_two_line_duplicate_is_removed_at_fifty_word_threshold(spark, rng, last_words):
    first_line = prose(rng, 30)
    passage = f"{first_line}\n{prose(rng, last_words)}"
    rows = [
        (1, f"{first_line}\nalone"),
        (2, f"a\n{passage}\nb"),
        (3, f"c\n{passage}\nd"),
    ]
    actual = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert sort_rows(actual.collect()) == [
        *rows[:2],
        (3, "c\nd") if last_words == 20 else rows[2],
    ]


def test_texts_with_same_doc_id_keep_shared_run_exactly_once(spark):
    actual = remove_repeated_lines(
        documents(spark, [(1, "x\na\nb\nc"), (1, "y\na\nb\nc")])
    ).collect()
    assert sorted(row.n_removed_lines for row in actual) == [0, 3]


def test_single_line_in_100_documents_is_kept_only_in_first(
    spark, no_broadcasts, tmp_path
):
    rows = [
        (0, "notice\nfirst\nnotice"),
        *((n, f"own {n}\n\n notice\nrarer\nmore {n}\nrarer") for n in range(1, 100)),
    ]
    # Duplicate rows and repeats within a text must not raise the document frequency of "rarer" from 99 to 100.
    rows.append(rows[-1])
    expected = sort_rows(
        (doc_id, text.replace(" notice\n", "").removesuffix("\nnotice"))
        for doc_id, text in rows
    )
    docs = documents(spark, rows, [*CONFLICTING_COLUMNS, "lang", "source"]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for actual in (
        deduplicated_lines(spark, str(tmp_path)),
        deduplicate_lines(spark, docs, str(tmp_path)),
    ):
        assert sort_rows(actual.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []

import numpy as np

from staymart.llm.alignment import best_alignment
from staymart.llm.decontamination import find_benchmark_matches, drop_contaminated
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    table,
    words,
)


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, item_token in enumerate(item, 1):
        for column, passage_token in enumerate(passage, 1):
            diagonal_score = scores[row - 1, column - 1] + (
                2 if item_token == passage_token else -1
            )
            scores[row, column] = max(
                0,
                diagonal_score,
                scores[row - 1, column] - 1,
                scores[row, column - 1] - 1,
            )
    return scores.max()


def test_alignment_matches_reference_smith_waterman(rng):
    for _ in range(200):
        item, passage = (
            np.array(rng.choices(range(4), k=rng.randrange(size))) for size in (12, 30)
        )
        alignment = best_alignment(item, passage)
        assert (alignment.points if alignment else 0) == reference_alignment_score(
            item, passage
        )
        if alignment:
            assert (
                reference_alignment_score(
                    item, passage[alignment.start : alignment.end]
                )
                == alignment.points
            )
            assert (
                passage[alignment.start] in item and passage[alignment.end - 1] in item
            )


def test_detects_verbatim_and_edited_copies_without_false_positives(
    spark, no_broadcasts, rng
):
    items = {
        1: prose(rng, 40),
        2: prose(rng, 14),
        3: prose(rng, 400),
        None: prose(rng, 30),
    }
    items |= {4: "the of", 5: None, 6: ""}
    item_words = words(items[1])

    def pad_passage(passage, prefix_words=25):
        return f"{prose(rng, prefix_words)} {passage} {prose(rng, 25)}"

    leaks = [
        (1, pad_passage(items[1])),
        (1, pad_passage(items[1].upper().replace(" ", ",\n"))),
        (
            1,
            pad_passage(
                " ".join(
                    "other" if i % 4 == 3 else word for i, word in enumerate(item_words)
                )
            ),
        ),
        (
            1,
            pad_passage(
                " ".join(
                    f"{word} added" if i % 5 == 0 else word
                    for i, word in enumerate(item_words)
                )
            ),
        ),
        (1, pad_passage(" ".join(word for i, word in enumerate(item_words) if i % 6))),
        (
            1,
            pad_passage(
                f"{items[1]} {prose(rng, 3000)} {items[1]}", prefix_words=50_000
            ),
        ),
        (3, pad_passage(" ".join(words(items[3])[200:213]))),
        (None, items[None]),
        *[(2, items[2])] * 300,
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        pad_passage(" ".join(item_words[:6])),
        " ".join(reversed(item_words)),
        *(prose(rng, 300) for _ in range(50)),
    ]
    rows = [
        *enumerate([text for _, text in leaks] + clean),
        (0, leaks[0][1]),
        (0, "same id"),
        (None, items[2]),
    ]
    docs = documents(spark, rows)
    benchmark = table(
        spark, "item_id text", [*items.items(), (1, items[1])], CONFLICTING_COLUMNS
    )

    matches = {
        (row.doc_id, row.item_id): row[2:]
        for row in find_benchmark_matches(docs, benchmark).collect()
    }
    assert matches.keys() == {
        (None, 2),
        *((doc_id, item_id) for doc_id, (item_id, _) in enumerate(leaks)),
    }
    assert (matches[0, 1], matches[1, 1], matches[5, 1]) == (
        (1, 25, 65),
        (1, 25, 65),
        (1, 50_000, 50_040),
    )
    assert matches[2, 1] == ((2 * 30 - 9) / 80, 25, 64)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("text").collect()) == sort_rows(
        (text,) for text in [*clean, "same id"]
    )


def test_detects_edited_copy_repeated_in_every_document(spark, rng):
    item = prose(rng, 40)
    edited = " ".join(
        "other" if i % 4 == 3 else word for i, word in enumerate(words(item))
    )
    matches = find_benchmark_matches(
        documents(spark, enumerate([edited] * 200)),
        table(spark, "item_id text", [(1, item)]),
    )
    assert matches.count() == 200


def test_detects_passage_shared_by_many_items(spark, no_broadcasts, rng):
    passage = prose(rng, 200)
    items = [
        (item_id, f"{prose(rng, item_id % 4)} {passage} {prose(rng, 15)}")
        for item_id in range(40)
    ]
    docs = documents(
        spark,
        [(1, passage), (2, " ".join(words(passage)[90:103])), (3, prose(rng, 50))],
    )
    benchmark = table(spark, "item_id text", items)
    expected = [
        (doc_id, item_id, num_copied / len(words(text)), 0, num_copied)
        for doc_id, num_copied in [(1, 200), (2, 13)]
        for item_id, text in items
    ]
    assert sort_rows(find_benchmark_matches(docs, benchmark).collect()) == sort_rows(
        expected
    )
    assert [row.doc_id for row in drop_contaminated(docs, benchmark).collect()] == [3]


def test_every_excerpt_matches_all_items_with_identical_text(spark, rng):
    text = prose(rng, 60)
    docs = documents(
        spark,
        [(start, " ".join(words(text)[start : start + 13])) for start in range(48)],
    )
    matches = find_benchmark_matches(
        docs, table(spark, "item_id text", enumerate([text] * 11))
    ).collect()
    assert len(matches) == 48 * 11
    assert {row[:2] for row in matches} == {
        (doc_id, item_id) for doc_id in range(48) for item_id in range(11)
    }


def test_prompt_template_matches_with_edited_question_but_not_alone(spark, rng):
    template = prose(rng, 9)
    questions = [prose(rng, 30) for _ in range(30)]
    reworded = " ".join(
        "other" if i % 3 == 2 else word for i, word in enumerate(words(questions[7]))
    )
    docs = documents(
        spark, [(1, f"{template} {'other ' * 30}"), (2, f"{template} other {reworded}")]
    )
    items = table(
        spark,
        "item_id text",
        enumerate(f"{template} {question}" for question in questions),
    )
    assert [row[:2] for row in find_benchmark_matches(docs, items).collect()] == [
        (2, 7)
    ]


def test_empty_corpus_or_benchmark_returns_no_matches(spark, rng):
    rows = [(1, prose(rng, 30))]
    assert (
        find_benchmark_matches(
            documents(spark, []), table(spark, "item_id text", rows)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, rows), table(spark, "item_id text", [])
        ).count()
        == 1
    )

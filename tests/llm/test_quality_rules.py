from collections import Counter

import pytest

from staymart.llm.quality_rules import (
    COUNT_COLUMNS,
    STOP_WORDS,
    Rule,
    with_rule_results,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    prose,
    words,
)


def reference_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(word.lower() in STOP_WORDS for word in tokens),
        sum(word.isupper() for word in tokens),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def test_counts_match_brute_force(spark, rng):
    fragments = ["a ", "The ", "É!! ", "b\n", "\n", " \n", "b\r\n", "#|", "😀 "]
    texts = [*EDGE_CASE_TEXTS, "x x x", "x x x x", f"{prose(rng, 40_000)}\n" * 2]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    result_df = with_rule_results(
        documents(spark, rows, [*CONFLICTING_COLUMNS, "n_words", "kept"])
    ).select("doc_id", *COUNT_COLUMNS, "key")
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, *reference_quality_counts(text), "extra") for doc_id, text in rows
    )


def test_each_low_quality_text_fails_only_its_rule(spark, rng):
    clean_text = prose(rng, 80)
    # Deliberately corrupted synthetic texts, keyed by the rule they violate.
    failing_texts = {
        "length": prose(rng, 49),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "word_length": f"{clean_text} {'x' * 900}",
        "symbols": f"{clean_text} #########",
        "stop_words": clean_text.replace(" ", "s "),
        "capitals": clean_text.upper(),
        "repeated_lines": clean_text + "\nagain" * 5,
        "line_length": "\n".join([prose(rng, 20), *map(str, range(40))]),
    }
    result_df = with_rule_results(
        documents(spark, enumerate([prose(rng, 50), *failing_texts.values()]))
    ).orderBy("doc_id")
    expected = [(True, []), *((False, [name]) for name in failing_texts)]
    assert [(row.kept, row.broken_rules) for row in result_df.collect()] == expected


def test_bounds_are_exact_and_inclusive(spark):
    docs_df = documents(
        spark, [(n_symbols, "w " * 99 + "#" * n_symbols) for n_symbols in (56, 57, 58)]
    )
    rules = [Rule("exactly", "n_symbols", per="n_words", least=0.57, most=0.57)]
    assert [
        row.doc_id for row in with_rule_results(docs_df, rules).filter("kept").collect()
    ] == [57]
    assert with_rule_results(docs_df, []).filter("kept").count() == 3
    with pytest.raises(ValueError, match="n_verbs"):
        with_rule_results(docs_df, [Rule("verbs", "n_verbs", least=1)])


def test_empty_input_returns_no_rows(spark):
    assert with_rule_results(documents(spark, [])).collect() == []

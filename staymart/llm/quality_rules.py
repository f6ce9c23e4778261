"""Judge documents by a table of thresholds, compiled into one projection of built-in expressions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from staymart.llm.corpus import (
    WHITE_SPACE,
    doc_columns,
    let,
    coalesce_empty,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_capital_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

SYMBOLS = "#*$%&|<>"

# The most common function words of each language.
STOP_WORDS_BY_LANGUAGE = {
    "English": "the of and to a in is that it for was on with as be by this are at from have not or an but",
    "French": "de la le et les des en un du une que pour est par qui dans avec sur pas au ce il à",
    "German": "der die und in den von zu das mit sich des auf für ist im nicht dem ein eine als auch es",
    "Spanish": "de la que el en y los se del las un por con no su una para es al lo a como",
}
STOP_WORDS = frozenset(" ".join(STOP_WORDS_BY_LANGUAGE.values()).split())


@dataclass(frozen=True)
class Rule:
    """Bounds, both inclusive, on one of :data:`COUNTS` or on its ratio to the count ``per``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Compared in exact decimals and without dividing, so a ratio of 0 to 0 breaks no bound."""
        value = counts[self.count]
        unit = counts[self.per] if self.per else lit(1)
        least, most = (
            lit(bound).cast("decimal(17,6)") * unit for bound in (self.least, self.most)
        )
        return coalesce((value < least) | (value > most), lit(False))


BASE_RULES = (
    Rule("length", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.5),
)

PROSE_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.03),
    Rule("capitals", "n_capital_words", per="n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("line_length", "n_words", per="n_lines", least=3),
)


def with_rule_results(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :data:`COUNTS` of each whole ``text``, the names of its ``broken_rules``, and ``kept`` if it has none.

    ``word_chars`` counts the code points in words and ``n_symbols`` the :data:`SYMBOLS`. ``n_stop_words`` counts
    words whose lower case is among ``stop_words``, which must fit the corpus's languages, and ``n_capital_words``
    those with capital letters and no small ones. ``n_lines`` counts lines with a word, ``n_dup_lines`` those of
    them that equal an earlier line, and ``n_repeat_words`` the words in three-word windows that occur twice or more.

    Null and empty texts count 0 throughout. The work is n log n in a text's words. Every row is judged on its
    own, repeated or not, and nothing is shuffled. Input columns named like the added ones are replaced.
    """
    unknown = {name for rule in rules for name in (rule.count, rule.per)} - {
        *COUNT_COLUMNS,
        None,
    }
    if unknown:
        raise ValueError(f"rules name unknown counts: {sorted(unknown)}")

    def verdict(counts: Column) -> Column:
        names = array(
            *(when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        broken = array_compact(names)
        measured = (counts[name].alias(name) for name in COUNT_COLUMNS)
        return struct(
            *measured, broken.alias("broken_rules"), (size(broken) == 0).alias("kept")
        )

    text = coalesce_empty("text")
    judged = let(
        let(
            split_words(text),
            lambda words: _compute_text_counts(text, words, stop_words),
        ),
        verdict,
    )
    # Unlike selecting the fields one by one, inline evaluates the struct once, also under a later filter.
    verdicts = docs.select(struct("*").alias("doc"), inline(array(judged)))
    return verdicts.select(doc_columns(docs, *COUNT_COLUMNS, "broken_rules", "kept"))


def _compute_text_counts(
    text: Column, words: Column, stop_words: Collection[str]
) -> Column:
    lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(*sorted(stop_words)))
        ),
        "n_capital_words": size(
            F.filter(
                words, lambda word: word.rlike(r"^[^\p{Ll}\p{Lu}]*+\p{Lu}\P{Ll}*+$")
            )
        ),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda each: size(each) - size(array_distinct(each))),
        "n_repeat_words": when(
            size(words) > 3, let(_sorted_windows(words), _count_words_in_repeats)
        ).otherwise(0),
    }
    return struct(*(counts[name].cast("bigint").alias(name) for name in COUNT_COLUMNS))


def _sorted_windows(words: Column) -> Column:
    """All three-word windows with their starts, sorted so that equal windows are neighbours."""

    def window(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    return sort_array(transform(sequence(lit(0), size(words) - 3), window))


def _count_words_in_repeats(windows: Column) -> Column:
    def equals_neighbour(window: Column, place: Column) -> Column:
        return (window.phrase == get(windows, place - 1).phrase) | (
            window.phrase == get(windows, place + 1).phrase
        )

    covered = transform(
        F.filter(windows, equals_neighbour),
        lambda each: sequence(each.start, each.start + 2),
    )
    return size(array_distinct(flatten(covered)))

"""Deduplicate runs of lines across a corpus using winnowing, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the line with the smallest hash in every window of
consecutive lines as an anchor. A window ends as soon as it has enough lines or words to count as a run. Identical
runs are therefore guaranteed to have an anchor at the same offset, so only anchors need to be shuffled. Each anchor
is joined only to the earliest anchor with the same fingerprint, and the match is then extended in both directions.

Boilerplate is often a single line too short to fill a window, so it is detected by an exact count of all lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staymart.llm.corpus import (
    WHITE_SPACE,
    doc_columns,
    document_key,
    to_keyed_docs,
    let,
)
from staymart.operators.joins import counted, join_lookup
from staymart.storage.scratch import checkpoint


@dataclass(frozen=True)
class _RunThreshold:
    """Minimum run size. Consecutive lines qualify once they reach either ``lines`` lines or ``words`` words."""

    lines: int
    words: int

    def is_reached(self, word_counts: Column) -> Column:
        """Return whether lines with these word counts qualify as a run, or null if any line is out of bounds."""
        total_words = aggregate(word_counts, lit(0), lambda acc, count: acc + count)
        return total_words >= when(
            size(word_counts) < self.lines, self.words
        ).otherwise(0)


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    boilerplate_docs: int | None = None,
) -> DataFrame:
    """Remove every run of lines that duplicates a run starting earlier in the corpus.

    A run has at least ``min_lines`` lines or at least ``min_words`` words, so one or two paragraphs can qualify.
    If ``boilerplate_docs`` is set, any line found in at least that many documents is a run, regardless of length.
    Occurrences are ordered by ``doc_id``, then by line number. Lines are trimmed of surrounding whitespace and
    compared by a 64-bit hash. Blank lines neither count towards nor interrupt a run; those inside a removed run are
    removed with it. The first occurrence of every line is kept.

    Returns all rows and columns of ``docs`` with the deduplicated ``text``, ``n_removed_lines`` and ``removed_runs``
    (zero-based ``first_line`` and ``last_line``). Existing columns with these names are replaced.

    Null and empty texts are unchanged, and a fully removed text becomes an empty string. Null ids sort last.
    Different texts with the same id are ordered by hash, while duplicate rows count as one document and get the
    same result. Empty input returns no rows. Cost is linear in the line count, regardless of the number of duplicates.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("a run has at least one line and one word")
    threshold = _RunThreshold(min_lines, min_words)
    anchors = checkpoint(_winnow_lines(docs, threshold))
    runs = _find_repeated_runs(anchors, threshold)
    if boilerplate_docs is not None:
        runs = runs.union(_find_boilerplate_runs(docs, boilerplate_docs))
    runs = runs.groupBy("key").agg(collect_set(struct("first", "last")).alias("runs"))
    text = col("doc.text")
    lines_to_remove = when(isnull("runs"), array()).otherwise(
        _covered_line_numbers(text, col("runs"))
    )
    result_struct = let(
        lines_to_remove, lambda line_numbers: _remove_lines(text, line_numbers)
    )
    deduplicated = (
        to_keyed_docs(docs)
        .join(runs, "key", "left")
        .select("doc", inline(array(result_struct)))
    )
    return deduplicated.select(
        doc_columns(docs, "text", "n_removed_lines", "removed_runs")
    )


def _trimmed_lines(text: Column) -> Column:
    return transform(split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))


def _winnow_lines(docs: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return each anchor's ``fingerprint``, ``place``, and context hashes (``around``) and word counts (``sizes``)."""
    radius = threshold.lines - 1

    def get_at_offsets(values: Column, line_no: Column, offsets: range) -> Column:
        # Avoid slice here: inside a lambda, it would copy the whole array for every line.
        return array(*(get(values, line_no + offset) for offset in offsets))

    def select_anchors(hashes: Column, word_counts: Column) -> Column:
        def find_min_hash_line(start: Column, offsets: range) -> Column:
            window_hashes = get_at_offsets(hashes, start, offsets)
            line_no = (
                start
                + array_position(window_hashes, array_min(window_hashes)).cast("int")
                - 1
            )
            return when(
                threshold.is_reached(get_at_offsets(word_counts, start, offsets)),
                line_no,
            )

        def find_window_anchor(_: Column, start: Column) -> Column:
            return coalesce(
                *(
                    find_min_hash_line(start, range(last + 1))
                    for last in range(threshold.lines)
                )
            )

        def make_anchor(line_no: Column) -> Column:
            context_hashes, context_counts = (
                get_at_offsets(values, line_no, range(-radius, radius + 1))
                for values in (hashes, word_counts)
            )
            return struct(
                line_no.alias("line"),
                context_hashes.alias("around"),
                context_counts.alias("sizes"),
            )

        return transform(
            array_distinct(array_compact(transform(hashes, find_window_anchor))),
            make_anchor,
        )

    def winnow(lines: Column) -> Column:
        # Cap word counts at the threshold, since higher counts cannot change the result.
        counts_expr = transform(
            lines, lambda line: size(split(line, r"\s+", threshold.words))
        )
        hashes_expr = transform(lines, lambda line: xxhash64(line))
        return let(
            hashes_expr,
            lambda hashes: let(
                counts_expr, lambda word_counts: select_anchors(hashes, word_counts)
            ),
        )

    anchors_expr = let(
        F.filter(_trimmed_lines(col("text")), lambda line: line != ""), winnow
    )
    anchors = (
        docs.select(document_key().alias("key"), "text")
        .select("key", inline_outer(anchors_expr))
        .dropna(subset="line")
    )
    fingerprint = col("around")[radius].alias("fingerprint")
    return anchors.select(
        fingerprint, struct("key", "line").alias("place"), "around", "sizes"
    )


def _find_repeated_runs(anchors: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return overlapping segments of duplicate runs: ``key``, and the ``first`` and ``last`` non-blank line index."""
    first_occurrence = F.min(struct("place", "around")).alias("origin")
    repeated = (
        anchors.groupBy("fingerprint")
        .agg(first_occurrence, F.count("*").alias("places"))
        .filter("places > 1")
    )
    matches = join_lookup(anchors, repeated, ["fingerprint"]).select(
        "place",
        "around",
        "sizes",
        (col("place") > col("origin.place")).alias("is_later"),
        _match_extension_length(threshold.lines, direction=-1).alias("before"),
        _match_extension_length(threshold.lines, direction=1).alias("after"),
    )
    matches = checkpoint(matches)
    duplicates = matches.filter(
        col("is_later")
        & threshold.is_reached(_slice_context("sizes", "before", "after", threshold))
    )
    runs = duplicates.selectExpr(
        "place.key", "place.line - before AS first", "place.line + after AS last"
    )
    return runs.union(_find_residual_runs(matches, threshold))


def _slice_context(
    context_col: str, before_col: str, after_col: str, threshold: _RunThreshold
) -> Column:
    """Slice ``context_col`` to the anchor plus ``before_col`` preceding and ``after_col`` following elements."""
    return F.slice(
        context_col,
        threshold.lines - col(before_col),
        col(before_col) + 1 + col(after_col),
    )


def _match_extension_length(window_size: int, direction: int) -> Column:
    """Count the consecutive lines in ``direction`` that match between an anchor and the earliest one for its line."""
    length = lit(window_size - 1)
    for distance in reversed(range(1, window_size)):
        index = window_size - 1 + direction * distance
        length = when(
            col("around")[index] == col("origin.around")[index], length
        ).otherwise(distance - 1)
    return length


def _find_residual_runs(matches: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Find duplicate runs that do not involve a line's earliest anchor, e.g. when a common line starts many runs.

    Each short run around an anchor that extends beyond its match is joined to the earliest identical such run.
    """
    runs = (
        matches.withColumn("lead", explode(lit(list(range(threshold.lines)))))
        .withColumn(
            "tail", explode(sequence(lit(0), threshold.lines - 1 - col("lead")))
        )
        .filter("lead > before OR tail > after")
        .filter(
            threshold.is_reached(_slice_context("sizes", "lead", "tail", threshold))
        )
        .select(
            xxhash64(_slice_context("around", "lead", "tail", threshold)).alias("run"),
            expr(
                "struct(place.key, place.line - lead AS first, place.line + tail AS last) AS place"
            ),
        )
    )
    first_occurrences = runs.groupBy("run").agg(
        F.min("place").alias("origin"), F.count("*").alias("places")
    )
    return (
        join_lookup(runs, first_occurrences.filter("places > 1"), ["run"])
        .filter("place > origin")
        .select("place.*")
    )


def _find_boilerplate_runs(docs: DataFrame, min_docs: int) -> DataFrame:
    """Return a single-line run for all but the first occurrence of each line in at least ``min_docs`` documents."""
    non_blank_lines = F.filter(_trimmed_lines(col("text")), lambda line: line != "")
    indexed_hashes = posexplode_outer(
        transform(non_blank_lines, lambda line: xxhash64(line))
    ).alias("line", "fingerprint")
    lines = (
        docs.select(document_key().alias("key"), "text")
        .select("key", indexed_hashes)
        .dropna(subset="line")
    )

    # Prefilter by occurrence count: it is an upper bound on document frequency and avoids shuffling line positions.
    frequent_lines = counted(
        lines.groupBy("fingerprint")
        .count()
        .filter(col("count") >= min_docs)
        .select("fingerprint")
    )
    occurrences = checkpoint(join_lookup(lines, frequent_lines, ["fingerprint"]))
    position = struct("key", "line")
    first_per_doc = occurrences.groupBy("fingerprint", "key").agg(
        F.min("line").alias("line")
    )
    first_occurrences = first_per_doc.groupBy("fingerprint").agg(
        F.min(position).alias("origin"), F.count("*").alias("docs")
    )
    duplicates = join_lookup(
        occurrences, first_occurrences.filter(col("docs") >= min_docs), ["fingerprint"]
    ).filter(position > col("origin"))
    return duplicates.selectExpr("key", "line AS first", "line AS last")


def _covered_line_numbers(text: Column, runs: Column) -> Column:
    """Return the sorted line numbers covered by ``runs``, including blank lines."""

    def expand_runs(line_numbers: Column) -> Column:
        ranges = transform(
            runs,
            lambda run: sequence(line_numbers[run["first"]], line_numbers[run["last"]]),
        )
        return sort_array(array_distinct(flatten(ranges)))

    non_blank_line_numbers = transform(
        _trimmed_lines(text), lambda line, line_no: when(line != "", line_no)
    )
    return let(array_compact(non_blank_line_numbers), expand_runs)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    run_starts = array_except(
        line_numbers, transform(line_numbers, lambda line_no: line_no + 1)
    )
    run_ends = array_except(
        line_numbers, transform(line_numbers, lambda line_no: line_no - 1)
    )
    runs = zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("first_line"), last.alias("last_line")),
    )
    return struct(
        when(size(line_numbers) > 0, let(split(text, "\n"), join_remaining_lines))
        .otherwise(text)
        .alias("text"),
        size(line_numbers).cast("bigint").alias("n_removed_lines"),
        runs.alias("removed_runs"),
    )

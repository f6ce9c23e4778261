"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

import re
from itertools import product

import duckdb
import pyarrow as pa

from staymart.sql_definitions import build_sql_definition

_VOCABULARY = [
    "".join(parts)
    for parts in product(
        ["ba", "de", "ki", "lo", "mu", "ren", "sto", "vé", "wi"], repeat=4
    )
]
_FUNCTION_WORDS = "the of and to a in".split()

_ARROW_TYPES = dict.fromkeys(
    ["doc_id", "page_id", "item_id", "n_chars"], pa.int64()
) | {"quality": pa.int32()}

CONFLICTING_COLUMNS = (
    "key",
    "doc",
    "block",
    "count",
    "size",
    "node",
    "runs",
    "score",
    "statistics",
    "host",
    "data",
    "shard",
)
"""Column names that operators use internally, for testing name collisions."""

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no\u00a0break\u2003here \x00 \x1c \x85 😀😀 naïve",
    "x" * 70_000,
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, length):
    """Generate a random text of ``length`` words that is unlikely to share a long n-gram with any other."""
    return " ".join(
        rng.choice(_FUNCTION_WORDS if i % 4 == 1 else _VOCABULARY)
        for i in range(length)
    )


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    tokens = words(text)
    for i in rng.sample(range(len(tokens)), num_replacements):
        tokens[i] = rng.choice(_VOCABULARY)
    return " ".join(tokens)


def table(spark, columns, rows, clashing=()):
    """Create a DataFrame of ``rows`` in up to three partitions, with an extra string column per ``clashing`` name."""
    rows = list(rows)
    arrays = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES.get(name, pa.string()))
        for i, name in enumerate(columns.split())
    }
    extra_arrays = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in clashing
    }
    return spark.createDataFrame(pa.table(arrays | extra_arrays)).coalesce(3)


def documents(spark, rows, clashing=CONFLICTING_COLUMNS):
    return table(spark, "doc_id text", rows, clashing)


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def run_sql_definition(name, corpus_dir):
    """Run a SQL definition against a corpus directory in DuckDB and return its column names and sorted rows."""
    with duckdb.connect() as conn:
        for view in ("documents", "pages"):
            conn.read_parquet(f"{corpus_dir}/{view}.parquet").create_view(view)
        result = conn.sql(build_sql_definition(name))
        return result.columns, sort_rows(result.fetchall())

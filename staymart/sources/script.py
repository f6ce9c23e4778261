"""Read, parse and write SQL INSERT scripts.

A script has one statement per line: ``INSERT INTO name (name, ...) VALUES (literal, ...);``. Keywords
and identifiers are case-insensitive, and spaces or tabs may surround any token. A literal is ``NULL``, a
number, ``'text'`` with inner quotes doubled, or ``TO_DATE('2019-04-30', 'YYYY-MM-DD')``. Lines whose
first word is not INSERT are ignored. Parsing applies only built-in string functions to individual
lines, so it runs in the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    instr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    to_date,
    when,
)

from staymart.catalog import job
from staymart.fields import Field
from staymart.operators.joins import join_lookup
from staymart.operators.keys import with_dense_keys
from staymart.operators.sets import union_all
from staymart.session import apply_runtime_defaults
from staymart.sources.extract import Extract
from staymart.sources.schema import EXTRACTED_TABLES, SourceTable
from staymart.storage.files import Folder
from staymart.storage.scratch import checkpoint

NULL = "null"
NUMBER = "number"
TEXT = "text"
DATE = "date"

_SCRIPT_TABLE = "insert_script.parquet"

# Possessive quantifiers keep matching linear and avoid stack overflows on long strings.
_WHITESPACE = r"[ \t]*+"
_IDENTIFIER = r"[A-Za-z0-9_]++"
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_LITERAL = (
    r"(?i:'[^']*+(?:''[^']*+)*+'"
    r"|-?+[0-9]++(?:\.[0-9]++)?+"
    r"|NULL"
    rf"|TO_DATE{_WHITESPACE}\({_WHITESPACE}'{_ISO_DATE}'{_WHITESPACE},{_WHITESPACE}'YYYY-MM-DD'{_WHITESPACE}\))"
)


def _build_list_pattern(item: str) -> str:
    return rf"{_WHITESPACE}\({_WHITESPACE}({item}(?:{_WHITESPACE},{_WHITESPACE}{item})*+){_WHITESPACE}\){_WHITESPACE}"


_INSERT_LINE = rf"(?i)^{_WHITESPACE}INSERT(?![A-Za-z0-9_])"
_TARGET = rf"(?i)^{_WHITESPACE}INSERT[ \t]++INTO[ \t]++({_IDENTIFIER})"
_STATEMENT = rf"{_TARGET}{_build_list_pattern(_IDENTIFIER)}VALUES{_build_list_pattern(_LITERAL)};{_WHITESPACE}\z"


def read_script(spark: SparkSession, path: str) -> DataFrame:
    """Read a script into a DataFrame of ``line_id`` and ``line_text``.

    ``path`` is an extract directory containing the ``insert_script`` table, a text file, or a directory of
    text files, which are concatenated in filename order.
    """
    apply_runtime_defaults(spark)
    if Folder(spark, path).exists(_SCRIPT_TABLE):
        return spark.read.schema("line_id bigint, line_text string").parquet(
            f"{path}/{_SCRIPT_TABLE}"
        )
    return _number_lines(spark.read.text(path))


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number lines within each file split, then offset them by the line count of all preceding splits.

    The files are read only once: a second scan could produce different splits if executors were added or removed.
    """
    split_cols = ["file_path", "file_block_start"]
    position = monotonically_increasing_id().alias("position")
    lines_df = checkpoint(
        text_df.select(*(f"_metadata.{name}" for name in split_cols), position, "value")
    )
    lines_before = F.sum("lines").over(Window.orderBy(*split_cols)) - col("lines")
    offsets_df = (
        lines_df.groupBy(*split_cols)
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(*split_cols, (lines_before + 1 - col("first_position")).alias("shift"))
    )
    return lines_df.join(offsets_df, split_cols).select(
        (col("position") + col("shift")).alias("line_id"),
        col("value").alias("line_text"),
    )


def parse_target_table(statement: Column | str) -> Column:
    """Extract the lowercase target table name from a well-formed statement."""
    return lower(regexp_extract(statement, _TARGET, 1))


def split_statements(lines_df: DataFrame) -> DataFrame:
    """Filter to INSERT lines and parse each into ``table_name``, ``names`` and ``literals``.

    Names are lowercased and literals are kept verbatim. ``is_well_formed`` is true if the line matches the
    grammar and has as many values as columns; otherwise the parsed columns are undefined.
    """
    text = col("line_text")
    raw_column_list = substring_index(substring_index(text, ")", 1), "(", -1)
    column_list = replace(replace(raw_column_list, lit(" ")), lit("\t"))
    parsed_df = lines_df.filter(text.rlike(_INSERT_LINE)).withColumns(
        {
            "table_name": parse_target_table(text),
            "names": split(lower(column_list), ","),
            "literals": regexp_extract_all(
                regexp_extract(text, _STATEMENT, 3), lit(_LITERAL), 0
            ),
        }
    )
    return parsed_df.withColumn(
        "is_well_formed", (size("literals") > 0) & (size("literals") == size("names"))
    )


def infer_literal_kind(literal: Column) -> Column:
    """Classify a literal as 'null', 'number', 'text' or 'date' by its first character."""
    prefix = substring(literal, 1, 1)
    return (
        when(prefix == "'", TEXT)
        .when(prefix.isin("N", "n"), NULL)
        .when(prefix.isin("T", "t"), DATE)
        .otherwise(NUMBER)
    )


def parse_literal_content(literal: Column, kind: str) -> Column:
    """Extract the value of a literal of ``kind``: unquoted text, an ISO date string, or a number as written."""
    if kind == TEXT:
        return replace(literal.substr(lit(2), length(literal) - 2), lit("''"), lit("'"))
    if kind == DATE:
        return literal.substr(instr(literal, "'") + 1, lit(10))
    return literal


def get_expected_literal_kind(field: Field) -> str:
    """Return the literal kind expected for a field's data type."""
    return {"string": TEXT, "date": DATE, "timestamp_ntz": DATE}.get(field.type, NUMBER)


def explode_statement_values(lines_df: DataFrame) -> DataFrame:
    """Explode well-formed statements into one row per value. Names and constraints are not validated."""
    pairs = when(col("is_well_formed"), arrays_zip("names", "literals"))
    pairs_df = split_statements(lines_df).select(
        "line_id", "table_name", posexplode(pairs).alias("position", "pair")
    )
    literal = col("pair.literals")
    literal_kind = infer_literal_kind(literal)
    value_exprs = [
        when(literal_kind == kind, parse_literal_content(literal, kind))
        for kind in (TEXT, DATE, NUMBER)
    ]
    return pairs_df.select(
        "line_id",
        (col("position") + 1).alias("value_no"),
        "table_name",
        col("pair.names").alias("column_name"),
        literal_kind.alias("kind"),
        coalesce(*value_exprs).alias("value_text"),
    )


def format_insert_statement(table: SourceTable) -> Column:
    """Format a row of ``table`` as an INSERT statement. The format has no time of day, so timestamps become dates."""

    def format_literal(field: Field) -> Column:
        value = col(field.name)
        if get_expected_literal_kind(field) == TEXT:
            value = concat(lit("'"), replace(value, lit("'"), lit("''")), lit("'"))
        elif get_expected_literal_kind(field) == DATE:
            value = concat(
                lit("TO_DATE('"), to_date(value).cast("string"), lit("', 'YYYY-MM-DD')")
            )
        return coalesce(value.cast("string"), lit("NULL"))

    prefix = f"INSERT INTO {table.script_name} ({', '.join(table.columns)}) VALUES ("
    return concat(
        lit(prefix), concat_ws(", ", *map(format_literal, table.fields)), lit(");")
    )


def build_insert_statements(
    extract: Extract, tables: Sequence[SourceTable]
) -> DataFrame:
    """Build a numbered statement for each row of ``tables``: ``line_id``, ``table_name``, ``line_text`` and ``loss``.

    ``loss`` flags data lost by truncating timestamps: 'time_of_day' if a row loses its time, or 'same_day_row' if its
    truncated key duplicates an earlier row's. The earliest duplicate is ordered first so that a load keeps it,
    consistent with the warehouse. Text containing a line break raises an error.
    """
    statement_dfs, next_id = [], 1
    for table in tables:
        df = extract[table.name]
        ts_cols = [
            name for name, dtype in table.columns.items() if dtype == "timestamp_ntz"
        ]
        ts_keys = [name for name in table.key if name in ts_cols]
        df = df.withColumn(
            "key",
            struct(*(to_date(name) if name in ts_cols else name for name in table.key)),
        )
        loss_exprs = [
            when(col(name) > to_date(name).cast("timestamp_ntz"), "time_of_day")
            for name in ts_cols
        ]
        for name in ts_keys:
            df = join_lookup(
                df, df.groupBy("key").agg(F.min(name).alias(f"first_{name}")), ["key"]
            )
            loss_exprs.insert(0, when(col(name) > col(f"first_{name}"), "same_day_row"))
        lines_df = df.select(
            "key",
            *ts_keys,
            lit(table.name).alias("table_name"),
            _require_single_line(format_insert_statement(table)).alias("line_text"),
            coalesce(*loss_exprs, lit(None).cast("string")).alias("loss"),
        )
        count = extract[table.name].count()
        numbered_df = with_dense_keys(
            lines_df,
            "line_id",
            "key",
            most_rows=count,
            first_key=next_id,
            then_by=ts_keys,
        )
        statement_dfs.append(numbered_df.drop("key", *ts_keys))
        next_id += count
    return union_all(statement_dfs)


def _require_single_line(text: Column) -> Column:
    error = raise_error(concat(lit("a script line cannot hold a line break: "), text))
    return when(text.rlike(r"[\r\n]"), error).otherwise(text)


def write_script(
    extract: Extract, tables: Sequence[SourceTable], output_dir: str
) -> None:
    """Write the output of :func:`build_insert_statements`, in line order, to a new directory of text files."""
    build_insert_statements(extract, tables).orderBy("line_id").select(
        "line_text"
    ).write.text(output_dir)


@job
def insert_script_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the current source tables as an INSERT script for seeding another copy of the booking database."""
    return build_insert_statements(Extract.current(spark, source_dir), EXTRACTED_TABLES)


@job
def script_parse_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse column values from the source INSERT script, regardless of quoting, whitespace or column order."""
    return explode_statement_values(read_script(spark, source_dir))

"""Count primary key and foreign key violations."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, when

from staymart.functions.measures import coalesce_zero
from staymart.operators.sets import union_all
from staymart.session import create_literal_df


@dataclass(frozen=True)
class ForeignKey:
    """Integer ``columns`` of ``child`` whose values must exist in the same columns of ``parent``.

    ``labels`` are the string columns that identify this foreign key in results. ``is_coarse`` marks a
    low-cardinality key: the child has far fewer distinct values than rows.
    """

    child: DataFrame
    parent: DataFrame
    columns: Sequence[str]
    labels: Mapping[str, str]
    is_coarse: bool = False


def count_orphans(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return the labels, ``child_rows``, ``orphan_rows`` and distinct ``missing_keys`` count per foreign key.

    All foreign keys are checked in one aggregation instead of one join each. Partial aggregation therefore
    reduces a hot key, even one in a third of the child rows, to a single row per task before the shuffle.
    """
    key_width = max(len(foreign_key.columns) for foreign_key in foreign_keys)
    key_cols = [f"part_{index}" for index in range(key_width)]

    def select_keys(
        fk_index: int, df: DataFrame, columns: Sequence[str], is_parent: bool
    ) -> DataFrame:
        key_exprs = [
            f"{expr} AS {alias}"
            for alias, expr in zip(key_cols, [*columns, *["0L"] * key_width])
        ]
        return df.selectExpr(
            f"{fk_index} AS number", *key_exprs, f"{is_parent} AS is_parent"
        )

    key_values = union_all(
        select_keys(fk_index, df, foreign_key.columns, is_parent)
        for fk_index, foreign_key in enumerate(foreign_keys)
        for df, is_parent in ((foreign_key.child, False), (foreign_key.parent, True))
    )
    is_missing = (col("children") > 0) & (~col("has_parent") | any_null(key_cols))
    counts = (
        key_values.groupBy("number", *key_cols)
        .agg(
            count_if(~col("is_parent")).alias("children"),
            F.max("is_parent").alias("has_parent"),
        )
        .select(
            "number",
            "children",
            when(is_missing, col("children")).alias("orphans"),
        )
    )
    # One row per foreign key supplies its labels and keeps it in the result when both tables are empty.
    label_names = list(foreign_keys[0].labels)
    labels = create_literal_df(
        key_values.sparkSession,
        {"number": "int", **dict.fromkeys(label_names, "string")},
        [
            (fk_index, *foreign_key.labels.values())
            for fk_index, foreign_key in enumerate(foreign_keys)
        ],
    )
    totals = counts.groupBy("number").agg(
        F.sum("children").alias("child_rows"),
        F.sum("orphans").alias("orphan_rows"),
        count("orphans").alias("missing_keys"),
    )
    measures = [
        coalesce_zero(name).alias(name)
        for name in ("child_rows", "orphan_rows", "missing_keys")
    ]
    return labels.join(broadcast(totals), "number", "left").select(
        *label_names, *measures
    )


def count_valid_rows(foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return a ``count`` column that sums to the number of rows satisfying all ``foreign_keys`` of one child table.

    The child is scanned once and aggregated before joining on low-cardinality keys, so those joins shuffle few rows.
    """

    def semi_join_parent(df: DataFrame, foreign_key: ForeignKey) -> DataFrame:
        return df.join(foreign_key.parent, list(foreign_key.columns), "left_semi")

    high_cardinality_fks = [
        foreign_key for foreign_key in foreign_keys if not foreign_key.is_coarse
    ]
    low_cardinality_fks = [
        foreign_key for foreign_key in foreign_keys if foreign_key.is_coarse
    ]
    matched = reduce(semi_join_parent, high_cardinality_fks, foreign_keys[0].child)
    counts = matched.groupBy(
        *(name for foreign_key in low_cardinality_fks for name in foreign_key.columns)
    ).count()
    return reduce(semi_join_parent, low_cardinality_fks, counts).select("count")


def profile_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row of uniqueness statistics for ``key_cols`` in ``df``.

    The columns are ``row_count``, ``distinct_keys``, ``repeated_keys``, ``max_copies``, and
    ``offending_rows``: the number of rows whose key is duplicated or contains a null.
    """
    key_count = col("count")
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            coalesce_zero(F.sum(key_count)).alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if(key_count > 1).alias("repeated_keys"),
            coalesce_zero(F.max(key_count)).alias("max_copies"),
            coalesce_zero(
                F.sum(when((key_count > 1) | any_null(key_cols), key_count))
            ).alias("offending_rows"),
        )
    )


def any_null(columns: Sequence[str]) -> Column:
    """Whether at least one of ``columns`` is null."""
    return reduce(operator.or_, (col(name).isNull() for name in columns))

"""Merge a source into a slowly changing dimension (SCD), by overwriting (type 1) or versioning (type 2).

Each merge returns the existing rows, tagged with an ``action``, and the rows to insert. Members missing
from the source are never deleted, because loaded facts still reference them. The natural key is
unique on both sides, so the join cannot be skewed.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, first, isnull, lit, struct, when

KEEP = "keep"
UPDATE = "update"
EXPIRE = "expire"
INSERT = "insert"

OPEN_END_DATE = date(9999, 12, 31)


@dataclass(frozen=True)
class MergeRule:
    """The keys and change detection rules for merging source rows into a dimension.

    ``tracked`` maps each tracked attribute to the default that replaces null during comparison.
    If the default is ``None``, a null on either side never counts as a change.
    """

    natural_key: str
    surrogate_key: str
    tracked: Mapping[str, object]

    def has_changed(self) -> Column:
        """Whether any tracked attribute differs from the source row in the ``_source`` column."""

        def differs(name: str, null_default: object) -> Column:
            return coalesce(name, lit(null_default)) != coalesce(
                f"_source.{name}", lit(null_default)
            )

        any_differs = reduce(
            operator.or_, (differs(*attribute) for attribute in self.tracked.items())
        )
        return col("_source").isNotNull() & any_differs


class MergeResult(NamedTuple):
    """The outcome of a merge. The ``new`` rows still need surrogate keys."""

    known: DataFrame
    new: DataFrame


def is_current() -> Column:
    """Whether a row is the current version of its dimension member."""
    return col("current_flag") == "Y"


def open_versions(members: DataFrame, effective_date: date) -> DataFrame:
    """Mark ``members`` as current, open-ended versions valid from ``effective_date``."""
    return members.withColumns(
        {
            "effective_date": lit(effective_date),
            "expiry_date": lit(OPEN_END_DATE),
            "current_flag": lit("Y"),
        }
    )


def join_with_source(
    target: DataFrame, source: DataFrame, rule: MergeRule, on_change: str
) -> DataFrame:
    """Full outer join ``target`` and ``source``, returning one row per natural key with its merge ``action``.

    Changed members get the action ``on_change``. ``copies`` counts the key's source rows, or is null if it has none.
    """
    attributes = struct(*(name for name in source.columns if name != rule.natural_key))
    incoming = source.groupBy(rule.natural_key).agg(
        first(attributes).alias("_source"), count("*").alias("copies")
    )
    joined = target.withColumn("_is_known", lit(True)).join(
        incoming, rule.natural_key, "full"
    )
    action = (
        when(isnull("_is_known"), INSERT)
        .when(rule.has_changed(), on_change)
        .otherwise(KEEP)
    )
    return joined.withColumn("action", action).drop("_is_known")


def merge_scd_type1(joined: DataFrame, rule: MergeRule) -> MergeResult:
    """Apply a type 1 merge: overwrite all tracked attributes of ``UPDATE`` rows with source values, including nulls."""
    is_updated = col("action") == UPDATE
    updates = {
        name: when(is_updated, col(f"_source.{name}")).otherwise(col(name))
        for name in rule.tracked
    }
    return MergeResult(
        _select_existing_members(joined.withColumns(updates)),
        _select_source_rows(joined, rule, INSERT),
    )


def merge_scd_type2(joined: DataFrame, rule: MergeRule, run_date: date) -> MergeResult:
    """Apply a type 2 merge to current versions: new ones start on ``run_date``, ``EXPIRE`` rows end the day before.

    A version replaced on its effective date has an empty validity range, but is kept for the facts that reference it.
    """
    is_expired = col("action") == EXPIRE
    expiry_updates = {
        "expiry_date": when(is_expired, run_date - timedelta(days=1)).otherwise(
            col("expiry_date")
        ),
        "current_flag": when(is_expired, "N").otherwise(col("current_flag")),
    }
    new_versions = open_versions(
        _select_source_rows(joined, rule, INSERT, EXPIRE), run_date
    )
    return MergeResult(
        _select_existing_members(joined.withColumns(expiry_updates)), new_versions
    )


def overwrite_changed(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Apply type 1 updates from ``source`` to ``target`` without inserting new members."""
    return merge_scd_type1(join_with_source(target, source, rule, UPDATE), rule).known


def _select_existing_members(joined: DataFrame) -> DataFrame:
    return joined.filter(col("action") != INSERT).drop("_source", "copies")


def _select_source_rows(joined: DataFrame, rule: MergeRule, *actions: str) -> DataFrame:
    return joined.filter(col("action").isin(*actions)).select(
        rule.natural_key, "_source.*"
    )

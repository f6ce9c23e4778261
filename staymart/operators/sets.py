"""Set operations on DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates and filling missing columns with nulls."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df

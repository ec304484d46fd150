"""Helpers for referencing columns by name and controlling where expressions are evaluated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct


def to_columns(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions, such as parsers, in filters.

    Catalyst's predicate pushdown inlines the projected expression into each filter condition, which parses every row
    several times. Passing the results through a single-row generator blocks pushdown for these columns only: other
    columns are still pruned, and filters on them are still pushed down to the scan.
    """
    computed_df = rows.withColumns(columns)
    passthrough_cols = [name for name in computed_df.columns if name not in columns]
    return computed_df.select(
        *passthrough_cols, inline(array(struct(*columns)))
    ).select(computed_df.columns)

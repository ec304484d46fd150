"""Small general expressions: constant lookups and statistics that don't fail on degenerate groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    covar_pop,
    create_map,
    lit,
    rint,
    stddev_pop,
    try_divide,
    try_element_at,
    when,
)


def lookup(table: Mapping, key: Column) -> Column:
    """The value of a small constant mapping; null for an unknown key."""
    return try_element_at(
        create_map(*[lit(item) for entry in table.items() for item in entry]), key
    )


def fast_round(number: Column, places: int) -> Column:
    """The same as ``round``, halves away from zero, but only near-halves take its slow way through decimal text."""
    scaled = number * 10.0**places
    clear_cut = (F.abs(scaled - rint(scaled)) < 0.499) & (F.abs(scaled) < 1e12)
    return when(clear_cut, rint(scaled) / 10.0**places + 0.0).otherwise(
        F.round(number, places)
    )


def round_for_comparison(mean: Column) -> Column:
    """A computed value rounded for comparing with a limit, so that the order of summing can't tip the outcome."""
    return fast_round(mean, 6)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: null values count in neither sum, and a group without values gives null."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def both_have_variance(x: Column | str, y: Column | str, by_at_least: float) -> Column:
    """Aggregate: whether both columns spread enough for a correlation to be more than rounding noise."""
    return (F.max(x) - F.min(x) >= by_at_least) & (F.max(y) - F.min(y) >= by_at_least)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: Pearson's correlation of two filled columns; null where ``corr`` would divide by zero."""
    return try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))

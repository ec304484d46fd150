"""Skew-tolerant joins between a large table and its per-key aggregates.

Adaptive query execution (AQE) splits a hot key only if both sides shuffle directly into the join. An aggregate on the
join key reuses its own partitioning instead, which silently leaves the hot key in one task. Both functions here
produce a plan that AQE can split. Neither forces a broadcast: Spark broadcasts the per-key side exactly when its
size is within ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumehouse.sources.scratch import materialize


def attach(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``per_key``, then join. For the largest tables: if ``per_key`` is small, ``rows`` is not shuffled."""
    return rows.join(materialize(per_key), list(keys), how)


def join_summary(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with a rebalance hint. A lazy alternative to ``attach`` for when ``rows`` is cheap to shuffle."""
    return rows.join(per_key.hint("rebalance"), list(keys), how)

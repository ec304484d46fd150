"""Job that registers lake tables in the Spark SQL catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit

from plumehouse.jobs import Report, job
from plumehouse.sources.catalog import (
    register_namespace,
    register_table,
    qualified_name,
)
from plumehouse.sources.lake import LAYOUT, Lake


@job
def register_tables(
    spark: SparkSession, lake_root: str, namespace: str = "plumehouse"
) -> Report:
    """Re-register every existing lake table and its partitions in the catalog without modifying data files."""
    lake = Lake(lake_root)
    register_namespace(spark, namespace, f"{lake_root}/warehouse")
    existing_tables = lake.stored(spark)
    for name in existing_tables:
        register_table(
            spark, qualified_name(namespace, name), LAYOUT[name].table, lake.path(name)
        )
    return {
        "declared": existing_tables,
        "not_stored": [name for name in LAYOUT if name not in existing_tables],
    }


def partition_counts(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Return the row count per partition of a registered table, read through the catalog."""
    keys = LAYOUT[name].table.partition_by
    parts = [
        concat(lit(f"{key}="), coalesce(col(key).cast("string"), lit("null")))
        for key in keys
    ]
    counts = (
        spark.table(qualified_name(namespace, name))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    return counts.select(
        lit(name).alias("table_name"),
        concat_ws("/", *parts).alias("partition_name"),
        "row_count",
    )

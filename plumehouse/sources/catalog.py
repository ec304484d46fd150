"""External catalog tables over the stored layers, so that SQL and BI tools can query them by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from plumehouse.sources.table import Table

# Left over from other table formats, this property makes readers look for metadata that plain files don't have.
_STALE_PROPERTY = "table_type"


def qualified_name(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {qualified_name(namespace)} LOCATION {_quote_literal(path)}"
    )


def register_table(spark: SparkSession, name: str, table: Table, path: str) -> None:
    """Create or replace the external table ``name`` at ``path`` and recover its partitions, leaving the files intact.

    The schema comes from the table definition used to write the files, so partition columns appear exactly once.
    Existing properties are preserved, except a stale ``table_type``, which Spark offers no other way to remove.
    """
    properties = _drop_external_table(spark, name) | {
        "classification": table.format,
        "format": table.format,
    }
    property_assignments = [
        f"{_quote_literal(key)} = {_quote_literal(value)}"
        for key, value in properties.items()
        if key.lower() != _STALE_PROPERTY
    ]
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partition_by)})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({table.schema.toDDL()}) USING {table.format} {partition_clause} "
        f"LOCATION {_quote_literal(path)} TBLPROPERTIES ({', '.join(property_assignments)})"
    )
    if table.partition_by:
        spark.catalog.recoverPartitions(name)


def get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {name}").collect()))


def _drop_external_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Drop an external table and return its properties. Reject managed tables, as dropping one deletes its data."""
    if not spark.catalog.tableExists(name):
        return {}
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    properties = get_table_properties(spark, name)
    spark.sql(f"DROP TABLE {name}")
    return properties


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

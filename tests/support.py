"""Helpers for comparing Spark results with SQL and with plain Python rows."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumehouse.schemas import columns


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a landing folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(folder).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, order and types match, and that rows match in any order, with floats within ``tolerance``."""
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = pc.or_(
            pc.equal(actual_col, expected_col).fill_null(False),
            pc.and_(actual_col.is_null(), expected_col.is_null()),
        ).to_numpy()
        if pa.types.is_floating(actual_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                equal_nan=True,
            )
            is_equal = (
                is_close
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        mismatch_indices = np.flatnonzero(~is_equal)
        assert not mismatch_indices.size, (
            f"{name} differs in {mismatch_indices.size} rows, first in\n"
            f"{actual.slice(mismatch_indices[0], 1).to_pylist()}, which should be\n{expected.slice(mismatch_indices[0], 1).to_pylist()}"
        )


def assert_same_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Compare a DataFrame with Python rows using ``assert_same_table``. Naive datetimes are treated as UTC."""
    nullable_schema = columns(**{field.name: field.dataType for field in actual.schema})
    assert_same_table(actual, create_arrow_table(expected, nullable_schema))


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from Python rows. Naive datetimes are treated as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last and timestamps as naive UTC."""
    table = strip_timezones(df.toArrow())
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under a folder to its modification time."""
    all_files = [path for path in Path(folder).rglob("*") if path.is_file()]
    data_files = [
        path
        for path in all_files
        if not any(part[0] in "._" for part in path.relative_to(folder).parts)
    ]
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in data_files
    }


def strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _normalize_for_comparison(result: DataFrame | pa.Table) -> pa.Table:
    """Strip time zones and sort by non-float columns, then by floats at float32 precision to ignore rounding noise."""
    table = strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )
    exact_columns = {
        name: table[name]
        for name in table.column_names
        if not pa.types.is_floating(table[name].type)
    }
    float_columns = {
        name: table[name].cast(pa.float32(), safe=False)
        for name in table.column_names
        if name not in exact_columns
    }
    sort_keys = pa.table(exact_columns | float_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )

"""Helpers for running vectorised Python over DataFrames and avoiding name collisions with a caller's columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumehouse.sources.workers import distribute_package

# Maximum size of an input slice, unless a single row is larger. Working memory is a small multiple of this.
SLICE_BYTES = 2 * 2**20


def quoted_column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_passthrough_columns(
    rows: DataFrame, *input_cols: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Give all columns except ``input_cols`` temporary names, and also return a mapping of original name to column."""
    aliases = [
        name if name in input_cols else f"carried_{index}"
        for index, name in enumerate(rows.columns)
    ]
    return rows.toDF(*aliases), {
        original: quoted_column(alias) for original, alias in zip(rows.columns, aliases)
    }


def restore_columns(
    rows: DataFrame, original_cols: dict[str, Column], **new_cols: Column
) -> DataFrame:
    """Undo ``alias_passthrough_columns`` and append ``new_cols``, replacing original columns of the same name."""
    retained_cols = {
        name: column
        for name, column in original_cols.items()
        if name.lower() not in new_cols
    }
    return rows.select(
        [column.alias(name) for name, column in (retained_cols | new_cols).items()]
    )


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of an expensive struct as columns, evaluating it once regardless of downstream filters."""
    flattened = inline(array(struct_col))
    field_names = rows.select(flattened).columns
    return rows.select(
        *[
            quoted_column(name)
            for name in rows.columns
            if name.lower() not in field_names
        ],
        flattened,
    )


def with_arrow_columns(
    rows: DataFrame, input_col: Column, func: Callable[[pa.Array], Iterable], ddl: str
) -> DataFrame:
    """Append the columns declared in ``ddl``. ``func`` maps a slice of ``input_col`` to one array per new column."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slices(batch):
                yield _to_record_batch(
                    func(batch_slice), arrow_schema
                ).to_struct_array()

    distribute_package(rows.sparkSession)
    return with_struct_fields(rows, arrow_udf(compute_columns, schema)(input_col))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to each partition. It consumes slices and yields batches of one array per column in ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrays in func(
            batch_slice for batch in batches for batch_slice in _slices(batch)
        ):
            yield _to_record_batch(arrays, arrow_schema)

    distribute_package(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def map_slices(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Iterable], ddl: str
) -> DataFrame:
    """Apply ``func`` to each slice independently, using ``map_batches``."""
    return map_batches(rows, lambda slices: map(func, slices), ddl)


def _slices(batch: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _slices(batch[: len(batch) // 2])
        yield from _slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def _to_record_batch(arrays: Iterable, arrow_schema: pa.Schema) -> pa.RecordBatch:
    typed_arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(arrays, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(typed_arrays, schema=arrow_schema)

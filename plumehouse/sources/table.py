"""A single definition per stored table, shared by its writer, its readers and the catalog."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, to_json
from pyspark.sql.types import BinaryType, StructType

from plumehouse.schemas import BIGINT, STRING, TIMESTAMP, columns
from plumehouse.sources.filesystem import HadoopPath

# Spark's placeholder for a null partition value in a directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PUBLISHING = "publishing"
_BINARY_FILE_SCHEMA = columns(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BinaryType()
)
# A day is skewed if it reaches both this row count and this share of a write. The share bounds the files per task.
_SKEWED_DAY_ROWS = 100_000
_SKEWED_DAY_SHARE = 1 / 20


@dataclass(frozen=True)
class Table:
    """The schema and file layout of a table. The storage path is passed to each method.

    All write methods return the number of rows written, observed during the write itself.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    compression: str = "snappy"
    busy_days: tuple[str, ...] = ()

    @property
    def write_options(self) -> dict[str, str]:
        # By default, the JSON writer truncates timestamps to milliseconds.
        return {
            "compression": self.compression,
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        }

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table with its declared schema. Extra columns are ignored, and missing columns are null."""
        return (
            self._reader(spark)
            .load(_resolve_read_path(spark, path))
            .select(self.schema.names)
        )

    def read_if_present(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it doesn't exist."""
        return (
            self.read(spark, path)
            if HadoopPath(spark, _resolve_read_path(spark, path)).exists()
            else self.empty(spark)
        )

    def read_days(
        self, spark: SparkSession, path: str, days: Iterable[str | None]
    ) -> DataFrame:
        """Read the partitions for ``days`` without listing the others. The first partition column must be a date."""
        folders = [
            f"{path}/{self.partition_by[0]}={day or _NULL_PARTITION}" for day in days
        ]
        existing_folders = [
            folder for folder in folders if HadoopPath(spark, folder).exists()
        ]
        if not existing_folders:
            return self.empty(spark)
        return (
            self._reader(spark)
            .option("basePath", path)
            .load(existing_folders)
            .select(self.schema.names)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return spark.range(0).select(null_cols).limit(0)

    def files(self, spark: SparkSession, path: str) -> DataFrame:
        """List each data file's ``path``, ``length``, ``modificationTime`` and partition values without opening it."""
        partition_types = {
            name: self.schema[name].dataType for name in self.partition_by
        }
        listing = Table(
            columns(_BINARY_FILE_SCHEMA, **partition_types), format="binaryFile"
        )
        files = listing.read_if_present(spark, path)
        # With no files there are no partition directories either, so the reader would reject the partition columns.
        return (files if len(files._jdf.inputFiles()) else listing.empty(spark)).drop(
            "content"
        )

    def sized_for(self, source: DataFrame, date_col: Column | str) -> Table:
        """Return a copy of this table that writes the skewed days of ``source`` without a shuffle.

        ``date_col`` gives the first partition column. A skewed day needs many files anyway, so each task writes its
        share directly, while other days are still rebalanced. The write scans its input once for each of the two
        groups, so a date filter on that input should push down to storage.
        """
        daily_counts = source.select(date_col).toDF("day").groupBy("day").count()
        counts = dict(daily_counts.select(col("day").cast("string"), "count").collect())
        threshold = max(_SKEWED_DAY_ROWS, _SKEWED_DAY_SHARE * sum(counts.values()))
        return replace(
            self,
            busy_days=tuple(
                sorted(day for day, n in counts.items() if day and n >= threshold)
            ),
        )

    def overwrite(
        self, df: DataFrame, path: str, partition_filter: Column | None = None
    ) -> int:
        """Overwrite the table, or only the partitions matching ``partition_filter``. A failed write loses no data.

        Spark stages partitions itself and swaps them in once all are written. An unpartitioned table is first
        written to a staging directory, which ``read`` uses while the table itself is being replaced.
        """
        spark = df.sparkSession
        if not HadoopPath(spark, _resolve_read_path(spark, path)).exists():
            return self.append(df, path)
        self.publish(spark, path)
        if self.partition_by:
            return self._swap_partitions(
                df, path, lit(True) if partition_filter is None else partition_filter
            )
        return self._stage_and_publish(df, path)

    def publish(self, spark: SparkSession, path: str) -> None:
        """Copy any pending staged data into the table. This also completes an interrupted ``overwrite``."""
        if _resolve_read_path(spark, path) != path:
            self.overwrite_in_place(self.read(spark, path), path)
            HadoopPath(spark, f"{_staging_path(path)}/state").write_text("published")

    def overwrite_in_place(self, df: DataFrame, path: str) -> int:
        """Overwrite the table without staging. Existing data is deleted first, so it is lost if the write fails."""
        return self._write(df, path, "overwrite", partitionOverwriteMode="static")

    def overwrite_partitions(self, df: DataFrame, path: str) -> int:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        return self._write(df, path, "overwrite", partitionOverwriteMode="dynamic")

    def append(self, df: DataFrame, path: str) -> int:
        return self._write(df, path, "append")

    def _stage_and_publish(self, df: DataFrame, path: str) -> int:
        spark = df.sparkSession
        staged_path = f"{_staging_path(path)}/rows"
        row_count = self.overwrite_in_place(df, staged_path)
        HadoopPath(spark, f"{_staging_path(path)}/state").write_text(_PUBLISHING)
        self.publish(spark, path)
        self.overwrite_in_place(self.empty(spark), staged_path)
        return row_count

    def _swap_partitions(
        self, df: DataFrame, path: str, partition_filter: Column
    ) -> int:
        spark = df.sparkSession
        partition = to_json(struct(*self.partition_by))

        def get_first_file_per_partition() -> set[tuple[str, str]]:
            return set(
                self.files(spark, path)
                .filter(partition_filter)
                .groupBy(partition)
                .agg(F.min("path"))
                .collect()
            )

        files_before = get_first_file_per_partition()
        row_count = self.overwrite_partitions(df, path)
        # A partition that still has its old files received no rows. In that rare case, rewrite the table without it.
        if stale_partitions := [
            name for name, _ in files_before & get_first_file_per_partition()
        ]:
            self._stage_and_publish(
                self.read(spark, path).filter(~partition.isin(stale_partitions)), path
            )
        return row_count

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.format).schema(self.schema)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so small partitions get one file each and large ones split evenly. Skewed days are not shuffled."""
        if not self.busy_days:
            return df.hint("rebalance", *self.partition_by)
        is_skewed = col(self.partition_by[0]).isin(*self.busy_days).eqNullSafe(True)
        return df.filter(is_skewed).union(
            df.filter(~is_skewed).hint("rebalance", *self.partition_by)
        )

    def _write(self, df: DataFrame, path: str, mode: str, **options: str) -> int:
        df = df.select(self.schema.names)
        if self.partition_by:
            df = self._gathered(df)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            *self.partition_by
        )
        writer.save(path, self.format, mode, **self.write_options, **options)
        return observation.get["rows"]


def collect_partition_dates(df: DataFrame, date_col: Column | str) -> list[str | None]:
    """Collect the distinct values of a date column for partition pruning. Dates are few enough to collect safely.

    Values are strings formatted as in directory names, since a faulty clock can report a year outside Python's range.
    """
    return [
        day
        for (day,) in df.select(date_col)
        .distinct()
        .toDF("day")
        .select(col("day").cast("string"))
        .collect()
    ]


def literal_rows(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, which avoids starting a Python worker."""
    structs = [
        struct(
            *[
                lit(value).cast(field.dataType).alias(field.name)
                for field, value in zip(schema, row)
            ]
        )
        for row in rows
    ]
    if not structs:
        return Table(schema).empty(spark)
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def _staging_path(path: str) -> str:
    """Return the staging directory next to the table, which is hidden from readers of their parent directory."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_staging/{name}"


def _resolve_read_path(spark: SparkSession, path: str) -> str:
    is_publishing = (
        HadoopPath(spark, f"{_staging_path(path)}/state").read_text() == _PUBLISHING
    )
    return f"{_staging_path(path)}/rows" if is_publishing else path

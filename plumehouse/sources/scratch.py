"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumehouse.session import is_local_mode, get_shuffle_partitions, run_concurrently
from plumehouse.sources.filesystem import TemporaryFolder

_intermediate_folders: ContextVar[list[TemporaryFolder]] = ContextVar("steps")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plumehouse-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in the checkpoint directory and return its path. It lasts until the application ends."""
    return _create_temp_folder(spark, prefix).path


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage like ``checkpoint()``. It also gives the optimizer accurate size statistics and
    allows column pruning in later scans.
    """
    spark = rows.sparkSession
    folder = _create_temp_folder(spark, "step")
    _intermediate_folders.get([]).append(folder)
    rows.write.mode("append").parquet(folder.path, compression=compression)
    return spark.read.schema(rows.schema).parquet(folder.path)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``compute``, then delete the intermediate tables it materialized."""
    folders: list[TemporaryFolder] = []
    token = _intermediate_folders.set(folders)
    try:
        df = compute()
    finally:
        _intermediate_folders.reset(token)
    result = materialize(df)
    for folder in folders:
        folder.remove()
    return result


def materialize_bucketed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize ``rows`` bucketed by ``keys``, so that later joins on those keys don't shuffle this side."""
    spark = rows.sparkSession
    table_name = f"step_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    writer = rows.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=create_scratch_folder(spark, "buckets"),
        compression="zstd",
    )
    bucketed = spark.table(table_name)
    # Safe to drop: the plan already has the bucket spec, and dropping an external table keeps its files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


def _create_temp_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    return TemporaryFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )

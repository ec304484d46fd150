"""Count tokens per document in flat token files that have no index.

A flat file contains only token ids, with a separator id after each document. Files are split into blocks that tasks
read by byte range and scan with one vectorised comparison, so one large file parallelises as well as many small ones.
Documents that span blocks are resolved by a prefix scan over two values per block; tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    posexplode,
    transform,
)

from plumehouse.llm.frames import map_batches
from plumehouse.session import get_shuffle_partitions
from plumehouse.sources.filesystem import HadoopPath
from plumehouse.sources.scratch import materialize
from plumehouse.sources.workers import resolve_arrow_path

# The prefix scan has two levels: within stripes of this many blocks, then across the stripes of a file.
_BLOCKS_PER_STRIPE = 256


def count_document_tokens(
    files: DataFrame,
    folder: str,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = 2**23,
) -> DataFrame:
    """Return one row per document in ``files``, a listing of ``folder`` in ``sources.listing.list_files`` format.

    The columns are ``object_key``, ``document`` (zero-based index in the file), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated``, which is false for trailing tokens after a file's last separator.

    Consecutive separators produce an empty document, and an empty file produces no rows. Duplicate listings are read
    once, rows with a null key or size are skipped, and other columns are ignored. The job fails if a file is missing,
    is shorter than its listed size or ends partway through an id.
    """
    spark = files.sparkSession
    dtype = np.dtype(id_type)
    if not np.iinfo(dtype).min <= separator_id <= np.iinfo(dtype).max:
        raise ValueError(
            f"the separator {separator_id} doesn't fit ids of type {id_type}"
        )
    base_uri = HadoopPath(spark, folder).uri()
    block_bytes = block_tokens * dtype.itemsize

    def find_separators(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, ...]]:
        for batch in batches:
            for key, size, block in zip(*batch.to_pydict().values()):
                start = block * block_bytes
                end = min((block + 1) * block_bytes, size)
                ids = np.frombuffer(_read_range(base_uri, key, start, end), dtype)
                separators = np.flatnonzero(ids == separator_id) + block * block_tokens
                is_unterminated = end == size and ids[-1] != separator_id
                yield [key], [block], [separators], [
                    size // dtype.itemsize if is_unterminated else None
                ]

    file_sizes = (
        files.filter("object_key IS NOT NULL AND size > 0")
        .groupBy("object_key")
        .agg(F.max("size").alias("size"))
    )
    blocks = file_sizes.withColumn(
        "block", explode(expr(f"sequence(0L, (size - 1) DIV {block_bytes})"))
    )
    partitioned = blocks.repartition(
        get_shuffle_partitions(spark), "object_key", "block"
    )
    scanned = map_batches(
        partitioned,
        find_separators,
        "object_key string, block long, separators array<long>, open_end long",
    )
    return _blocks_to_documents(materialize(scanned, compression="zstd"))


def _read_range(base_uri: str, key: str, start: int, end: int) -> bytes:
    filesystem, path = resolve_arrow_path(base_uri, key)
    with filesystem.open_input_file(path) as file:
        content = file.read_at(end - start, start)
    if len(content) != end - start:
        raise OSError(f"{path} ends before byte {end}")
    return content


def _blocks_to_documents(blocks: DataFrame) -> DataFrame:
    """Convert separator positions to document rows. Each document is emitted by the block in which it ends."""
    summaries = blocks.select(
        "object_key",
        "block",
        F.size("separators").alias("ended"),
        (array_max("separators") + 1).alias("next_start"),
    )
    with_offsets = blocks.join(_exclusive_scan(summaries), ["object_key", "block"])
    starts = concat(
        array("open_start"), transform("separators", lambda separator: separator + 1)
    )
    ends = concat("separators", array("open_end"))
    extents = posexplode(arrays_zip(starts.alias("start"), ends.alias("end"))).alias(
        "place", "extent"
    )
    documents = with_offsets.select(
        "object_key", "earlier", F.size("separators").alias("ended"), extents
    )
    return documents.filter("extent.end IS NOT NULL").select(
        "object_key",
        (col("earlier") + col("place")).alias("document"),
        col("extent.start").alias("start"),
        (col("extent.end") - col("extent.start")).alias("n_tokens"),
        (col("place") < col("ended")).alias("terminated"),
    )


def _exclusive_scan(summaries: DataFrame) -> DataFrame:
    """Run an exclusive prefix scan over each file's blocks.

    ``earlier`` counts the documents that ended before the block, and ``open_start`` is the token offset of the document
    in progress when the block begins.
    """

    def prefix_aggregates(order_col: str, *partition_cols: str) -> list:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            coalesce(F.sum("ended").over(window), lit(0)).alias(
                f"ended_before_{order_col}"
            ),
            coalesce(F.max("next_start").over(window), lit(0)).alias(
                f"start_before_{order_col}"
            ),
        ]

    striped = summaries.withColumn("stripe", expr(f"block DIV {_BLOCKS_PER_STRIPE}"))
    stripe_keys = ["object_key", "stripe"]
    totals = striped.groupBy(*stripe_keys).agg(
        F.sum("ended").alias("ended"), F.max("next_start").alias("next_start")
    )
    block_scan = prefix_aggregates("block", *stripe_keys)
    stripe_scan = prefix_aggregates("stripe", "object_key")
    return (
        striped.select(*stripe_keys, "block", *block_scan)
        .join(totals.select(*stripe_keys, *stripe_scan), stripe_keys)
        .select(
            "object_key",
            "block",
            (col("ended_before_stripe") + col("ended_before_block")).alias("earlier"),
            greatest("start_before_stripe", "start_before_block").alias("open_start"),
        )
    )

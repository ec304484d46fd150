"""Pack documents into training sequences using minimum bin slack packing.

    sequences = assemble_sequences(assign_pieces_to_sequences(tokenize_and_split(docs, tokenizer_file)))

A single packing plan covers the whole corpus. It is built from the histogram of piece lengths, whose size is bounded
by the sequence capacity, and maps the n-th piece of each length to a sequence and offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from plumehouse.llm.arrays import counts_to_offsets, from_byte_buffer, spread
from plumehouse.llm.bin_slack import pack_windows
from plumehouse.llm.frames import map_slices, restore_columns, alias_passthrough_columns
from plumehouse.llm.tokenizing import TOKEN_ID_DTYPE, build_text_encoder
from plumehouse.sources.scratch import materialize

# Pieces of a given length with ranks in [first_rank, end_rank) fill consecutive sequences, ``per_sequence`` at a time.
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``capacity`` into pieces.

    Returns one row per piece with ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). A null or blank text yields only the EOS token. Every row is treated as a document,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    encode = build_text_encoder(tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        row_idx, piece_idx = spread(-(-doc_tokens // capacity))
        start = piece_idx * capacity
        length = np.minimum(doc_tokens[row_idx] - start, capacity)
        return [
            batch["doc_id"].take(row_idx),
            start,
            length,
            doc_tokens[row_idx],
            from_byte_buffer(ids, counts_to_offsets(length)),
        ]

    output_schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(docs.select("doc_id", "text"), tokenize_batch, output_schema)


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence; both are zero-based and contiguous.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. The first two break ties between pieces of equal length,
    so the result is independent of partitioning; pieces that match on all three are interchangeable.
    """
    aliased, original_columns = alias_passthrough_columns(
        pieces, "doc_id", "start", "length"
    )
    materialized = materialize(aliased, compression="zstd")
    # Group all out-of-range lengths into one bin so the histogram stays bounded even for input that will be rejected.
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = dict(materialized.groupBy(length_bin).count().collect())

    # Each packing pattern exhausts a length or at least halves its count, so the capacity bounds the plan size.
    plan = np.array(list(_plan_slots(histogram, capacity)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    slots = broadcast(
        pieces.sparkSession.createDataFrame(pa.table(list(plan.T), _SLOT_COLUMNS))
    )
    assigned = (
        _with_rank(materialized, histogram)
        .join(slots, "length")
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return restore_columns(
        assigned,
        original_columns,
        sequence_id=expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` (excluding padding) and piece ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two, in which case it can be batched as is.
    """
    grouped = assigned_pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    num_bytes = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
        * TOKEN_ID_DTYPE.itemsize
    )
    padded = rpad(
        concatenated, num_bytes, lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _plan_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank = dict.fromkeys(histogram, 0)
    next_sequence = 0
    for pattern, num_sequences in pack_windows(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, next_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        next_sequence += num_sequences


def _with_rank(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each length. To limit skew, n pieces are salted into about sqrt(n) buckets."""
    salted = pieces.withColumn(
        "lane", pmod(xxhash64("doc_id", "start"), _salt_bucket_count(histogram))
    )
    preceding_buckets = (
        Window.partitionBy("length")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_sizes = salted.groupBy("length", "lane").count()
    bucket_offsets = bucket_sizes.select(
        "length",
        "lane",
        coalesce(F.sum("count").over(preceding_buckets), lit(0)).alias("before"),
    )
    rank_in_bucket = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("doc_id", "start")
        )
        - 1
    )
    ranked = salted.withColumn("within", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return ranked.withColumn("rank", col("before") + col("within"))


def _salt_bucket_count(histogram: Mapping[int, int]) -> Column:
    buckets_by_length = [
        isqrt(histogram.get(length, 1))
        for length in range(max(histogram, default=0) + 1)
    ]
    return expr(f"array({', '.join(map(str, buckets_by_length))})")[
        col("length").cast("int")
    ]

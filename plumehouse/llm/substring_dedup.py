"""Remove passages that already occur in an earlier document by compacting a word-level de Bruijn graph.

Each window of ``k`` words is an edge, and each document is a walk over those edges.

1. Split walks into segments wherever the minimizer changes, as in BCALM 2 (Chikhi et al., 2016), so only one row per
   ``k / 4`` words is shuffled. Drop segments whose minimizer is unique to one document, as they have no shared edges.
2. Group identical segments into one path. If different segments share a minimizer, the graph may branch inside them,
   so expand the first occurrence of each into individual edges.
3. Join repeated paths with their successors to find the nodes where no walks merge or diverge. Compact the
   non-branching chains through those nodes into unitigs.
4. Treat each unitig's first occurrence as its source. Verify every later occurrence against the words at the source
   position before removing it.

Hashes only generate candidates; every removal is verified. Each source is read once per unitig regardless of the
number of duplicates, and frequent paths only go through partial aggregations and joins that Spark can split to handle
skew. Texts are shuffled once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from plumehouse.llm import walks
from plumehouse.llm.frames import (
    map_slices,
    restore_columns,
    alias_passthrough_columns,
    with_arrow_columns,
)
from plumehouse.operators.lookup import join_summary
from plumehouse.session import temporary_settings
from plumehouse.sources.scratch import (
    materialize,
    materialize_bucketed,
    materialize_result,
)

# The text hash distinguishes texts that share an id and spreads null-id rows across partitions.
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_PATH_KEY = ["opened", "minimizer", "path"]

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every run of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed`` (word index ranges, end exclusive) and ``kept_text``, the remaining
    text with its whitespace preserved. Words are compared without normalization, always against the original input.

    Null, blank and short texts are returned unchanged. Passages repeated only within one document are kept. Rows that
    share an id are not deduplicated against each other, so duplicate rows get identical results. Rows with a null id
    are unchanged and never cause removals in other rows.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    aliased, original_columns = alias_passthrough_columns(docs, "text")
    keyed = aliased.withColumns(
        {"doc_id": original_columns["doc_id"].cast("long"), "text_hash": F.hash("text")}
    )
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        texts = materialize_bucketed(keyed, _DOCUMENT_KEY)
        texts_with_id = texts.select(*_DOCUMENT_KEY, "text").filter(
            "doc_id IS NOT NULL"
        )
        duplicate_spans = materialize_result(
            lambda: find_later_occurrences(texts_with_id, window)
        )

    texts_with_spans = texts.join(
        _collect_spans_per_document(duplicate_spans, "digest"), _DOCUMENT_KEY, "left"
    )
    deduplicated = with_arrow_columns(
        texts_with_spans,
        struct("text", "stretches"),
        partial(walks.cut_verified, k=window),
        walks.DEDUPLICATED_TEXT_SCHEMA,
    )
    return restore_columns(
        deduplicated,
        original_columns,
        **{
            name: col(name) for name in ("n_words", "n_removed", "removed", "kept_text")
        },
    )


def find_later_occurrences(texts: DataFrame, k: int) -> DataFrame:
    """Return each unitig's occurrences in documents after its source, with the ``digest`` of the source words."""
    segments = _find_shared_segments(texts, k)
    segment_paths = materialize(_aggregate_paths(segments))

    first_occurrences = segments.filter("may_fork").join(
        segment_paths, [*_PATH_KEY, "doc_id"], "semi"
    )
    texts_to_expand = texts.join(
        _collect_spans_per_document(first_occurrences, "minimizer"), _DOCUMENT_KEY
    )
    edges = materialize(
        map_slices(
            texts_to_expand, partial(walks.single_edges, k=k), walks.STEPS_SCHEMA
        )
    )
    edges = edges.withColumn("opened", lit(True))

    repeated_paths = materialize(
        segment_paths.unionByName(_aggregate_paths(edges)).filter(
            "last_doc_id > doc_id"
        )
    )
    unitigs = materialize(_compact_paths(repeated_paths))
    source_texts = texts.join(_collect_spans_per_document(unitigs), _DOCUMENT_KEY)
    digests = map_slices(
        source_texts, partial(walks.source_digests, k=k), walks.DIGESTS_SCHEMA
    ).distinct()
    unitig_digests = unitigs.join(digests, [*_DOCUMENT_KEY, "start", "edges"])
    unitig_digests = unitig_digests.select(
        *_PATH_KEY, "edges", "digest", col("doc_id").alias("source_id")
    )

    # Joining on a unitig's first path is enough, since any walk that enters it traverses the whole unitig.
    steps = (
        segments.drop("may_fork")
        .unionByName(edges)
        .select(*_PATH_KEY, *_DOCUMENT_KEY, "start")
    )
    later_occurrences = join_summary(steps, unitig_digests, _PATH_KEY).filter(
        "doc_id > source_id"
    )
    return later_occurrences.select(*_DOCUMENT_KEY, "start", "edges", "digest")


def _find_shared_segments(texts: DataFrame, k: int) -> DataFrame:
    """Return segments whose minimizer occurs in multiple documents, setting ``may_fork`` if it has multiple paths."""
    segments = materialize(
        map_slices(texts, partial(walks.segments, k=k), walks.STEPS_SCHEMA)
    )
    minimizer_flags = segments.groupBy("minimizer").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("path") < F.max("path")).alias("may_fork"),
    )
    shared_minimizers = materialize(minimizer_flags.filter("shared").drop("shared"))
    return materialize(segments.join(shared_minimizers, "minimizer")).withColumn(
        "opened", lit(False)
    )


def _aggregate_paths(steps: DataFrame) -> DataFrame:
    """Return one row per path with its source position. ``next_path`` is null unless all ``walks`` share a successor."""
    paths = steps.groupBy(*_PATH_KEY).agg(
        F.min(struct(*_DOCUMENT_KEY, "start", "edges")).alias("source"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("walks"),
        when(F.min("next_path") == F.max("next_path"), F.min("next_path")).alias(
            "next_path"
        ),
    )
    return paths.select(*_PATH_KEY, "source.*", "last_doc_id", "walks", "next_path")


def _compact_paths(paths: DataFrame) -> DataFrame:
    """Merge chains of paths into unitigs, each keyed by its first path and located at its source position.

    A path extends its predecessor if all of the predecessor's walks continue into it and it has no other walks. Such
    a chain is contiguous in its source document, so a single ordered pass labels it regardless of length.
    """
    join_keys = ["opened", *_DOCUMENT_KEY, "start", "path", "walks"]
    successors = paths.withColumns(
        {"start": col("start") + col("edges"), "path": col("next_path")}
    )
    flagged_paths = paths.join(
        successors.select(*join_keys, lit(True).alias("continues")), join_keys, "left"
    )

    source_window = Window.partitionBy("opened", *_DOCUMENT_KEY).orderBy("start")
    chain_start = F.max(when(isnull("continues"), col("start"))).over(source_window)
    chains = flagged_paths.withColumn("head", chain_start).groupBy(
        "opened", *_DOCUMENT_KEY, "head"
    )
    first_path = [min_by(name, "start").alias(name) for name in ("minimizer", "path")]
    return chains.agg(
        *first_path, F.sum("edges").cast("int").alias("edges")
    ).withColumnRenamed("head", "start")


def _collect_spans_per_document(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each document's distinct spans into a sorted ``stretches`` array, which has at most two per word."""
    fields = ["start", "edges", *extra_columns]
    distinct = (
        spans.select(*_DOCUMENT_KEY, *fields).repartition(*_DOCUMENT_KEY).distinct()
    )
    return distinct.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct(*fields))).alias("stretches")
    )

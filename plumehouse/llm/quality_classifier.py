"""Score document quality with an additive model over text features.

The model is trained on a bounded sample and is only a few kilobytes, so scoring is a single pass with no shuffle. Its
lookup tables are interpretable: ``get_feature_importances`` reports which features drive the score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from plumehouse.llm.additive_model import AdditiveModel, BoostingConfig
from plumehouse.llm.frames import with_arrow_columns
from plumehouse.llm.text_features import FEATURES, extract_text_features
from plumehouse.sources.scratch import materialize


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from document ``text``, joining on ``doc_id``.

    At most ``max_examples`` documents are sampled by id hash, so the model is independent of partitioning. Features
    are extracted on the executors, so texts are never collected to the driver. Labels with a null id, an invalid value
    or no matching document are ignored, multiple labels for a document are averaged, and duplicate rows count once.
    With no labels, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(col("quality").isin(0, 1))
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = broadcast(_sample_by_hash(materialize(doc_labels), max_examples))
    labeled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")

    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    features = with_arrow_columns(
        labeled_docs,
        col("text"),
        lambda batch: list(extract_text_features(batch).T),
        feature_schema,
    ).drop("text")
    examples = (
        features.distinct()
        .orderBy(xxhash64("doc_id"), *FEATURES)
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = np.column_stack([examples[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(
        np.asfortranarray(feature_matrix), examples["label"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, computed from the full ``text``.

    Null text is treated as empty. Identical texts get identical scores regardless of the other columns.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.probabilities(extract_text_features(texts))]

    return with_arrow_columns(docs, col("text"), score_batch, "score double")


def get_feature_importances(model: AdditiveModel) -> dict[tuple[str, ...], float]:
    """Return the range of the log-odds contribution of each feature or feature pair, in descending order."""
    importances = {
        tuple(FEATURES[feature] for feature in term.features): float(np.ptp(term.table))
        for term in model.terms
    }
    return dict(sorted(importances.items(), key=lambda item: -item[1]))


def _sample_by_hash(labels: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest id hashes. A loose prefilter keeps the final sort small."""
    normalized_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    threshold = (2 * sample_size + 100) / max(labels.count(), 1)
    return (
        labels.filter(normalized_hash <= threshold)
        .orderBy(normalized_hash, "doc_id")
        .limit(sample_size)
    )

"""A fitted linear model that is stored as readable JSON and scored as a native column expression."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from plumehouse.sources.filesystem import HadoopPath


@dataclass(frozen=True)
class LinearModel:
    """A linear model defined by an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        estimator: LinearRegression | LogisticRegression,
        df: DataFrame,
        features: Sequence[str],
        label: Column,
    ) -> LinearModel:
        training_df = df.select(
            array_to_vector(array(*features)), label.cast("double")
        ).toDF("features", "label")
        model = estimator.fit(training_df)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        model_json = HadoopPath(spark, f"{path}/model.json").read_text()
        if not model_json:
            raise FileNotFoundError(f"no model is stored at {path}")
        return cls(**json.loads(model_json))

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, f"{path}/model.json").write_text(
            json.dumps(asdict(self), indent=2)
        )

    def score(self) -> Column:
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )

"""The fleet's anomaly model: scaler, forest and score range, trained, stored and applied together."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, pandas_udf, try_divide

from billwright.cluster.scratch import materialise
from billwright.functions.exact import round_half_even
from billwright.functions.values import to_flag
from billwright.operators.anomaly.forest import (
    ForestSettings,
    to_feature_matrix,
    fit_forest,
    nodes_to_trees,
)
from billwright.operators.anomaly.scaling import Scaler
from billwright.operators.anomaly.trees import Trees
from billwright.schemas import ANOMALY_MODEL, to_ddl

# Resources scoring at or above this are flagged. There is no fixed contamination rate.
ANOMALY_THRESHOLD = 0.5

# Avoids division by zero when all raw scores are equal.
_RANGE_EPSILON = 1e-9


@dataclass(frozen=True)
class AnomalyModel:
    """A trained model. The settings bound its size: by default, 200 trees of up to 511 nodes."""

    scaler: Scaler
    nodes: pa.Table
    lowest_raw_score: float | None = None
    highest_raw_score: float | None = None

    def with_raw_score(self, vectors: DataFrame) -> DataFrame:
        """Add ``raw_score`` in [-1, 0), lower is more anomalous; null if fit on under two rows."""
        if not self.nodes.num_rows:
            return vectors.withColumn("raw_score", lit(None).cast("double"))
        broadcast_trees = vectors.sparkSession.sparkContext.broadcast(
            vars(nodes_to_trees(self.nodes.to_pandas()))
        )

        @pandas_udf("double")
        def raw_score(points: pd.Series) -> pd.Series:
            return pd.Series(
                Trees(**broadcast_trees.value).raw_scores(to_feature_matrix(points))
            )

        return vectors.withColumn(
            "raw_score", raw_score(to_feature_array(self.scaler.columns().values()))
        )

    def score(
        self, vectors: DataFrame, threshold: float = ANOMALY_THRESHOLD
    ) -> DataFrame:
        """Add ``anomaly_score``, normalised to the training score range, and ``is_anomaly``.

        A resource more anomalous than any seen in training scores above 1.
        """
        return self._with_verdict(self.with_raw_score(vectors), threshold)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single row, so that its components are always stored together."""
        nodes = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in self.nodes.columns],
            self.nodes.column_names,
        )
        row = {
            "scaler": [self.scaler.records()],
            "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
            "lowest_raw_score": [self.lowest_raw_score],
            "highest_raw_score": [self.highest_raw_score],
        }
        return spark.createDataFrame(pa.table(row), to_ddl(ANOMALY_MODEL))

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "AnomalyModel":
        """Load a model serialised by :meth:`to_frame`."""
        row = {
            name: column[0]
            for name, column in zip(model_df.columns, model_df.toArrow().columns)
        }
        statistics = {
            s["feature"]: (s["median"], s["scale"]) for s in row["scaler"].as_py()
        }
        return cls(
            Scaler(statistics),
            pa.Table.from_struct_array(row["nodes"].values),
            row["lowest_raw_score"].as_py(),
            row["highest_raw_score"].as_py(),
        )

    def _with_verdict(self, scored: DataFrame, threshold: float) -> DataFrame:
        min_score = lit(self.lowest_raw_score)
        max_score = lit(self.highest_raw_score)
        return flag_anomalies(scored, min_score, max_score, threshold)


def fit_model(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> AnomalyModel:
    """Fit the scaler and forest needed for raw scores. ``vectors`` is read several times."""
    scaler = Scaler.fit(vectors)
    points = vectors.select(
        "resource_id", to_feature_array(scaler.columns().values()).alias("point")
    )
    nodes = fit_forest(points, settings).toArrow()
    return AnomalyModel(
        scaler, nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
    )


def detect_anomalies(
    vectors: DataFrame,
    settings: ForestSettings = ForestSettings(),
    threshold: float = ANOMALY_THRESHOLD,
) -> tuple[DataFrame, AnomalyModel]:
    """Train on the vectors and score them from 0 (least anomalous) to 1 (most anomalous).

    Returns the scored vectors, and the model with its observed raw score range.
    """
    vectors = materialise(vectors)
    model = fit_model(vectors, settings)
    scored = materialise(model.with_raw_score(vectors))
    min_score, max_score = scored.agg(F.min("raw_score"), F.max("raw_score")).first()
    model = replace(model, lowest_raw_score=min_score, highest_raw_score=max_score)
    return model._with_verdict(scored, threshold), model


def flag_anomalies(
    scored: DataFrame,
    min_score: Column,
    max_score: Column,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Replace ``raw_score`` with a normalised ``anomaly_score`` and an ``is_anomaly`` flag.

    ``max_score`` maps to 0 and ``min_score`` to 1.
    """
    min_score = min_score.cast("double")
    max_score = max_score.cast("double")
    normalised = try_divide(
        col("raw_score") - max_score, min_score - max_score + _RANGE_EPSILON
    )
    return (
        scored.withColumn(
            "anomaly_score", coalesce(round_half_even(normalised, 4), lit(0.0))
        )
        .withColumn("is_anomaly", to_flag(col("anomaly_score") >= threshold))
        .drop("raw_score")
    )


def to_feature_array(scaled_features: Iterable[Column]) -> Column:
    """Assemble scaled features into an array, imputing nulls with 0 (the scaled median)."""
    return array(*(coalesce(value, lit(0.0)) for value in scaled_features))

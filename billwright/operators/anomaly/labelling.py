"""Predict a waste label for every resource with a classifier trained on the labelled ones."""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    md5,
    substring,
    when,
)

from billwright.functions.labels import KNOWN_LABELS
from billwright.schemas import ANOMALY_FEATURES

# A labelled resource is held out when the MD5 of its id starts with one of these.
HELD_OUT_DIGITS = ("0", "1", "2")

# Features are non-negative, so a tree can separate this sentinel from every real value.
_MISSING_FILL_VALUE = -1.0
_ROWS_PER_PARTITION = 50_000


def with_train_test_split(vectors: DataFrame) -> DataFrame:
    """Add ``subset``: ``train``, ``test`` or, without a known label, ``unlabelled``."""
    is_held_out = substring(md5("resource_id"), 1, 1).isin(*HELD_OUT_DIGITS)
    subset = when(is_held_out, "test").otherwise("train")
    is_labelled = col("waste_label").isin(*KNOWN_LABELS)
    return vectors.withColumn(
        "subset", when(is_labelled, subset).otherwise("unlabelled")
    )


def fit_classifier(
    vectors: DataFrame, seed: int = 42
) -> RandomForestClassificationModel | None:
    """Fit a random forest on the ``train`` subset, or return None if it is empty."""
    train_df = vectors.filter("subset = 'train'")
    row_count = train_df.count()
    if not row_count:
        return None
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(KNOWN_LABELS)}}
    label_index = array_position(lit(list(KNOWN_LABELS)), col("waste_label")) - 1.0
    # MLlib seeds each partition separately, so partitioning and order must depend only on the data.
    examples = (
        _with_features(train_df)
        .repartition(math.ceil(row_count / _ROWS_PER_PARTITION), "resource_id")
        .sortWithinPartitions("resource_id")
        .select("features", label_index.alias("label", metadata=label_metadata))
    )
    return RandomForestClassifier(numTrees=40, maxDepth=7, seed=seed).fit(examples)


def predict_labels(
    vectors: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Return each resource's predicted label and its probability; both are null without a model."""
    passthrough_columns = ["resource_id", "waste_label", "subset"]
    if model is None:
        return vectors.selectExpr(
            *passthrough_columns,
            "string(NULL) predicted_label",
            "double(NULL) confidence",
        )
    return model.transform(_with_features(vectors)).select(
        *passthrough_columns,
        get(lit(list(KNOWN_LABELS)), col("prediction").cast("int")).alias(
            "predicted_label"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def accuracy_by_label(predictions: DataFrame) -> DataFrame:
    """Compute the prediction accuracy for each true label on the ``test`` subset."""
    return (
        predictions.filter("subset = 'test'")
        .groupBy("waste_label")
        .agg(
            count("*").alias("resources"),
            expr("avg(int(predicted_label = waste_label))").alias("accuracy"),
        )
    )


def _with_features(vectors: DataFrame) -> DataFrame:
    finite_values = (
        when(F.abs(name) < math.inf, col(name)) for name in ANOMALY_FEATURES
    )
    imputed_values = array(
        *(value.otherwise(_MISSING_FILL_VALUE) for value in finite_values)
    )
    return vectors.withColumn("features", array_to_vector(imputed_values))

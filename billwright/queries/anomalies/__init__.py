"""Queries for detecting and explaining anomalous resources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from billwright import schemas
from billwright.cluster.scratch import materialise
from billwright.operators.anomaly import model, profiles, scaling, vectors
from billwright.operators.cleaning import clean_billing
from billwright.operators.filters import get_latest_date
from billwright.plans import datasets, stages
from billwright.queries.common import (
    cleaned,
    read_raw_billing,
    materialise_feature_stage,
    open_warehouse,
    publish_table,
)


def resource_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Build one feature vector per resource from the last 31 days of billing."""
    return vectors.build_current_vectors(read_raw_billing(spark, tables), clean_billing)


def robust_scaled_vectors(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Scale the ten anomaly features by median and interquartile range, and save the scaler."""
    current_vectors = materialise(resource_vectors(spark, tables))
    scaler = scaling.Scaler.fit(current_vectors)
    open_warehouse(spark, output)[datasets.ANOMALY_SCALER].replace(
        scaler.to_frame(spark)
    )
    return current_vectors.withColumns(scaler.columns()).select(
        "resource_id", *schemas.ANOMALY_FEATURES
    )


def approx_scaler_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the quartiles of each anomaly feature in a single pass without sorting."""
    return scaling.compute_approx_statistics(resource_vectors(spark, tables))


def anomaly_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the three features on which each resource deviates most from the fleet median."""
    current_vectors = materialise(resource_vectors(spark, tables))
    return scaling.rank_anomaly_drivers(
        current_vectors, scaling.Scaler.fit(current_vectors)
    )


def anomaly_forest_fit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save the scaler and isolation forest, and return the forest's nodes."""
    anomaly_model = model.fit_model(materialise(resource_vectors(spark, tables)))
    model_df = publish_table(
        datasets.ANOMALY_MODEL, anomaly_model.to_frame(spark), output
    )
    return model_df.select(inline("nodes"))


def detect_anomalies(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train on the feature stage, then publish scores and flags for every active resource."""
    warehouse = open_warehouse(spark, output)
    materialise_feature_stage(tables, warehouse)
    stages.score_anomalies(stages.read_latest_features(warehouse), warehouse)
    return warehouse[datasets.ANOMALY_SCORES].read()


def score_with_saved_model(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Save a model trained on the previous 31 days, then reload it to score current resources."""
    previous_vectors, current_vectors = vectors.build_previous_and_current_vectors(
        read_raw_billing(spark, tables), clean_billing
    )
    previous_vectors = materialise(previous_vectors)
    warehouse = open_warehouse(spark, output)
    warehouse[datasets.ANOMALY_MODEL].replace(
        model.fit_model(previous_vectors).to_frame(spark)
    )
    training_resources = previous_vectors.select(
        "resource_id", lit(True).alias("in_training")
    )
    return (
        stages.load_anomaly_model(warehouse)
        .with_raw_score(current_vectors)
        .join(training_resources, "resource_id", "left")
        .fillna({"in_training": False})
        .select("resource_id", "company", "in_training", "raw_score")
    )


def anomaly_history(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill month-end anomaly scores for every resource using the current model."""
    month_end_vectors = materialise(
        vectors.build_month_end_vectors(cleaned(spark, tables))
    )
    _, anomaly_model = model.detect_anomalies(
        month_end_vectors.filter(
            col("as_of") == get_latest_date(month_end_vectors, "as_of")
        )
    )
    return anomaly_model.score(month_end_vectors).select(*schemas.DATED_ANOMALY_SCORES)


def usage_profile_clusters(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cluster active resources into six usage profiles and save the profile means."""
    assignments, profile_means = profiles.usage_profiles(
        resource_vectors(spark, tables)
    )
    open_warehouse(spark, output)[datasets.USAGE_PROFILES].replace(profile_means)
    return assignments


def waste_label_classifier(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save a waste label classifier, and return its prediction for every resource."""
    warehouse = open_warehouse(spark, output)
    stages.propose_labels(resource_vectors(spark, tables), warehouse)
    return warehouse[datasets.LABEL_PROPOSALS].read()

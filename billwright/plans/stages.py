"""Batch jobs. Each takes an input, usually a stored stage, and overwrites its output tables.

``tag`` is an idempotency key: an output already published with that tag is not rewritten.
"""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from billwright.cluster.partitioning import get_shuffle_partition_count
from billwright.cluster.scratch import materialise, scratch_scope
from billwright.cluster.session import run_concurrently
from billwright.operators import marts
from billwright.operators.anomaly import labelling
from billwright.operators.anomaly.model import AnomalyModel, detect_anomalies
from billwright.operators.anomaly.reports import anomaly_summary
from billwright.operators.anomaly.vectors import resource_vectors
from billwright.operators.cleaning import clean_billing, build_cleaning_audit
from billwright.operators.features import build_features, with_zero_request_flag
from billwright.operators.filters import drop_null_rows
from billwright.operators.forecast import budget, model, series
from billwright.plans import datasets
from billwright.schemas import require_columns
from billwright.sources import billing_csv
from billwright.sources.warehouse import Dataset, Table, Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_LINES = 20
_FEATURE_ROWS_PER_FILE = 100_000

# Maximum number of calendar months that a 31-day window can span.
_WINDOW_MONTHS = 3

MARTS = (
    datasets.RESOURCES,
    datasets.DAILY_COSTS,
    datasets.MONTHLY_SUMMARY,
    datasets.WASTE_SUMMARY,
)


def read_stage(warehouse: Warehouse, dataset: Dataset) -> DataFrame:
    """Read a stored table with its declared types and validate that the required columns exist."""
    table = warehouse[dataset]
    if dataset.name != datasets.BILLING_FEATURES.name:
        return require_columns(table.read(), dataset.schema, dataset.name)
    required_cols = [name for name in dataset.schema if name != "zero_request_flag"]
    features = with_zero_request_flag(
        require_columns(table.read(), required_cols, dataset.name)
    )
    if table.stored_format() != "csv":
        return features
    # Materialise because features are read many times, and each CSV scan parses entire files.
    return materialise(features, rows_per_file=_FEATURE_ROWS_PER_FILE)


def read_latest_features(warehouse: Warehouse) -> DataFrame:
    """Read the partitions covering the anomaly window from a month-partitioned feature stage."""
    table = warehouse[datasets.BILLING_FEATURES]
    return table.read(sorted(table.partitions(), key=int)[-_WINDOW_MONTHS:])


@scratch_scope()
def ingest_uploads(
    files: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Load uploaded CSV files into a typed table and quarantine unparseable input."""
    parsed = materialise(billing_csv.parse_uploads(files))
    warehouse.publish(
        (datasets.UPLOADED_BILLING, billing_csv.accepted_lines(parsed)),
        (datasets.UPLOAD_QUARANTINE, billing_csv.rejected_lines(parsed)),
        tag=tag,
    )


def clean(
    raw_billing: DataFrame,
    warehouse: Warehouse,
    tag: str | None = None,
    stage: Dataset = datasets.BILLING_CLEAN,
) -> None:
    """Overwrite the cleaned stage and log the counts of dropped rows and clipped costs."""
    cleaned = clean_billing(raw_billing)
    audit = build_cleaning_audit(raw_billing).first()
    warehouse[stage].replace(cleaned, tag, row_count=audit.rows_kept)
    log.info(
        "%(rows_kept)d of %(rows_in)d billing rows kept: %(bad_dates)d had a bad date; "
        "%(negative_costs)d negative costs were set to 0",
        audit.asDict(),
    )


def export_by_provider(
    billing: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Overwrite each provider's sorted extract of cleaned billing."""
    warehouse[datasets.PROVIDER_EXTRACTS].replace(
        billing, tag, row_count=billing.count()
    )


@scratch_scope()
def derive_features(
    billing: DataFrame,
    warehouse: Warehouse,
    tag: str | None = None,
    stage: Dataset = datasets.BILLING_FEATURES,
) -> None:
    """Build features from the cleaned stage and overwrite the feature stage."""
    key_counts = drop_null_rows(billing, "resource_id").groupBy("resource_id").count()
    observation = Observation()
    key_counts = materialise(
        key_counts.observe(observation, F.sum("count").alias("rows"))
    )
    row_count = observation.get["rows"] or 0
    features = build_features(
        billing, key_counts, ordered=stage.format == "csv", row_count=row_count
    )
    warehouse[stage].replace(features, tag)
    log.info(
        "The feature stage holds %d rows of %d columns", row_count, len(stage.schema)
    )


@scratch_scope()
def publish_marts(
    features: DataFrame,
    warehouse: Warehouse,
    tag: str | None = None,
    only: Sequence[Dataset] = MARTS,
) -> None:
    """Rebuild the selected serving tables from the feature stage and log their row counts.

    Both summaries and the resources' first dates share a single aggregation of the stage.
    """
    selected = [mart for mart in MARTS if mart in only]
    pending = [mart for mart in selected if not warehouse[mart].has_tag(tag)]
    subtotals = marts.compute_subtotals(
        features, by_month=datasets.MONTHLY_SUMMARY in pending
    )
    if sum(mart != datasets.DAILY_COSTS for mart in pending) > 1:
        subtotals = materialise(subtotals)
    builders = {
        datasets.RESOURCES.name: partial(
            marts.resource_dimension, features, dates=subtotals
        ),
        datasets.DAILY_COSTS.name: partial(marts.daily_costs, features),
        datasets.MONTHLY_SUMMARY.name: partial(
            marts.monthly_summary, subtotals, merge=True
        ),
        datasets.WASTE_SUMMARY.name: partial(
            marts.waste_summary, subtotals, merge=True
        ),
    }

    def publish_mart(mart: Dataset) -> None:
        table = warehouse[mart]
        observation = Observation()
        if mart in pending:
            overwrite = (
                table.replace_in_runs if mart == datasets.DAILY_COSTS else table.replace
            )
            overwrite(builders[mart.name](), tag, tally=observation)
            row_count = observation.get["rows"]
        else:
            row_count = table.read().count()
        log.info("%s holds %d rows", mart.name, row_count)

    run_concurrently(
        warehouse.spark, *(partial(publish_mart, mart) for mart in selected)
    )


@scratch_scope()
def score_anomalies(
    features: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Train the anomaly model on the feature stage and publish the model and its scores."""
    scores, anomaly_model = detect_anomalies(resource_vectors(features))
    warehouse.publish(
        (datasets.ANOMALY_MODEL, anomaly_model.to_frame(warehouse.spark)),
        (datasets.ANOMALY_SCORES, scores),
        (datasets.ANOMALY_SCORES_CSV, scores),
        (datasets.ANOMALY_SUMMARY, anomaly_summary(scores)),
        tag=tag,
    )
    _log_report(
        warehouse[datasets.ANOMALY_SUMMARY],
        "%(waste_label)s: %(flagged)d of %(resources)d resources flagged (%(flagged_pct).1f%%), "
        "mean score %(avg_score).3f",
    )


def load_anomaly_model(warehouse: Warehouse) -> AnomalyModel:
    """Load the most recently published anomaly model."""
    return AnomalyModel.from_frame(warehouse[datasets.ANOMALY_MODEL].read())


@scratch_scope()
def propose_labels(vectors: DataFrame, warehouse: Warehouse) -> None:
    """Train the label classifier and publish its predictions and accuracy on held-out resources.

    Each classifier is saved to a unique directory, whose path is recorded in the accuracy table.
    """
    vectors = materialise(labelling.with_train_test_split(vectors))
    classifier = labelling.fit_classifier(vectors)
    model_path = f"{warehouse.root}/label_classifier/model-{uuid.uuid4().hex}"
    if classifier is not None:
        classifier.save(model_path)
    predictions = labelling.predict_labels(vectors, classifier)
    accuracy = labelling.accuracy_by_label(predictions).withColumn(
        "model_path", lit(model_path)
    )
    warehouse.publish(
        (datasets.LABEL_PROPOSALS, predictions), (datasets.LABEL_ACCURACY, accuracy)
    )
    _log_report(
        warehouse[datasets.LABEL_ACCURACY],
        "%(waste_label)s: accuracy %(accuracy).3f on %(resources)d held-out resources",
    )


def fit_forecasts(
    billing: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> DataFrame:
    """Fit a model to each spend series and publish the coefficients and the failed series.

    Returns the successfully fitted models with their histories.
    """
    fit_results = materialise(model.fit_models(series.build_all_histories(billing)))
    warehouse.publish(
        (datasets.FORECAST_MODELS, model.filter_successful_fits(fit_results)),
        (datasets.FORECAST_FAILURES, model.failed(fit_results)),
        tag=tag,
    )
    _log_report(
        warehouse[datasets.FORECAST_FAILURES],
        "No forecast for %(company)s, service %(service)s: %(failure)s",
        logging.WARNING,
    )
    return model.filter_successful_fits(fit_results)


@scratch_scope()
def forecast(billing: DataFrame, warehouse: Warehouse, tag: str | None = None) -> None:
    """Forecast every series from the cleaned stage and publish the forecasts and their totals."""
    models = fit_forecasts(billing, warehouse, tag)
    # Range-partition the models first to avoid shuffling the hundreds of rows that each generates.
    models = models.repartitionByRange(
        get_shuffle_partition_count(warehouse.spark), "company", "service"
    )
    warehouse[datasets.FORECASTS].replace_in_runs(
        model.build_forecast_table(models), tag
    )
    forecasts = warehouse[datasets.FORECASTS].read()
    warehouse.publish(
        (datasets.FORECASTS_CSV, forecasts),
        (datasets.FORECAST_TOTALS, budget.horizon_totals(forecasts)),
        tag=tag,
    )
    _log_report(
        warehouse[datasets.FORECAST_TOTALS],
        "%(company)s is forecast to spend $%(horizon_total).2f",
    )


@scratch_scope()
def raise_alerts(
    forecasts: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Compute budget alerts from forecasts and overwrite the alert tables, even with no alerts."""
    alerts = materialise(budget.budget_alerts(forecasts))
    warehouse.publish(
        (datasets.BUDGET_ALERTS, alerts), (datasets.BUDGET_ALERTS_CSV, alerts), tag=tag
    )
    _log_report(
        warehouse[datasets.BUDGET_ALERTS],
        "Budget alert for %(company)s in %(alert_month)s: $%(forecast_cost).2f forecast, "
        "overage %(overage_pct)s%%",
    )


def _log_report(table: Table, message: str, level: int = logging.INFO) -> None:
    """Log the first rows of a published report, and its path if the output is truncated."""
    rows = table.read().take(_MAX_LOGGED_LINES + 1)
    for row in rows[:_MAX_LOGGED_LINES]:
        log.log(level, message, row.asDict())
    if len(rows) > _MAX_LOGGED_LINES:
        log.log(level, "The whole report is in %s", table.path)

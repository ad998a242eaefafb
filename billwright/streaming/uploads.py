"""Ingest and clean uploaded billing files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from billwright.cluster.session import run_concurrently
from billwright.operators.cleaning import clean_billing
from billwright.plans import datasets
from billwright.sources.billing_csv import accepted_lines, parse_uploads, rejected_lines
from billwright.sources.warehouse import Warehouse
from billwright.streaming.runner import build_batch_writer


def clean_uploads(files: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each file's cleaned rows exactly once; quarantine invalid files, lines and dates."""
    billing_table = warehouse[datasets.STREAMED_BILLING]
    quarantine_table = warehouse[datasets.STREAMED_QUARANTINE]

    def append_batch(parsed: DataFrame, tag: str) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: billing_table.append(clean_billing(accepted_lines(parsed)), tag),
            lambda: quarantine_table.append(rejected_lines(parsed), tag),
        )

    return build_batch_writer(
        "clean_uploads",
        parse_uploads(files, require_date=True),
        warehouse,
        append_batch,
    )

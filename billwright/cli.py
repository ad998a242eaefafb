"""Cloud-cost analytics on Apache Spark."""

import argparse
import inspect
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billwright import schemas
from billwright.cluster.session import build_session, with_small_splits
from billwright.operators.cleaning import with_iso_dates
from billwright.plans import datasets, incremental, refresh, serving
from billwright.queries.registry import discover_queries
from billwright.sources import billing_csv, inputs
from billwright.sources.warehouse import Warehouse
from billwright.streaming import billing, runner, updates, uploads

# Maps each streaming job name to its builder function and input schema.
STREAM_JOBS = {
    "uploads": (uploads.clean_uploads, schemas.BILLING_FILES),
    "daily-spend": (billing.track_daily_spend, schemas.BILLING_RAW),
    "budget-breaches": (billing.track_budget_breaches, schemas.BILLING_RAW),
    "resource-signals": (billing.track_resource_signals, schemas.BILLING_RAW),
    "zombie-episodes": (billing.track_zombie_episodes, schemas.BILLING_RAW),
    "latest-versions": (updates.track_latest_versions, schemas.BILLING_UPDATES),
    "deliveries": (updates.track_deliveries, schemas.BILLING_UPDATES),
    "anomaly-scores": (updates.track_anomaly_scores, schemas.BILLING_UPDATES),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("billwright").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        argparse.ArgumentError,
        schemas.MissingColumnsError,
        FileNotFoundError,
    ) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="billwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries)

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument("name", choices=discover_queries(), metavar="name")
    query_cmd.add_argument("tables", help="folder of input tables")
    query_cmd.add_argument(
        "--warehouse", help="where a query that publishes tables should keep them"
    )
    query_cmd.add_argument(
        "--save", help="write the result to this new folder, as Parquet"
    )

    refresh_cmd = add_command("refresh", _run_refresh)
    refresh_cmd.add_argument("warehouse")
    refresh_cmd.add_argument("--billing", help="raw billing; needed by the clean stage")
    refresh_cmd.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    refresh_cmd.add_argument(
        "--quarantine", action="store_true", help="set unreadable CSV aside and go on"
    )
    refresh_cmd.add_argument(
        "--date-formats", nargs="+", default=(), help="others, such as dd/MM/yyyy"
    )
    refresh_cmd.add_argument(
        "--run-id", help="give a stopped run's id to take it up again"
    )
    refresh_cmd.add_argument(
        "--only", nargs="+", choices=refresh.STAGE_OUTPUTS, help="just these stages"
    )
    refresh_cmd.add_argument(
        "--parquet-stages", action="store_true", help="faster than ordered CSV"
    )

    update_cmd = add_command("update", _run_update)
    update_cmd.add_argument("warehouse", help="one that a refresh has filled")
    update_cmd.add_argument(
        "messages", help="Parquet file or folder of billing updates"
    )
    for publish_cmd in (refresh_cmd, update_cmd):
        publish_cmd.add_argument(
            "--database", help="keep views of the serving tables current here"
        )

    sql_cmd = add_command("sql", _run_sql)
    sql_cmd.add_argument("warehouse")
    sql_cmd.add_argument("statement", help="such as 'SELECT * FROM budget_alerts'")

    stream_cmd = add_command("stream", _run_stream)
    stream_cmd.add_argument("job", choices=STREAM_JOBS)
    stream_cmd.add_argument("landing", help="folder in which Parquet files arrive")
    stream_cmd.add_argument("warehouse")
    stream_cmd.add_argument(
        "--rates", help="folder of the rate cards; needed by the deliveries job"
    )
    stream_cmd.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    return parser


def _list_queries(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:32}{query.__doc__}")


def _run_query(options: argparse.Namespace) -> None:
    """Run one query, and show or save its result."""
    query = discover_queries()[options.name]
    if options.warehouse and "output" not in inspect.signature(query).parameters:
        raise argparse.ArgumentError(
            None, f"{options.name} publishes no tables; use --save"
        )
    output_kwargs = {"output": options.warehouse} if options.warehouse else {}
    result_df = query(build_session(), options.tables, **output_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show()


def _run_refresh(options: argparse.Namespace) -> None:
    """Rebuild all published tables from raw billing data."""
    selected_stages = options.only or tuple(refresh.STAGE_OUTPUTS)
    if "clean" in selected_stages and not options.billing:
        raise argparse.ArgumentError(None, "the clean stage needs --billing")
    if options.quarantine and not (options.billing and options.format == "csv"):
        raise argparse.ArgumentError(
            None, "--quarantine needs --billing and --format csv"
        )
    warehouse = _open_warehouse(options)
    run_id = options.run_id or uuid.uuid4().hex
    source = options.billing
    formats = options.date_formats
    stage_kwargs = {"only": selected_stages, "csv_stages": not options.parquet_stages}
    if options.quarantine:
        stages_run = refresh.refresh_from_exports(
            source, warehouse, run_id, formats, **stage_kwargs
        )
    else:
        raw_df = (
            with_iso_dates(_read_billing(warehouse.spark, options), formats)
            if source
            else None
        )
        stages_run = refresh.full_refresh(raw_df, warehouse, run_id, **stage_kwargs)
    print(
        f"Run {run_id} is finished; stages run now: {', '.join(stages_run) or 'none'}"
    )


def _run_update(options: argparse.Namespace) -> None:
    """Apply billing updates incrementally to both stages and all downstream tables."""
    warehouse = _open_warehouse(options)
    updates_df = inputs.read_parquet(
        warehouse.spark, options.messages, schemas.BILLING_UPDATES
    )
    incremental.update_all(updates_df, warehouse)


def _run_sql(options: argparse.Namespace) -> None:
    """Run a SQL statement that references the serving tables by name."""
    spark = build_session().newSession()
    serving.attach(spark, options.warehouse)
    spark.catalog.setCurrentDatabase(serving.DATABASE)
    spark.sql(options.statement).show(truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived since it last ran."""
    if (options.job == "deliveries") != bool(options.rates):
        raise argparse.ArgumentError(
            None, "the deliveries job needs --rates, and no other does"
        )
    spark, (build_job, schema) = build_session(), STREAM_JOBS[options.job]
    warehouse = Warehouse(spark, options.warehouse)
    rate_cards = inputs.read_rate_cards(spark, options.rates) if options.rates else ()
    if options.job == "anomaly-scores":
        clean_table = warehouse[datasets.BILLING_CLEAN]
        updates.load_recent_billing(
            clean_table.read(), warehouse, clean_table.version()
        )
    job = build_job(
        runner.watch_folder(spark, options.landing, schema), *rate_cards, warehouse
    )
    if options.every:
        job.trigger(processingTime=options.every).start().awaitTermination()
    else:
        runner.run_available_now(job)


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    if options.database:
        return serving.attach(build_session(), options.warehouse, options.database)
    return Warehouse(build_session(), options.warehouse)


def _read_billing(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "csv":
        return billing_csv.read_billing_csv(spark, options.billing)
    return inputs.read_parquet(
        with_small_splits(spark), options.billing, schemas.BILLING_RAW
    )

"""Tests for the command-line interface."""

import pytest

from billwright import cli, schemas
from billwright.plans import datasets
from tests import awkward_tables
from tests.support import bill, day, values


def test_list_shows_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "monthly_summary" in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_stage_runs_from_a_csv_export(warehouse, tmp_path):
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        awkward_tables.to_csv([bill(company=" ACME"), bill(date="soon")])
    )
    cli.main(
        [
            "refresh",
            warehouse.root,
            f"--billing={export_path}",
            "--format=csv",
            "--only=clean",
        ]
    )
    assert values(warehouse[datasets.BILLING_CLEAN].read(), "company") == ["acme"]


def test_refresh_handles_schema_drift_mixed_date_formats_and_short_rows(
    warehouse, tmp_path, capsys
):
    export_dir = tmp_path / "exports"
    columns = list(schemas.BILLING_RAW)
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        awkward_tables.to_csv([bill(cost_usd=500.0)]) + "20240102,res-2"
    )
    (export_dir / "b.csv").write_text(
        awkward_tables.to_csv([bill(date="03/01/2024")], columns[::-1])
    )
    command = [
        "refresh",
        warehouse.root,
        f"--billing={export_dir}",
        "--format=csv",
        "--only=clean",
    ]
    command += ["--date-formats", "dd/MM/yyyy", "yyyyMMdd"]

    def refresh_and_read_costs(*options):
        cli.main([*command, *options])
        return sorted(
            values(warehouse[datasets.BILLING_CLEAN].read(), "date", "cost_usd")
        )

    expected = [(day(0), 500), (day(1), None), (day(2), 10)]
    assert refresh_and_read_costs() == expected
    (export_dir / "c.csv").write_text(awkward_tables.to_csv([bill()], columns[:-1]))
    with pytest.raises(SystemExit):
        refresh_and_read_costs()
    assert "c.csv lacks required columns: waste_label" in capsys.readouterr().err
    assert refresh_and_read_costs("--quarantine") == expected
    assert values(warehouse[datasets.EXPORT_QUARANTINE].read(), "reason") == [
        "missing_columns"
    ]


def test_query_publishes_to_warehouse_and_saves_result(
    spark, warehouse, tmp_path, capsys
):
    input_dir = awkward_tables.write(tmp_path, {"billing_raw": [bill()]})
    output_dir = tmp_path / "saved"
    cli.main(
        [
            "query",
            "monthly_summary",
            input_dir,
            f"--warehouse={warehouse.root}",
            f"--save={output_dir}",
        ]
    )
    for result in (
        warehouse[datasets.MONTHLY_SUMMARY].read(),
        spark.read.parquet(str(output_dir)),
    ):
        assert values(result, "total_cost") == [10]
    cli.main(
        [
            "sql",
            warehouse.root,
            "SELECT company || '=' || total_cost FROM monthly_summary",
        ]
    )
    assert "acme=10.0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "message"),
    [([], "needs --billing"), (["--only=marts"], "has not been published")],
)
def test_missing_input_exits_with_error_message(warehouse, capsys, options, message):
    with pytest.raises(SystemExit):
        cli.main(["refresh", warehouse.root, *options])
    assert message in capsys.readouterr().err

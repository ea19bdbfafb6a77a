"""Test the CLI using the shared test SparkSession."""

from __future__ import annotations

import pytest

from stormgrid.cli import main
from stormgrid.jobs import JOBS
from tests.support import time_at, column, outage, page, point, write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, outages=[outage("near", est_restoration=time_at(), geom=point(-5, 5))]
    )
    output_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "ops_outages",
                data_dir,
                "--as-of",
                "2024-01-30T23:00",
                "--save",
                output_dir,
            ]
        )
        == 0
    )
    assert column(spark.read.parquet(output_dir), "outage_id", "eta_minutes") == {
        "near": 60
    }
    assert main(["features_in_window", data_dir, "--window", "-6", "4", "-4", "6"]) == 0
    assert "near" in capsys.readouterr().out


def test_sql_command_queries_stored_and_public_layers(tmp_path, capsys):
    data_dir = write_tables(tmp_path, outages=[outage("a", customers_affected=77)])
    query = """
        select customers_affected || ' in ' || customers_band
        from outages join outages_public using (outage_id)
    """
    assert main(["sql", data_dir, query]) == 0
    assert "77 in 50_250" in capsys.readouterr().out


def test_rejected_input_prints_error_and_returns_nonzero_exit_code(tmp_path, capsys):
    data_dir = write_tables(tmp_path, outage_pages=[page(1, 0, None, http_status=403)])
    for job in ("outage_sync", "sync_to_public_map"):
        assert main([job, data_dir]) == 1
        assert "1 failed" in capsys.readouterr().err
    assert main(["outage_sync", data_dir, "--no-strict"]) == 0


def test_lists_current_and_superseded_paths_separately(spark, warehouse, capsys):
    for number in range(2):
        warehouse.tables.append("numbers", spark.range(number, number + 1))
    superseded_paths = warehouse.tables.current("numbers").paths
    warehouse.tables.write("numbers", spark.range(2))
    assert main(["unused", warehouse.root]) == 0
    assert capsys.readouterr().out.splitlines() == sorted(superseded_paths)
    assert main(["where", warehouse.root]) == 0
    assert (
        capsys.readouterr().out
        == f"numbers\t{warehouse.tables.current('numbers').paths[0]}\n"
    )

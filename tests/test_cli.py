"""Tests that the CLI runs jobs, forwards their options and reports failed checks."""

import pytest

from tests.helpers import assert_matches_reference_sql, at, to_multiset, create_df
from tierline.cli import main
from tierline.jobs import get_all_jobs
from tierline.plans.marts import dim_customers


def test_every_job_has_a_subcommand_with_help(capsys):
    for name, job in get_all_jobs().items():
        with pytest.raises(SystemExit) as exit_info:
            main([name, "--help"])
        assert exit_info.value.code == 0
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_writes_output_and_fails_if_path_exists(spark, small_book, tmp_path):
    command = ["dim_customers", "--data", small_book, "--output", str(tmp_path / "out")]
    assert main(command) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(command)
    assert_matches_reference_sql(
        dim_customers, spark.read.parquet(command[-1]), small_book
    )


def test_sql_command_reads_previously_written_tables(
    spark, small_book, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path)]
    assert main(["snapshot_reset_baseline", "--data", small_book, *warehouse_args]) == 0
    query = "SELECT 'closed: ' || count(valid_to) FROM snapshots_dim_customers_snapshot"
    assert main(["sql", *warehouse_args, query]) == 0
    assert "closed: 0" in capsys.readouterr().out


def test_forwards_job_options_and_exits_nonzero_on_failed_check(
    spark, small_book, capsys
):
    command = ["tier_change_candidates", "--data", small_book, "--moves"]
    assert main([*command, "Premium:Platinum:1"]) == 0
    assert "Platinum" in capsys.readouterr().out
    assert main([*command, "Platinum:Premium:1"]) == 1
    assert "too few customers" in capsys.readouterr().err


def test_reports_warning_without_failing(spark, awkward_book, capsys):
    command = ["source_freshness", "--data", awkward_book]
    assert main([*command, "--error-hours", "100"]) == 0
    assert "warning: the source was stale" in capsys.readouterr().err
    assert main(command) == 1
    assert "error" in capsys.readouterr().out


def test_snapshot_and_compare_support_arbitrary_dimensions(spark, tmp_path, capsys):
    table_path, sales_path, report_path = (
        str(tmp_path / name) for name in ("history", "sales", "report")
    )
    for run_date, shelf in [("2025-01-01", "Toys"), ("2025-02-01", "Clearance")]:
        source_path = str(tmp_path / run_date)
        create_df(spark, "sku string, shelf string", [("p1", shelf)]).write.parquet(
            source_path
        )
        snapshot_args = [
            "--source",
            source_path,
            "--table",
            table_path,
            "--run-at",
            run_date,
        ]
        assert (
            main(
                ["snapshot", *snapshot_args, "--key", "sku", "--check-columns", "shelf"]
            )
            == 0
        )

    sales_rows = [("p1", at("2025-01-20"), 30), ("p1", at("2025-02-20"), 12)]
    create_df(
        spark, "sku string, sold_at timestamp_ntz, price int", sales_rows
    ).write.parquet(sales_path)
    column_args = [
        "--key",
        "sku",
        "--attribute",
        "shelf",
        "--fact-date",
        "sold_at",
        "--measure",
        "price",
    ]
    assert (
        main(
            [
                "compare",
                "--facts",
                sales_path,
                "--table",
                table_path,
                "--output",
                report_path,
                *column_args,
            ]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(report_path).collect()) == to_multiset(
        [("Toys", 0, 30, 30, 0, 1), ("Clearance", 42, 12, -30, 2, 1)]
    )

    capsys.readouterr()
    assert main(["stale_folders", "--table", table_path]) == 0
    assert len(capsys.readouterr().out.split()) == 1

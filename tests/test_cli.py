from datetime import datetime
from unittest.mock import patch

import pytest

from cartmill import cli
from cartmill.catalog import jobs
from cartmill.sources.shop import open_shop
from tests.support.results import rows_of, collect_values


@pytest.fixture(autouse=True)
def shared_session(spark):
    with patch.object(cli, "build_session", return_value=spark):
        yield


def test_every_job_has_a_subcommand():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_prints_report_to_stdout(small, capsys):
    assert cli.main(["best_selling_products", small, "--count", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "Ball" in stdout and "Lamp" not in stdout


def test_saves_result_as_parquet(spark, small, out):
    assert (
        cli.main(["orders_info", small, "--order-ids", "101", "103", "--save", out])
        == 0
    )
    assert rows_of(spark.read.parquet(out), "status") == [("cancelled",), ("pending",)]


def test_populates_new_store(spark, out):
    count_args = ["--customers", "5", "--products", "3", "--orders", "20"]
    args = [
        "populate_store",
        out,
        "--store-dir",
        out,
        "--as-of",
        "2020-01-01",
        *count_args,
    ]
    assert cli.main(args) == 0
    dates = collect_values(open_shop(spark, out).orders, "order_date")
    assert len(dates) == 20 and datetime(2019, 1, 1) <= dates[0] < dates[-1] < datetime(
        2020, 1, 1
    )


def test_job_error_prints_message_and_returns_nonzero_exit_code(small, capsys):
    assert cli.main(["create_store", small, "--store-dir", small]) == 1
    assert capsys.readouterr().err.endswith("already holds a store\n")


def test_reads_feeds_from_separate_batch_directory(small, make_shop, capsys):
    batch_dir = make_shop(incoming_orders=[(1, "2026-01-05", 4711)])
    assert cli.main(["check_foreign_keys", small, "--batch", batch_dir]) == 0
    assert "4711" in capsys.readouterr().out

"""Tests for CLI options, output and exit codes."""

import json

import pytest

from frostlane.catalog import discover_queries
from frostlane.cli import main
from frostlane.quality.acceptance import CONTROL_TOTALS
from tests.rows import PARENT_ROWS, invoice, shipment


@pytest.fixture(autouse=True)
def shared_session(spark):
    """Make CLI commands reuse the test SparkSession instead of starting their own."""


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == sorted(discover_queries())


def test_report_accepts_parameters_as_options(landing, tmp_path):
    landing_dir = landing(
        **PARENT_ROWS,
        shipments=[shipment(1)],
        invoices=[invoice(1, 1, payment_status="OVERDUE")],
    )
    options = (
        f"--as-of 2026-04-12 --limit none --format json --output {tmp_path}/out".split()
    )
    assert (
        main(["report", "most_overdue_invoices", "--data", landing_dir, *options]) == 0
    )
    [output_file] = (tmp_path / "out").glob("*.json")
    assert json.loads(output_file.read_text())["days_overdue"] == 10


def test_sql_can_query_tables_and_views(awkward, capsys):
    statement = (
        "SELECT count(*) * 1000 FROM vw_invoice_aging JOIN invoices USING (invoice_id)"
    )
    assert main(["sql", statement, "--data", awkward]) == 0
    assert "160000" in capsys.readouterr().out


def test_failed_audit_prints_results_and_exits_nonzero_but_exceptions_exits_zero(
    awkward, empty, store, capsys
):
    assert main(["audit", "--data", awkward, "--store", store.root]) == 1
    assert "DQ15" in capsys.readouterr().out
    assert main(["audit", "--data", empty, "--store", store.root]) == 0
    assert main(["exceptions", "--data", awkward, "--store", store.root]) == 0


def test_accept_uses_custom_control_totals(empty, tmp_path):
    (tmp_path / "totals.json").write_text(json.dumps(dict.fromkeys(CONTROL_TOTALS, 0)))
    assert main(["accept", "--data", empty]) == 1
    assert (
        main(["accept", "--data", empty, "--control-totals", f"{tmp_path}/totals.json"])
        == 0
    )


def test_snapshot_prints_path_and_restores_only_to_non_primary_target(
    empty, store, tmp_path, capsys
):
    assert main(["snapshot", "--data", empty, "--to", f"{tmp_path}/backups"]) == 0
    snapshot_path = capsys.readouterr().out.splitlines()[0].split()[-1]
    assert main(["restore", "--snapshot", snapshot_path, "--target", empty]) == 1
    assert main(["restore", "--snapshot", snapshot_path, "--target", store.root]) == 0


def test_unknown_stream_fails_and_lists_valid_names(empty, store, capsys):
    assert main(["stream", "nonsense", "--data", empty, "--store", store.root]) == 1
    assert "current-status" in capsys.readouterr().err


def test_predict_scores_new_rows_with_saved_model(awkward, store, capsys):
    model_args = ["late_delivery", "--data", awkward, "--store", store.root]
    assert main(["predict", *model_args, "--since", "2026-07-01"]) == 1
    assert main(["train", *model_args]) == 0
    assert main(["predict", *model_args, "--since", "2026-07-01"]) == 0
    stdout = capsys.readouterr().out
    assert "area_under_roc" in stdout and "late_probability" in stdout

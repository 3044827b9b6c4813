"""Tests for data quality gates, individual checks and retrieval of violating rows."""

from pathlib import Path

import pytest

from frostlane import load_tables
from frostlane.catalog import discover_queries, load_reference_sql
from frostlane.errors import SchemaMismatch
from frostlane.model.tables import CUSTOMERS, TABLES_BY_NAME
from frostlane.quality import acceptance, audit, constraints
from frostlane.quality.constraints import ConstraintKind
from tests import rows
from tests.support import collect_multiset, connect_duckdb, values

CHECKS_BY_KIND = {
    ConstraintKind.NOT_NULL: constraints.check_not_null,
    ConstraintKind.PRIMARY_KEY: constraints.check_primary_keys,
    ConstraintKind.UNIQUE: constraints.check_unique,
    ConstraintKind.ROW_RULE: constraints.check_row_rules,
    ConstraintKind.FOREIGN_KEY: constraints.check_foreign_keys,
    ConstraintKind.TYPE_BOUND: constraints.check_type_bounds,
}


def run_reference_sql(landing_dir: str, name: str) -> list[tuple]:
    return connect_duckdb(landing_dir).execute(load_reference_sql()[name]).fetchall()


def run_queries_with_prefix(
    spark, landing_dir: str, prefix: str, *columns: str
) -> list[tuple]:
    summary_names = {"dq_gate", "dq_structural_summary"}
    queries = [
        q
        for name, q in discover_queries().items()
        if name.startswith(prefix) and name not in summary_names
    ]
    return sorted(
        row for query in queries for row in values(query(spark, landing_dir), *columns)
    )


def test_individual_structural_checks_match_audit(spark, awkward):
    results = run_queries_with_prefix(
        spark, awkward, "dq_", "check_id", "issue_count", "result"
    )
    assert results == sorted(run_reference_sql(awkward, "structural_quality_audit"))
    assert sum(count > 0 for _, count, _ in results) >= 14


def test_individual_exception_counts_match_summary(spark, awkward):
    assert run_queries_with_prefix(spark, awkward, "ex_") == sorted(
        run_reference_sql(awkward, "exception_summary")
    )


def test_audit_writes_named_check_results_and_gate_status(tables_of, store):
    audit.structural_quality_audit(
        tables_of(**rows.PARENT_ROWS, shipments=[rows.shipment(1)]), store
    )
    results_df = store.read(audit.RESULTS_TABLE)
    assert len(set(values(results_df, "check_name"))) == 15
    assert sorted(values(results_df.where("result = 'FAIL'"), "check_id")) == [
        "DQ06",
        "DQ07",
        "DQ09",
        "DQ12",
    ]
    assert values(store.read(audit.GATE_TABLE)) == [(15, 4, "FAIL")]


def test_quality_gate_fails_when_check_is_skipped(tables_of):
    tables = tables_of()
    assert values(audit.dq_gate(audit.dq_structural_summary(tables))) == [
        (15, 0, "PASS")
    ]
    assert values(audit.dq_gate(audit.run_checks(tables, *audit.CHECKS[1:]))) == [
        (14, 0, "FAIL")
    ]


@pytest.mark.parametrize("kind", ConstraintKind)
def test_violating_rows_match_reported_counts(spark, awkward, kind):
    tables = load_tables(spark, awkward)
    report_df = CHECKS_BY_KIND[kind](tables).where("violation_count > 0")
    failed_constraints = values(
        report_df, "table_name", "constraint_name", "violation_count"
    )
    assert failed_constraints
    for table, constraint, count in failed_constraints:
        violations_df = constraints.find_violating_rows(
            tables, kind, TABLES_BY_NAME[table], constraint
        )
        assert (violations_df.count(), violations_df.columns) == (
            count,
            TABLES_BY_NAME[table].columns,
        )


def test_null_ids_violate_primary_key_without_counting_as_duplicate_group(tables_of):
    tables = tables_of(customers=[rows.customer(i) for i in (None, None, 1, 1, 2)])
    assert values(constraints.check_primary_keys(tables, [CUSTOMERS])) == [
        ("customers", "customer_id", 1, 4)
    ]
    violations_df = constraints.find_violating_rows(
        tables, ConstraintKind.PRIMARY_KEY, CUSTOMERS, "customer_id"
    )
    assert collect_multiset(violations_df, "customer_id") == {None: 2, 1: 2}


def test_acceptance_rejects_missing_tables_and_schema_mismatches(spark, tmp_path: Path):
    rows.write_file(tmp_path / "customers.parquet", "drivers", [])
    with pytest.raises(
        SchemaMismatch, match=r"customers\.customer_id is missing.*invoices is missing"
    ):
        acceptance.query_acceptance_run(spark, str(tmp_path))

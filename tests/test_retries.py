"""Test that results are unchanged when tasks fail midway and are retried, as on executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from frostlane import Tables, load_tables
from frostlane.catalog import load_reference_sql
from frostlane.jobs.load import warehouse_setup
from frostlane.jobs.retention import telemetry_retention
from frostlane.plans.derivations import assign_reading_sequence
from tests.support import assert_same_table, connect_duckdb

JOBS = {
    "warehouse_setup": warehouse_setup,
    "assign_sequence": lambda tables, _: assign_reading_sequence(tables),
    "telemetry_retention": lambda tables, store: telemetry_retention(
        tables.temperature_readings, store
    ),
}


def inject_first_attempt_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this failure is made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def unreliable(spark, awkward) -> Tables:
    tables = load_tables(spark, awkward)
    return tables.replacing(
        temperature_readings=inject_first_attempt_failure(tables.temperature_readings)
    )


@pytest.mark.parametrize("name", sorted(JOBS))
def test_task_retries_do_not_drop_or_duplicate_rows(unreliable, awkward, store, name):
    result = JOBS[name](unreliable, store).toArrow()
    assert_same_table(result, connect_duckdb(awkward), load_reference_sql()[name])

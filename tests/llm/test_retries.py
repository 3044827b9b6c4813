"""Tests that multi-pass operators return the same rows when tasks fail and are retried."""

import pytest

from frostlane.llm.credentials import redact_secrets
from frostlane.llm.near_duplicates import drop_near_duplicates
from frostlane.llm.packing import pack_documents
from frostlane.llm.suffix_tree import fit_suffix_tree
from tests.support import collect_multiset
from tests.test_retries import inject_first_attempt_failure

OPERATORS = {
    "near_duplicates": drop_near_duplicates,
    "secrets": redact_secrets,
    "packing": pack_documents,
    "suffix_tree": lambda docs_df: fit_suffix_tree(docs_df).transitions,
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_task_retries_do_not_drop_or_duplicate_rows(spark, data_dir, name):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    assert collect_multiset(
        OPERATORS[name](inject_first_attempt_failure(docs_df))
    ) == collect_multiset(OPERATORS[name](docs_df))

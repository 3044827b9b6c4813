"""End-to-end tests for the corpus CLI commands."""

import pytest

from frostlane.llm import cli, urls, warc
from tests.support import collect_multiset


@pytest.fixture
def command(spark, sample, tmp_path):
    def run(*args: str, output: str) -> int:
        return cli.main([*args, "--corpus", sample, "--output", str(tmp_path / output)])

    return run


def test_train_then_apply_matches_url_filter_query(spark, sample, command, tmp_path):
    assert command("train", "urls", output="model") == 0
    assert command("apply", str(tmp_path / "model"), output="verdicts") == 0
    result = spark.read.parquet(str(tmp_path / "verdicts"))
    assert collect_multiset(result) == collect_multiset(
        urls.query_url_filter(spark, sample)
    )


def test_run_writes_full_operator_output(spark, sample, command, tmp_path):
    assert command("run", "exposure", output="exposure") == 0
    items = spark.read.parquet(f"{sample}/benchmark.parquet")
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "exposure")), "item_id"
    ) == collect_multiset(items, "item_id")


def test_archive_does_not_overwrite_existing_output(
    spark, sample, command, tmp_path, capsys
):
    assert [command("archive", output="crawl") for _ in range(2)] == [0, 1]
    assert "already holds an archive" in capsys.readouterr().err
    pages = spark.read.parquet(f"{sample}/pages.parquet")
    assert collect_multiset(
        warc.read_warc(spark, str(tmp_path / "crawl")), "page_id"
    ) == collect_multiset(pages, "page_id")

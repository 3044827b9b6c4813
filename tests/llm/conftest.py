"""Small corpus fixtures. All texts, addresses and credentials in these tests are synthetic."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.texts import EDGE_CASE_ROWS

# Names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = (
    "row",
    "digest",
    "matches",
    "candidates",
    "owner",
    "failures",
    "identity",
    "copy",
    "kept",
    "score",
    "spans",
    "length",
    "offset",
    "key",
    "host",
    "payload",
    "a.b",
)


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[str, Iterable[tuple]], DataFrame]:
    def create_dataframe(ddl: str, rows: Iterable[tuple]) -> DataFrame:
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows]
        return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)

    return create_dataframe


@pytest.fixture(scope="session")
def corpus(table) -> Callable[[Iterable[str | None]], DataFrame]:
    """Return a factory that builds a documents DataFrame, using each text's index as its ID."""
    return lambda texts: table("doc_id long, text string", enumerate(texts))


@pytest.fixture(scope="session")
def odd(table) -> DataFrame:
    """Return edge-case rows with null metadata and names that collide with operator columns."""
    nulls = dict.fromkeys(["lang", "source"], F.lit(None).cast("string"))
    metadata = {**nulls, "n_chars": F.lit(None).cast("long")}
    clashing = dict.fromkeys(CLASHING_COLUMNS, F.lit("x"))
    return table("doc_id long, text string", EDGE_CASE_ROWS).withColumns(
        metadata | clashing
    )


@pytest.fixture(scope="session")
def documents(spark: SparkSession, sample: str) -> DataFrame:
    return spark.read.parquet(f"{sample}/documents.parquet")

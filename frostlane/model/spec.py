"""Classes and helpers for declaring table schemas and constraints.

Parquet does not enforce constraints, so they are declared as metadata. Validation, loads and
deletes all read the same definitions and work for any table declared this way.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import DataType, StringType, StructField, StructType


class GeneratedDefault(Enum):
    """A default value that is generated at load time."""

    LOAD_TIME = "load time"


class OnDelete(Enum):
    """The referential action applied to child rows when their parent row is deleted."""

    RESTRICT = "restrict"
    SET_NULL = "set null"
    CASCADE = "cascade"


@dataclass(frozen=True)
class Field:
    """A column definition. `default` applies only when the input omits the column entirely."""

    name: str
    type: DataType
    required: bool = True
    max_length: int | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must match a primary key in `parent`."""

    name: str
    column: str
    parent: "Table"
    on_delete: OnDelete


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first field is the primary key.

    `unique_keys` maps constraint names to columns; a key containing a null never conflicts.
    `rules` maps check constraint names to SQL conditions; only a false result is a violation.
    """

    name: str
    fields: tuple[Field, ...]
    unique_keys: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def id(self) -> str:
        """The name of the primary key column."""
        return self.fields[0].name

    @property
    def keys(self) -> dict[str, tuple[str, ...]]:
        """The primary key and the unique keys, by constraint name."""
        return {self.id: (self.id,), **self.unique_keys}

    @property
    def columns(self) -> list[str]:
        """The column names in declared order."""
        return [column.name for column in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. All fields are nullable so invalid rows can be read and reported."""
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )


def text(
    name: str, max_length: int | None, required: bool = True, default: object = None
) -> Field:
    """Define a string column of at most `max_length` characters."""
    return Field(name, StringType(), required, max_length, default)


def one_of(column: str, allowed_values: Iterable[str]) -> str:
    """Build a SQL condition that restricts a column to the allowed values."""
    return f"{column} IN ({', '.join(map(quoted, allowed_values))})"


def quoted(value: str) -> str:
    """Escape and quote `value` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

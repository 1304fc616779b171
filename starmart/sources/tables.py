"""Interfaces for the sources and sinks that jobs use."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.columns import lowercase_names


class Tables(Protocol):
    """Read access to tables by name: an extract, a schema, a database or a dict of DataFrames."""

    def __getitem__(self, table: str) -> DataFrame:
        """Return the table as a DataFrame."""


class Store(Tables, Protocol):
    """Read and write access to tables: a catalog schema or a database."""

    spark: SparkSession

    def create_table(self, table: str, schema_ddl: str) -> None:
        """Create an empty table if it does not exist."""

    def materialize_table(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as a table, replacing any existing data and definition."""

    def truncate_load(self, table: str, df: DataFrame) -> None:
        """Overwrite an existing table, matching columns by name and keeping its definition."""


def align_by_name(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Reorder and cast columns to match ``target_schema``, filling missing ones with nulls.

    Columns absent from the target raise an error, since loading would silently drop them.
    """
    source_cols = lowercase_names(df.columns)
    if extra_cols := source_cols - lowercase_names(target_schema.names):
        raise ValueError(
            f"The target table lacks the columns {', '.join(sorted(extra_cols))}."
        )
    missing_cols = {
        name: F.lit(None)
        for name in target_schema.names
        if name.lower() not in source_cols
    }
    return df.withColumns(missing_cols).to(target_schema)

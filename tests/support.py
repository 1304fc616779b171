"""Test helpers for building small DataFrames and comparing them with expected rows or SQL results."""

import math
import os
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sources.schemas import SCHEMAS


def data_folder(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def jan(day: int) -> date:
    """Return the given day of January 2024. January 1 is a Monday."""
    return date(2024, 1, day)


def make_df(ddl_or_table: str, *rows: object) -> DataFrame:
    """Create a DataFrame from tuples or scalars, given a DDL schema or a table name in ``SCHEMAS``."""
    schema = StructType.fromDDL(SCHEMAS.get(ddl_or_table, ddl_or_table))
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(StructType.fromDDL(SCHEMAS[table]), rows), path)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra task that fails at execution time, not during planning."""
    failing_df = df.sparkSession.range(1).where(
        F.assert_true(F.col("id") > 0, "broken task").isNull()
    )
    return df.unionByName(failing_df.select(), allowMissingColumns=True)


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the number of rows written by each shuffle, in descending order."""

    def iter_shuffle_counts(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_type.endswith("QueryStageExec"):
            yield from iter_shuffle_counts(node.plan())
        for i in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(i))

    get_final_plan(df)
    return sorted(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan()),
        reverse=True,
    )


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("\n+- == Initial Plan ==")[0]


def rows_of(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, ignoring floating-point rounding noise in the sort order."""
    tuples = map(_row_to_tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(tuples, key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Null-safe, with a float tolerance."""
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(sql: str, folder: str) -> duckdb.DuckDBPyConnection:
    """Run DuckDB SQL against the Parquet tables in ``folder``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.execute(sql)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same columns and rows as ``sql`` run on the tables in ``folder``."""
    expected = run_sql(sql, folder)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows_equal(df, expected.fetchall())


def _to_arrow_table(schema: StructType, rows: Iterable[object]) -> pa.Table:
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(schema.names, row, strict=True)) for row in tuples]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _row_to_tuple(row: tuple) -> tuple:
    return tuple(
        _row_to_tuple(value) if isinstance(value, tuple) else value for value in row
    )


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


def _sort_key(row: tuple) -> tuple:
    exact_key = tuple(
        "float" if isinstance(value, float) else repr(value) for value in row
    )
    return exact_key, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )

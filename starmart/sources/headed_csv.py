"""CSV files with a header row, such as manually maintained lists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.columns import lowercase_names, quoted
from starmart.sources.tables import Store

# Quotes are escaped by doubling them, backslashes are literal, and a file with a mismatched header
# is rejected instead of being read by position.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def read_headed_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files, inferring the schema from all rows with ``column_types`` as overrides.

    Overrides apply at parse time, so a code such as ``007`` keeps its leading zeros. Empty fields
    are null. With ``multiline``, values may contain line breaks, which limits each file to one
    task; without it, large files are split.
    """
    options = {**_CSV_OPTIONS, "multiLine": multiline}
    inferred_schema = spark.read.csv(path, inferSchema=True, **options).schema
    overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }
    if missing_columns := overrides.keys() - lowercase_names(inferred_schema.names):
        raise ValueError(
            f"The header lacks the columns {', '.join(sorted(missing_columns))}."
        )
    schema_ddl = ", ".join(
        f"{quoted(field.name)} {overrides.get(field.name.lower(), field.dataType.simpleString())}"
        for field in inferred_schema
    )
    return spark.read.csv(path, schema=schema_ddl, **options)


def load_headed_csv(
    path: str,
    target: Store,
    table: str,
    column_types: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> None:
    """Overwrite a table with the contents of CSV files, read using ``read_headed_csv``."""
    target.materialize_table(
        table, read_headed_csv(target.spark, path, column_types, multiline)
    )

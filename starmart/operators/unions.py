"""Union operators for tables with different schemas."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starmart.functions.columns import Expression, as_column, lowercase_names, named


def union_all(tables: Sequence[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name.

    Unions form a balanced tree, because chaining them one at a time takes quadratic time to analyse.
    """
    if not tables:
        raise ValueError("There are no tables to stack.")
    if len(tables) == 1:
        return tables[0]
    middle = len(tables) // 2
    return union_all(tables[:middle]).unionByName(union_all(tables[middle:]))


def union_tables(
    tables: Mapping[str, DataFrame],
    column_types: Mapping[str, str] | None = None,
    include: Iterable[str] = (),
    exclude: Iterable[str] = (),
    source_column: str | None = "source_relation",
    where: Expression = True,
) -> DataFrame:
    """Union named tables by column name, filling missing columns with null.

    Column names are case-insensitive. Each column keeps the position, casing and type of its first
    occurrence, unless ``column_types`` overrides the type. ``where`` filters each table before
    projection. ``source_column``, unless ``None``, is prepended and holds the source table name.
    """
    fields = _merge_schema_fields(
        tables.values(), lowercase_names(include), lowercase_names(exclude)
    )
    overrides = {
        name.lower(): data_type for name, data_type in (column_types or {}).items()
    }

    def align_schema(source: str, df: DataFrame) -> DataFrame:
        input_cols = {name.lower(): named(name) for name in df.columns}
        lineage_cols = (
            [] if source_column is None else [F.lit(source).alias(source_column)]
        )
        columns = [
            input_cols.get(key, F.lit(None))
            .cast(overrides.get(key, field.dataType))
            .alias(field.name)
            for key, field in fields.items()
        ]
        return df.where(as_column(where)).select(*lineage_cols, *columns)

    return union_all([align_schema(source, df) for source, df in tables.items()])


def _merge_schema_fields(
    tables: Iterable[DataFrame], include: set[str], exclude: set[str]
) -> dict[str, StructField]:
    if include and exclude:
        raise ValueError("Give columns to include or to exclude, not both.")
    fields: dict[str, StructField] = {}
    for df in tables:
        for field in df.schema:
            fields.setdefault(field.name.lower(), field)
    selected_names = include or fields.keys() - exclude
    if not selected_names & fields.keys():
        raise ValueError("No column is left to stack.")
    return {key: field for key, field in fields.items() if key in selected_names}

"""Row-level cleaning of extracted tables. None of these transformations causes a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from starmart.functions import whole_number
from starmart.functions.columns import lowercase_names, as_name_list, named

# Characters that break delimited files: line feed, carriage return, pipe, double quote, backtick.
UNSAFE_CHARACTERS = '\n\r|"`'


def require_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in as_name_list(keys):
        df = df.where(named(key).isNotNull())
    return df


def sanitize_strings(df: DataFrame) -> DataFrame:
    """Replace unsafe characters with spaces and nulls with empty strings in all string columns."""
    pattern = F.lit(f"[{UNSAFE_CHARACTERS}]")
    space = F.lit(" ")
    cleaned = {
        name: F.regexp_replace(named(name), pattern, space)
        for name in _get_string_columns(df)
    }
    return df.withColumns(cleaned).fillna("")


def empty_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace empty strings with null in ``columns`` (default: all). Values are not trimmed."""
    target_cols = lowercase_names(df.columns if columns is None else columns)
    if missing_cols := target_cols - lowercase_names(df.columns):
        raise ValueError(f"No such columns: {', '.join(sorted(missing_cols))}.")
    names = [name for name in _get_string_columns(df) if name.lower() in target_cols]
    return df.withColumns({name: F.nullif(named(name), F.lit("")) for name in names})


def cast_nullable_int(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast key columns that were stored as floats to allow missing values back to ``bigint``.

    Null and NaN become null. Fractional or out-of-range values fail the job instead of silently
    becoming a different key.
    """
    return df.withColumns(
        {name: _as_bigint(df, name) for name in as_name_list(columns)}
    )


def _get_string_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def _as_bigint(df: DataFrame, name: str) -> Column:
    value = named(name)
    if isinstance(df.schema[name].dataType, IntegralType):
        return value.cast("bigint")
    error_message = F.concat(
        F.lit(f"{name} is not a 64-bit integer: "), value.cast("string")
    )
    is_present = value.isNotNull() & ~F.isnan(value)
    return F.when(
        is_present, F.coalesce(whole_number(value), F.raise_error(error_message))
    )

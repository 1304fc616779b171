"""Column selection and renaming."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import lowercase_names, as_name_list, quoted


def project(
    df: DataFrame, columns: Iterable[str], sources: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns`` in order, using ``sources`` to map output names to source columns.

    One source column may feed several outputs, as when a natural key is also the dimension key.
    """
    aliases = [
        ((sources or {}).get(name, name), name) for name in as_name_list(columns)
    ]
    return df.selectExpr(
        *(f"{quoted(source)} AS {quoted(name)}" for source, name in aliases)
    )


def columns_except(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the column names not in ``exclude`` (case-insensitive). Unknown names are ignored."""
    excluded_names = lowercase_names(exclude)
    return [name for name in df.columns if name.lower() not in excluded_names]


def columns_of(
    df: DataFrame,
    exclude: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
    relation_alias: str | None = None,
) -> list[Column]:
    """Return all columns not in ``exclude``, aliased with ``prefix`` and ``suffix``.

    ``relation_alias`` restricts them to one side of a join, as named by ``DataFrame.alias``.
    """
    qualifier = f"{quoted(relation_alias)}." if relation_alias else ""
    names = columns_except(df.select(f"{qualifier}*"), exclude)
    return [
        F.col(qualifier + quoted(name)).alias(prefix + name + suffix) for name in names
    ]


def select_except(
    df: DataFrame,
    exclude: Iterable[str] = (),
    prefix: str = "",
    suffix: str = "",
    relation_alias: str | None = None,
) -> DataFrame:
    """Select the columns returned by ``columns_of``."""
    return df.select(*columns_of(df, exclude, prefix, suffix, relation_alias))

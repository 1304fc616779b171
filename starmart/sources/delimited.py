"""The bulk-load format: headerless, pipe-delimited UTF-8 lines with backtick quoting.

An empty field is null, and nothing is trimmed or escaped. Spark's CSV reader accepts stray quotes
and padded numbers, which a strict load must reject, so lines are split and validated with column
expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from starmart.files import Location
from starmart.functions.columns import named, quoted, sql_string_literal
from starmart.operators import lookup, sanitize_strings
from starmart.scratch import pin
from starmart.sources.tables import Store

_FIELD = "(`[^`]*`|[^`|]*)"
_CONTENT_AND_PIPE = r"`?((?<=`)[^`]*|[^`|]*)`?\|"
_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Gzip is not splittable, so cap the file size to limit how much a single task has to read.
_LINES_PER_GZIP_FILE = 500_000

# Required text format for each data type.
_TYPE_PATTERNS = (
    (IntegralType, "-?[0-9]+"),
    (FractionalType, r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"),
    (BooleanType, "true|false"),
    (DateType, _DAY),
    (
        TimestampNTZType | TimestampType,
        _DAY + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
    ),
)


class BulkLoadError(ValueError):
    """Raised when a file contains a line that does not match the target schema."""


def export_delimited(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Sanitize the strings in ``df`` and write it to ``folder``, overwriting a previous export."""
    write_delimited(sanitize_strings(df), folder, gzip)


def write_delimited(df: DataFrame, folder: str, gzip: bool = False) -> None:
    """Write ``df`` without sanitizing it. Fails if a string contains a line break or a backtick.

    Refuses to overwrite a directory that contains anything other than a previous export. With
    ``gzip`` the files are compressed; this module's readers accept both plain and gzipped files.
    """
    Location(df.sparkSession, folder).require_only_output("part-*.txt", "part-*.txt.gz")
    fields = [
        _format_field_sql(column, opens_line=i == 0)
        for i, column in enumerate(df.schema)
    ]
    writer = df.selectExpr(f"concat_ws('|', {', '.join(fields)})").write.mode(
        "overwrite"
    )
    if gzip:
        writer = writer.options(
            compression="gzip", maxRecordsPerFile=_LINES_PER_GZIP_FILE
        )
    writer.text(folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as rows of ``file_name``, ``line_number`` and ``line_text``.

    Large files are split into blocks and read in parallel. Line numbers are derived from per-block
    line counts, which avoids sorting a file or moving it into a single partition.
    """
    raw_lines = spark.read.text(folder).select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines = pin(raw_lines, "lines")
    keys = ["file_name", "file_block_start"]
    blocks = lines.groupBy(*keys).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    with_offsets = lookup(lines, blocks, keys, {"shift": running_count - F.col("last")})
    return with_offsets.selectExpr(
        "file_name", "position + shift AS line_number", "line_text"
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` by position, adding the typed ``schema`` columns and a ``reason``.

    ``reason`` is null for a valid line, ``'shape'`` for a wrong field count or a misplaced
    backtick, and otherwise the name of the first column whose field is invalid. Parsed values are
    only meaningful for valid lines.
    """
    fields = F.col("_fields")
    reason = F.when(~F.array_size(fields).eqNullSafe(len(schema)), "shape")
    typed_columns = []
    for position, column in enumerate(schema):
        field = F.expr(f"nullif(get(_fields, {position}), '')")
        typed_columns.append(field.try_cast(column.dataType).alias(column.name))
        if not isinstance(column.dataType, StringType):
            reason = reason.when(
                field.isNotNull() & ~_is_valid(field, column), column.name
            )

    # The explode blocks predicate pushdown of filters on reason, so each line is split only once.
    split_df = lines.withColumn(
        "_fields", F.explode(F.array(_split_line(F.col("line_text"), len(schema))))
    )
    return split_df.select(
        *map(named, lines.columns), *typed_columns, reason.alias("reason")
    )


def read_delimited(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all files in ``folder`` as typed rows, eagerly validating every line."""
    lines = spark.read.text(folder).select(
        F.col("value").alias("line_text"), F.col("_metadata.file_path").alias("_file")
    )
    parsed = parse_lines(lines, schema)
    invalid_lines = parsed.where(F.col("reason").isNotNull())
    error_message = F.concat_ws(": bad ", "_file", "reason")
    invalid_count, example = invalid_lines.agg(
        F.count("*"), F.min(error_message)
    ).first()
    if invalid_count:
        raise BulkLoadError(
            f"{invalid_count} bad line(s) in {folder}, for example in {example}."
        )
    return parsed.select(*map(named, schema.names))


def bulk_load(folder: str, target: Store, table: str) -> None:
    """Truncate and load an existing table from the files, mapping fields to columns by position.

    Any invalid line aborts the load and leaves the table unchanged.
    """
    target.truncate_load(
        table, read_delimited(target.spark, folder, target[table].schema)
    )


def _format_field_sql(column: StructField, opens_line: bool) -> str:
    """Build the SQL expression that serializes a column as a delimited field."""
    value = quoted(column.name)
    if isinstance(column.dataType, StringType):
        error_message = sql_string_literal(
            f"{column.name} holds a line break or a backtick."
        )
        # Readers strip a byte-order mark (BOM) at the start of a file unless it is quoted.
        value = rf"""CASE
            WHEN contains({value}, '\n') OR contains({value}, '\r') OR contains({value}, '`')
                THEN raise_error({error_message})
            WHEN contains({value}, '|') OR ({opens_line} AND startswith({value}, '\uFEFF'))
                THEN concat('`', {value}, '`')
            ELSE {value} END"""
    elif isinstance(column.dataType, DoubleType | FloatType):
        value = f"if(isnan({value}), NULL, {value})"
    return f"coalesce(string({value}), '')"


def _split_line(line: Column, field_count: int) -> Column:
    """Split a line into unquoted fields, or return null if a backtick is misplaced."""
    is_well_formed = line.rlike(rf"\A{_FIELD}(\|{_FIELD}){{{field_count - 1}}}\z")
    fields = F.regexp_extract_all(F.concat(line, F.lit("|")), F.lit(_CONTENT_AND_PIPE))
    return F.when(~line.contains("`"), F.split(line, r"\|")).when(
        is_well_formed, fields
    )


def _is_valid(field: Column, column: StructField) -> Column:
    """Check that a field matches the format of the column's type and can be cast to it."""
    for data_type, pattern in _TYPE_PATTERNS:
        if isinstance(column.dataType, data_type):
            matches_pattern = field.rlike(rf"\A(?:{pattern})\z")
            return matches_pattern & field.try_cast(column.dataType).isNotNull()
    raise TypeError(f"Delimited files cannot hold {column.simpleString()}.")

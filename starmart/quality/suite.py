"""Configurable data quality suites that produce a single audit report."""

import logging
import re
import tomllib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from importlib import resources
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import union_all
from starmart.quality import comparisons, groups, rows, sequences
from starmart.scratch import pin
from starmart.sources import Tables

log = logging.getLogger(__name__)

RULES = {
    rule.__name__: rule
    for rule in (
        rows.accepted_range,
        rows.expression_is_true,
        rows.not_empty_string,
        rows.not_null,
        groups.accepted_values,
        groups.at_least_one,
        groups.not_accepted_values,
        groups.not_constant,
        groups.not_null_proportion,
        groups.recency,
        groups.unique,
        groups.unique_combination,
        comparisons.cardinality_equality,
        comparisons.equal_rowcount,
        comparisons.equality,
        comparisons.fewer_rows_than,
        comparisons.relationships,
        comparisons.relationships_where,
        sequences.mutually_exclusive_ranges,
        sequences.sequential_values,
    )
}

_ROW_CONDITIONS = {
    "accepted_range": rows.is_out_of_range,
    "expression_is_true": rows.is_false,
    "not_empty_string": rows.is_empty,
    "not_null": rows.is_null,
}

# Rules whose failure count is not their result row count. For equality, the number of differing
# rows plus the absolute difference between the two sides equals twice the larger side.
_FAILURE_COUNT_EXPRESSIONS = {
    "equal_rowcount": "sum(diff_count)",
    "fewer_rows_than": "sum(row_count_delta)",
    "equality": (
        "2 * greatest(count_if(which_diff = 'a_minus_b'), count_if(which_diff = 'b_minus_a'))"
    ),
}

_TABLE_ARGUMENTS = ("to", "compare")

# SQLSTATE classes for errors caused by a query or its data: cardinality, data, syntax, user-raised.
_CHECK_ERROR_SQLSTATE_CLASSES = ("21", "22", "42", "P0")
_SQLSTATE_PATTERN = re.compile(r"SQLSTATE: (\w{5})")
# Missing or unreadable files also report one of these classes, but are storage errors.
_STORAGE_ERROR_PATTERN = re.compile(r"\[(PATH_NOT_FOUND|FAILED_READ_FILE)")


@dataclass(frozen=True)
class Check:
    """A rule and its ``arguments``, applied to the rows of ``table`` that match ``where``.

    ``error_if`` and ``warn_if`` are SQL conditions on the failure count. A check with severity
    ``"warn"`` can warn but never fail. The ``to`` and ``compare`` arguments are table names.
    """

    name: str
    table: str
    rule: str
    arguments: Mapping[str, Any] = field(default_factory=dict)
    where: str = "true"
    severity: str = "error"
    warn_if: str = "> 0"
    error_if: str = "> 0"

    def __post_init__(self) -> None:
        if self.rule not in RULES:
            raise ValueError(f"Check {self.name} has the unknown rule {self.rule!r}.")
        if self.severity not in ("error", "warn"):
            raise ValueError(
                f"The severity of check {self.name} must be 'error' or 'warn'."
            )

    def result(self, tables: Tables) -> DataFrame:
        """Apply the rule and return its result rows."""
        arguments = {
            name: tables[value] if name in _TABLE_ARGUMENTS else value
            for name, value in self.arguments.items()
        }
        return RULES[self.rule](tables[self.table].where(self.where), **arguments)


def read_checks(toml_text: str) -> list[Check]:
    """Parse TOML ``[[check]]`` entries. Keys that are not ``Check`` fields become rule arguments."""
    field_names = {check_field.name for check_field in fields(Check)}
    return [
        Check(
            **{key: value for key, value in entry.items() if key in field_names},
            arguments={
                key: value for key, value in entry.items() if key not in field_names
            },
        )
        for entry in tomllib.loads(toml_text)["check"]
    ]


def packaged_checks(suite: str) -> list[Check]:
    """Load a suite bundled with the library: ``"source"`` or ``"star"``."""
    return read_checks(
        resources.files(__package__).joinpath(f"{suite}_checks.toml").read_text()
    )


def failure_count(rule: str) -> Column:
    """Return the aggregate expression that computes ``failures`` from a rule's result."""
    return F.coalesce(
        F.expr(_FAILURE_COUNT_EXPRESSIONS.get(rule, "count(*)")), F.lit(0)
    ).alias("failures")


def check_report(
    spark: SparkSession, tables: Tables, checks: Sequence[Check]
) -> DataFrame:
    """Run the checks and return one row per check with its ``failures`` and ``status``.

    The status is 'pass', 'warn' or 'fail'. All checks run as one query, and row-level checks on the
    same table share a scan. If the query raises, the checks are bisected to isolate the cause;
    those that raise get the status 'error' and the rest still run. Errors unrelated to a check's
    definition or data, such as a cancelled job or a storage failure, are re-raised.
    """
    if not checks:
        raise ValueError("There are no checks to run.")
    try:
        return pin(_build_report(tables, checks), "check-report")
    except (
        PySparkException,
        Py4JJavaError,
        LookupError,
        TypeError,
        ValueError,
    ) as error:
        if not _is_check_error(error):
            raise
        if len(checks) == 1:
            log.error("Check %s could not run: %s", checks[0].name, error)
            error_struct = _check_result_struct(
                checks[0], F.lit(None).cast("bigint"), F.lit("error")
            )
            return spark.range(1).select(F.inline(F.array(error_struct)))
    halves = checks[: len(checks) // 2], checks[len(checks) // 2 :]
    return union_all([check_report(spark, tables, half) for half in halves])


def _is_check_error(error: Exception) -> bool:
    if _STORAGE_ERROR_PATTERN.search(message := str(error)):
        return False
    has_check_sqlstate = any(
        state.startswith(_CHECK_ERROR_SQLSTATE_CLASSES)
        for state in _SQLSTATE_PATTERN.findall(message)
    )
    return has_check_sqlstate or isinstance(
        error, AnalysisException | LookupError | TypeError | ValueError
    )


def _build_report(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    row_checks_by_table = defaultdict(list)
    report_dfs = []
    for check in checks:
        if check.rule in _ROW_CONDITIONS:
            row_checks_by_table[check.table].append(check)
        else:
            report_dfs.append(
                _aggregate_check_results(
                    check.result(tables), [check], [failure_count(check.rule)]
                )
            )
    for table, row_checks in row_checks_by_table.items():
        failure_predicates = [
            F.when(F.expr(c.where), _ROW_CONDITIONS[c.rule](**c.arguments))
            for c in row_checks
        ]
        report_dfs.append(
            _aggregate_check_results(
                tables[table],
                row_checks,
                [F.count_if(predicate) for predicate in failure_predicates],
            )
        )
    return union_all(report_dfs)


def _aggregate_check_results(
    df: DataFrame, checks: Sequence[Check], failure_counts: Sequence[Column]
) -> DataFrame:
    """Evaluate the ``failure_counts`` aggregates over ``df`` and return one report row per check."""
    totals_df = df.agg(
        *(count.alias(f"failures_{i}") for i, count in enumerate(failure_counts))
    )
    result_structs = [
        _check_result_struct(check, F.col(name), _status_column(check, name))
        for check, name in zip(checks, totals_df.columns)
    ]
    return totals_df.select(F.inline(F.array(*result_structs)))


def _status_column(check: Check, failures_column: str) -> Column:
    should_fail = F.expr(f"{failures_column} {check.error_if}") & (
        check.severity == "error"
    )
    should_warn = F.expr(f"{failures_column} {check.warn_if}")
    return F.when(should_fail, "fail").when(should_warn, "warn").otherwise("pass")


def _check_result_struct(check: Check, failures: Column, status: Column) -> Column:
    column = check.arguments.get("column")
    return F.struct(
        F.lit(check.name).alias("check_name"),
        F.lit(check.table).alias("table_name"),
        F.lit(column if isinstance(column, str) else None)
        .cast("string")
        .alias("column_name"),
        F.lit(check.rule).alias("rule"),
        F.lit(check.severity).alias("severity"),
        failures.alias("failures"),
        status.alias("status"),
    )

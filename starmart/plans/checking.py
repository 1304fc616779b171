"""Job that runs a data quality suite and writes the results to the warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.functions import slugify_name
from starmart.parallel import parallel_map
from starmart.quality import Check, check_report
from starmart.sources import Store, Tables


def run_suite(
    tables: Tables,
    checks: Sequence[Check],
    target: Store,
    name: str,
    store_failures: bool = False,
) -> DataFrame:
    """Run the checks, overwrite the table ``name`` with the report, and return the report.

    With ``store_failures``, each check's result rows overwrite ``<name>_<check>``. This includes
    passing checks, so that stale failures from earlier runs are cleared.
    """
    target.materialize_table(name, check_report(target.spark, tables, checks))
    report_df = target[name]

    def write_check_result(check: Check) -> None:
        target.materialize_table(
            slugify_name(f"{name}_{check.name}"), check.result(tables)
        )

    if store_failures:
        errored_checks = {
            row.check_name for row in report_df.collect() if row.status == "error"
        }
        parallel_map(
            target.spark,
            write_check_result,
            [check for check in checks if check.name not in errored_checks],
        )
    return report_df

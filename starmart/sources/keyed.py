"""Tables that support versioned upserts by key."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starmart.functions.columns import named, quoted
from starmart.sources.tables import align_by_name
from starmart.sources.versions import ChangeLog
from starmart.sources.warehouse import Schema


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which the latest version of a key replaces its other rows.

    Versions are ordered by the ``version`` columns, and a base row without them is older than any
    change. They are stored even if the table does not expose them, so a late-arriving change never
    overwrites a newer one. The ``least`` columns instead keep their minimum across all versions.

    A merge only writes to the change log, which is applied at read time. Use ``compact`` to merge
    a large log into the base rows. A full load discards the log.
    """

    schema: Schema
    name: str
    key: str
    version: Sequence[str]
    least: Sequence[str] = ()

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.schema.materialize_table(self.name, df)

    def read(self) -> DataFrame:
        """Return the current rows, with all logged changes applied."""
        return self.schema[self.name]

    def merge(self, changes: DataFrame) -> None:
        """Upsert ``changes``, skipping null keys. A missing table is created with their schema.

        Merges are idempotent and order-independent, so an interrupted merge is safe to retry.
        """
        self.schema.create_table(self.name, changes.schema.toNullable().toDDL())
        table_schema = self.read().schema
        hidden_fields = [
            changes.schema[name]
            for name in self.version
            if name not in table_schema.names
        ]
        log_schema = StructType([*table_schema, *hidden_fields]).toNullable()
        valid_df = align_by_name(changes, log_schema).where(named(self.key).isNotNull())
        latest_df = valid_df.sparkSession.sql(
            self._newest("{rows}", log_schema.names), rows=valid_df
        )
        log = ChangeLog(
            log_schema.toDDL(), self._applied(table_schema.names, table_schema.names)
        )
        self.schema.log_changes(self.name, log, latest_df, uuid.uuid4().hex)

    def compact(self) -> None:
        """Rewrite the table with its current rows and their versions, and reset the change log."""
        current_version = self.schema.version(self.name)
        if not (log := current_version and current_version.change_log()):
            return
        spark = self.schema.spark
        base_df = self.schema.stored_rows(self.name)
        changes = self.schema.logged_changes(self.name)
        ctes = "WITH stored AS (TABLE {stored}), changes AS (TABLE {changes}) "
        query = ctes + self._applied(base_df.columns, changes.columns)
        merged_df = spark.sql(
            query, stored=align_by_name(base_df, changes.schema), changes=changes
        )
        empty_log = ChangeLog(
            log.columns, self._applied(changes.columns, self.read().columns)
        )
        self.schema.materialize_table(self.name, merged_df, log=empty_log)

    def _applied(
        self, base_columns: Sequence[str], output_columns: Sequence[str]
    ) -> str:
        """Build SQL that applies ``changes`` to ``stored`` and selects ``output_columns``."""
        key = quoted(self.key)
        source_sql = "changes"
        if set(self.version) <= set(base_columns):
            columns = _column_list_sql(base_columns)
            source_sql = (
                f"(SELECT {columns} FROM changes UNION ALL"
                f" SELECT {columns} FROM stored SEMI JOIN changes USING ({key}))"
            )
        unchanged_sql = f"SELECT {_column_list_sql(output_columns)} FROM stored ANTI JOIN changes USING ({key})"
        return f"{unchanged_sql} UNION ALL {self._newest(source_sql, output_columns)}"

    def _newest(self, source_sql: str, output_columns: Sequence[str]) -> str:
        """Build SQL for the latest row per key. Map-side aggregation limits shuffle skew."""
        latest_row = f"max_by(struct({_column_list_sql(output_columns)}), struct({_column_list_sql(self.version)}))"
        select_exprs = (
            (f"min({column})" if name in self.least else f"{latest_row}.{column}")
            + f" AS {column}"
            for name, column in zip(output_columns, map(quoted, output_columns))
        )
        return f"SELECT {', '.join(select_exprs)} FROM {source_sql} GROUP BY {quoted(self.key)}"


def _column_list_sql(names: Sequence[str]) -> str:
    return ", ".join(map(quoted, names))

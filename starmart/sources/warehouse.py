"""Parquet-backed catalog schemas and the warehouse that groups them into layers."""

import atexit
import hashlib
import math
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.files import Location
from starmart.functions.columns import quoted, sql_string_literal
from starmart.scratch import scratch_folder
from starmart.session import temporary_setting
from starmart.sizes import input_megabytes
from starmart.sources.tables import align_by_name
from starmart.sources.versions import SLOT_FILE_PATTERNS, SLOTS, ChangeLog, Version

# A table with a change log is a view over two backing tables with these suffixes.
PART_SUFFIXES = _STORED, _CHANGES = "__stored", "__changes"

# A task can write this many partitions concurrently without sorting. Each open file buffers its
# current row group and its dictionaries in memory, so those are kept small.
_MAX_OPEN_FILES = 64
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 4 * 2**20,
    "parquet.dictionary.page.size": 64 * 2**10,
}
_INPUT_MEGABYTES_PER_WRITER = 128


class Schema:
    """A catalog schema, created if missing, that stores each table in a folder under ``location``.

    A table stays readable until its replacement is committed, even if the write fails. Storage
    is the source of truth: a table missing from the catalog, for example after a restart
    without a metastore, is re-registered from its stored metadata on first use.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location = location and Location(spark, location).absolute()
        location_clause = f"LOCATION {sql_string_literal(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(name)} {location_clause}")
        registered_location = unquote(
            spark.catalog.getDatabase(quoted(name)).locationUri
        )
        self.location = Location(spark, registered_location).absolute()
        if location and location != self.location:
            raise ValueError(
                f"Schema {name} lies in {self.location}, not in {location}."
            )

    def qualified(self, table: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def __contains__(self, table: str) -> bool:
        if self._in_catalog(table):
            return True
        if version := self.version(table):
            self._register(table, version)
        return version is not None

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise KeyError(f"Table {self.name}.{table} does not exist.")
        return self.spark.table(self.qualified(table))

    def version(self, table: str) -> Version | None:
        """Return the table's latest committed version, if any."""
        return Version.latest(self.spark, self._home(table))

    def create_table(
        self,
        table: str,
        schema_ddl: str,
        partition_by: str | None = None,
        log: ChangeLog | None = None,
    ) -> None:
        """Create an empty table from column DDL if it does not exist."""
        if table not in self:
            version = self._next_version(table, schema_ddl, partition_by)
            if Location(self.spark, version.folder).exists():
                empty_df = align_by_name(
                    self.spark.range(0).select(), StructType.fromDDL(schema_ddl)
                )
                _write_version(empty_df, version)
            self._publish(table, version, log)

    def materialize_table(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        log: ChangeLog | None = None,
        partition_count: int | None = None,
    ) -> None:
        """Replace the table's data, change log and definition with ``df``, which may read from it.

        Rows are shuffled by partition first to avoid small files. A large table skips the shuffle
        if its expected ``partition_count`` is low enough for every task to write a file to each.
        """
        version = self._next_version(
            table, df.schema.toNullable().toDDL(), partition_by
        )
        _write_version(df, version, partition_count)
        self._publish(table, version, log)

    def materialize_view(self, view: str, query: str) -> None:
        """Create or replace a view from a SQL query."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def truncate_load(self, table: str, df: DataFrame) -> None:
        """Overwrite an existing table, matching columns by name and keeping its definition."""
        aligned_df = align_by_name(df, self[table].schema)
        self.materialize_table(table, aligned_df, self._current(table).partition_by)

    def stored_rows(self, table: str) -> DataFrame:
        """Return the table's base data without applying its change log."""
        return self.spark.table(self._stored_table(table))

    def logged_changes(self, table: str, delivery: str = "") -> DataFrame:
        """Return the table's change log rows, optionally only those under the ``delivery`` path."""
        version = self._current(table)
        reader = self.spark.read.schema(version.change_log().columns)
        return reader.parquet(
            f"{version.changes_folder}/{delivery}", recursiveFileLookup=True
        )

    def partitions(self, table: str) -> list[int]:
        """Return the table's integer partition values in ascending order."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self._stored_table(table)}"
        ).collect()
        return sorted(int(row[0].rpartition("=")[2]) for row in partition_rows)

    def overwrite_partitions(
        self, table: str, df: DataFrame, partition_col: str, values: Collection[int]
    ) -> None:
        """Overwrite or add partitions. ``values`` must match the partition values in ``df``."""
        base_table = self._stored_table(table)
        writer = df.write.option("partitionOverwriteMode", "DYNAMIC")
        writer.parquet(
            self._current(table).folder, mode="overwrite", partitionBy=partition_col
        )
        if values:
            specs = " ".join(
                f"PARTITION ({quoted(partition_col)} = {value})" for value in values
            )
            self.spark.sql(f"ALTER TABLE {base_table} ADD IF NOT EXISTS {specs}")
        self.spark.catalog.refreshTable(base_table)

    def log_changes(
        self, table: str, log: ChangeLog, df: DataFrame, delivery: str
    ) -> None:
        """Write ``df`` to the table's change log, overwriting any ``delivery`` of the same name.

        If the table has no change log yet, one is initialized from ``log``.
        """
        version = self._current(table)
        if version.change_log() is None:
            version.start_change_log(log)
            self._register(table, version)
        df.write.parquet(f"{version.changes_folder}/{delivery}", mode="overwrite")
        self.spark.catalog.refreshTable(self.qualified(table + _CHANGES))

    def _home(self, table: str) -> str:
        if not re.fullmatch(r"\w+", table, re.ASCII):
            raise ValueError(
                f"{table!r} is not a table name of letters, digits and underscores."
            )
        return f"{self.location}/{table.lower()}"

    def _in_catalog(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def _stored_table(self, table: str) -> str:
        return self.qualified(
            table + _STORED if self._current(table).change_log() else table
        )

    def _current(self, table: str) -> Version:
        """Return the latest committed version, resyncing the catalog if a crash left it stale."""
        if (version := self.version(table)) is None:
            raise KeyError(
                f"{self.name}.{table} is not a table that this library has stored."
            )
        if self._registered_as(table) != _version_marker(version, version.change_log()):
            self._register(table, version)
        return version

    def _next_version(
        self, table: str, schema_ddl: str, partition_by: str | None
    ) -> Version:
        table_path = self._home(table)
        Location(self.spark, table_path).require_only_output(*SLOTS)
        number = self._current(table).number + 1 if table in self else 0
        version = Version(self.spark, table_path, number, schema_ddl, partition_by)
        Location(self.spark, version.folder).require_only_output(*SLOT_FILE_PATTERNS)
        return version

    def _publish(self, table: str, version: Version, log: ChangeLog | None) -> None:
        if log:
            version.start_change_log(log)
        version.complete()
        self._register(table, version)

    def _registered_as(self, table: str) -> str | None:
        if not self._in_catalog(table):
            return None
        [row] = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(table)} ('stamp')"
        ).collect()
        return row.value

    def _register(self, table: str, version: Version) -> None:
        log = version.change_log()
        properties = f"TBLPROPERTIES ('stamp' = '{_version_marker(version, log)}')"
        base_table = self.qualified(table + _STORED if log else table)
        partition_clause = (
            f"PARTITIONED BY ({quoted(version.partition_by)})"
            if version.partition_by
            else ""
        )
        self._unregister(table)
        self.spark.sql(
            f"CREATE TABLE {base_table} ({version.columns}) USING parquet {partition_clause}"
            f" LOCATION {sql_string_literal(version.folder)} {properties}"
        )
        if version.partition_by:
            self.spark.catalog.recoverPartitions(base_table)
        if log:
            changes_table = self.qualified(table + _CHANGES)
            self.spark.sql(
                f"CREATE TABLE {changes_table} ({log.columns}) USING parquet"
                f" OPTIONS (recursiveFileLookup true) LOCATION {sql_string_literal(version.changes_folder)}"
            )
            self.spark.sql(
                f"CREATE VIEW {self.qualified(table)} {properties} AS"
                f" WITH stored AS (TABLE {base_table}), changes AS (TABLE {changes_table}) {log.query}"
            )

    def _unregister(self, table: str) -> None:
        """Drop a table and its backing tables. They are external, so their files are kept."""
        if self._in_catalog(table + _STORED):
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table + _CHANGES)}")
            table += _STORED
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")


def _version_marker(version: Version, log: ChangeLog | None) -> str:
    """Return the table property value used to detect a stale catalog entry."""
    return f"version {version.number}{' with changes' if log else ''}"


def _write_version(
    df: DataFrame, version: Version, partition_count: int | None = None
) -> None:
    """Write a version's data. Partitions under a megabyte are too small for one file per task."""
    if not version.partition_by:
        _write_files(df, version)
    elif partition_count and partition_count <= min(
        _MAX_OPEN_FILES, input_megabytes(df)
    ):
        _write_unshuffled(df, version)
    else:
        _write_files(df.hint("rebalance", version.partition_by), version)


def _write_unshuffled(df: DataFrame, version: Version) -> None:
    """Write without a shuffle, coalescing to avoid small files while keeping all cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(input_megabytes(df) / (cores * _INPUT_MEGABYTES_PER_WRITER))
    coalesced_df = df.coalesce(min(cores * task_waves, 2**31 - 1))
    # Spark falls back to sorting as soon as it reaches this limit.
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with temporary_setting(df.sparkSession, max_writers_key, str(_MAX_OPEN_FILES + 1)):
        _write_files(coalesced_df, version, **_SMALL_BUFFER_OPTIONS)


def _write_files(df: DataFrame, version: Version, **options: int) -> None:
    codec = df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    writer = df.write.options(
        partitionOverwriteMode="STATIC", compression=codec, **options
    )
    writer.parquet(version.folder, mode="overwrite", partitionBy=version.partition_by)


@dataclass(frozen=True)
class Warehouse:
    """The schemas of one warehouse, named ``<name>_<layer>`` and stored under ``location``."""

    spark: SparkSession
    location: str
    name: str = "sales"

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, source: str | None = None
    ) -> "Warehouse":
        """Return a temporary warehouse in the scratch folder, scoped to the application.

        The same ``label`` and ``source`` reuse a warehouse; without a ``source`` it is always new.
        """
        folder = scratch_folder(spark)
        identity = f"{folder.uri} {source or uuid.uuid4()}"
        name = f"{label}_{hashlib.sha256(identity.encode()).hexdigest()[:10]}"
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_schemas, spark, name)
        return cls(spark, f"{folder.uri}/{name}", name)

    @cached_property
    def landing(self) -> Schema:
        """Copies of the source tables."""
        return self._schema("landing")

    @cached_property
    def star(self) -> Schema:
        """The star schema with natural keys."""
        return self._schema("star")

    @cached_property
    def generated_star(self) -> Schema:
        """The star schema with surrogate keys."""
        return self._schema("generated_star")

    @cached_property
    def live(self) -> Schema:
        """Tables maintained by streaming jobs."""
        return self._schema("live")

    @cached_property
    def reports(self) -> Schema:
        """Materialized reports."""
        return self._schema("reports")

    @cached_property
    def audit(self) -> Schema:
        """Data quality reports, quarantined rows and rejected files."""
        return self._schema("audit")

    def _schema(self, layer: str) -> Schema:
        return Schema(self.spark, f"{self.name}_{layer}", f"{self.location}/{layer}")


def _drop_scratch_schemas(spark: SparkSession, warehouse: str) -> None:
    """Drop this run's scratch schemas from a persistent catalog, unless Spark has been stopped."""
    if SparkSession.getActiveSession():
        for [schema] in spark.sql(f"SHOW SCHEMAS LIKE '{warehouse}_*'").collect():
            spark.sql(f"DROP SCHEMA {quoted(schema)} CASCADE")

"""Versioned storage layout that makes table replacement crash-safe.

A table's folder has two slots. A new version is written to the inactive slot, with its metadata
written last as the commit marker. The committed version with the higher number is current.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from starmart.files import Location

SLOTS = ("slot-0", "slot-1")

_DEFINITION_FILE = "_table.json"
_CHANGES_FOLDER = "_changes"
_JOURNAL_FILE = "_rewrite.json"
SLOT_FILE_PATTERNS = (
    "part-*.parquet",
    "*=*",
    _DEFINITION_FILE,
    _CHANGES_FOLDER,
    _JOURNAL_FILE,
)


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read log of changes, stored alongside a table's base data.

    ``query`` is the SQL that merges the relations ``stored`` and ``changes``.
    """

    columns: str
    query: str


@dataclass(frozen=True)
class Version:
    """One version of the table rooted at ``home``, with its column DDL."""

    spark: SparkSession
    home: str
    number: int
    columns: str
    partition_by: str | None

    @classmethod
    def latest(cls, spark: SparkSession, table_path: str) -> "Version | None":
        """Return the latest committed version, if any."""
        entries = (
            read_json_entry(Location(spark, f"{table_path}/{slot}/{_DEFINITION_FILE}"))
            for slot in SLOTS
        )
        versions = (cls(spark, table_path, **entry) for entry in entries if entry)
        return max(versions, key=lambda version: version.number, default=None)

    @property
    def folder(self) -> str:
        """The path of the slot that holds this version's data."""
        return f"{self.home}/{SLOTS[self.number % len(SLOTS)]}"

    @property
    def changes_folder(self) -> str:
        """The folder whose subfolders hold the change log data."""
        return f"{self.folder}/{_CHANGES_FOLDER}/rows"

    def journal(self) -> Location:
        """Return the journal file that records a pending partition rewrite."""
        return Location(self.spark, f"{self.folder}/{_JOURNAL_FILE}")

    def change_log(self) -> ChangeLog | None:
        """Return the version's change log, if it has one."""
        entry = read_json_entry(self._log_definition())
        return ChangeLog(**entry) if entry else None

    def start_change_log(self, log: ChangeLog) -> None:
        """Initialize an empty change log for this version."""
        Location(self.spark, f"{self.changes_folder}/_SUCCESS").write_text("")
        write_json_entry(self._log_definition(), asdict(log))

    def complete(self) -> None:
        """Commit this as the table's current version."""
        entry = {
            "number": self.number,
            "columns": self.columns,
            "partition_by": self.partition_by,
        }
        write_json_entry(
            Location(self.spark, f"{self.folder}/{_DEFINITION_FILE}"), entry
        )

    def _log_definition(self) -> Location:
        return Location(self.spark, f"{self.folder}/{_CHANGES_FOLDER}/log.json")


def write_json_entry(file: Location, entry: dict) -> None:
    """Overwrite a small file with a single line of JSON."""
    file.write_text(json.dumps(entry) + "\n")


def read_json_entry(file: Location) -> dict | None:
    """Parse a file from ``write_json_entry``; return ``None`` if missing, empty or truncated."""
    text = file.read_text() if file.exists() else ""
    return json.loads(text) if text.endswith("\n") else None

"""Data sources and sinks: extracts, files, databases and the catalog."""

from starmart.sources.delimited import (
    BulkLoadError,
    bulk_load,
    export_delimited,
    parse_lines,
    read_delimited,
    read_lines,
    write_delimited,
)
from starmart.sources.extract import Extract
from starmart.sources.headed_csv import load_headed_csv, read_headed_csv
from starmart.sources.keyed import KeyedTable
from starmart.sources.shards import find_tables, union_by_pattern, union_by_prefix
from starmart.sources.tables import Store, Tables
from starmart.sources.warehouse import Schema, Warehouse

__all__ = [
    "BulkLoadError",
    "Extract",
    "KeyedTable",
    "Schema",
    "Store",
    "Tables",
    "Warehouse",
    "bulk_load",
    "export_delimited",
    "find_tables",
    "load_headed_csv",
    "parse_lines",
    "read_delimited",
    "read_headed_csv",
    "read_lines",
    "union_by_pattern",
    "union_by_prefix",
    "write_delimited",
]

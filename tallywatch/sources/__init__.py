"""Warehouse readers and result storage."""

from tallywatch.sources.schemas import SchemaError
from tallywatch.sources.scratch import materialize, scratch_folder, temporary_tables
from tallywatch.sources.stored import StoredTable, VersionedFolder
from tallywatch.sources.warehouse import Source, Warehouse

__all__ = [
    "SchemaError",
    "Source",
    "StoredTable",
    "VersionedFolder",
    "Warehouse",
    "materialize",
    "scratch_folder",
    "temporary_tables",
]

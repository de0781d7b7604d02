"""Sources and sinks: source extracts, JDBC and the layered lakehouse."""

from lakeledger.sources.files import (
    SchemaMismatch,
    read_declared,
    read_jdbc,
    read_source,
    read_sources,
    source_path,
)
from lakeledger.sources.lakehouse import Lakehouse, fresh_folder, settle, shared_root

__all__ = [
    "Lakehouse",
    "SchemaMismatch",
    "fresh_folder",
    "read_declared",
    "read_jdbc",
    "read_source",
    "read_sources",
    "settle",
    "shared_root",
    "source_path",
]

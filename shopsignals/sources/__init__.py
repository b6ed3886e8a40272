"""Table sources and sinks: catalog tables, file folders, quality gates, audit log."""

from shopsignals.sources.audit import AUDIT_SCHEMA, append_audit, audit_path
from shopsignals.sources.changes import append_changes, create_changes, read_changes
from shopsignals.sources.quality import (
    QUALITY_KEYS,
    MissingColumnsError,
    check_quality,
    quality_report,
    require_columns,
)
from shopsignals.sources.tables import (
    load_folder_tables,
    read_files,
    read_parquet_table,
    read_table,
    register_external_table,
    write_files,
    write_table,
)

__all__ = [
    "AUDIT_SCHEMA",
    "append_audit",
    "audit_path",
    "QUALITY_KEYS",
    "MissingColumnsError",
    "check_quality",
    "quality_report",
    "require_columns",
    "append_changes",
    "create_changes",
    "read_changes",
    "load_folder_tables",
    "read_files",
    "read_parquet_table",
    "read_table",
    "register_external_table",
    "write_files",
    "write_table",
]

"""Readers, the versioned table store and the legacy-ledger upgrade."""

from kharcha.sources.tables import (
    SchemaConflict,
    load_ledger,
    load_legacy,
    load_requests,
    load_users,
    read_declared,
    read_ledger,
    table_path,
)

__all__ = ["SchemaConflict", "load_ledger", "load_legacy", "load_requests", "load_users", "read_declared", "read_ledger", "table_path"]

"""Reading input tables and writing versioned output tables."""

from erpstar.sources.tables import apply_schema, read_table, scan_table, table_path
from erpstar.sources.store import SnapshotStore, TableStore

__all__ = ["apply_schema", "read_table", "scan_table", "table_path",
           "SnapshotStore", "TableStore"]

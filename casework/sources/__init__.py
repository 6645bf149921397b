"""Reading the case tables and publishing snapshots of them."""

from casework.sources.tables import CaseTables, SchemaMismatch, read_table
from casework.sources.snapshots import SnapshotWriter, work_root

__all__ = ["CaseTables", "SchemaMismatch", "read_table", "SnapshotWriter", "work_root"]

"""Table schemas, readers and writers."""

from wagegrid.sources.tables import SCHEMAS, read_table, stream_table
from wagegrid.sources.store import Workspace, workspace

__all__ = ["SCHEMAS", "Workspace", "read_table", "stream_table", "workspace"]

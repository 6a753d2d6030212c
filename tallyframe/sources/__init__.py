"""Sources and sinks: declared table schemas, strict readers, table writers."""

from tallyframe.sources.schemas import SCHEMAS
from tallyframe.sources.tables import read_table, read_stream, table_path
from tallyframe.sources.sinks import publish, warehouse_root

__all__ = ["SCHEMAS", "read_table", "read_stream", "table_path", "publish", "warehouse_root"]

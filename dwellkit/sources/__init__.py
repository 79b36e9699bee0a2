"""Table schemas, batch and stream readers, and sinks."""

from dwellkit.sources.tables import SCHEMAS, read_stream, read_table, table_path

__all__ = ["SCHEMAS", "read_stream", "read_table", "table_path"]

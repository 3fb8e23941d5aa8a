"""Table schemas, table scans and file/catalog sources and sinks."""

from marketlens.sources.schemas import SCHEMAS, MARKETPLACE_TABLES
from marketlens.sources.tables import Tables, read_table, table_path

__all__ = ["SCHEMAS", "MARKETPLACE_TABLES", "Tables", "read_table", "table_path"]

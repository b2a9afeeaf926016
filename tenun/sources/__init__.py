"""Sources and sinks: declared schemas, export loaders and database reads."""

from tenun.sources.schemas import SCHEMAS, TABLES
from tenun.sources.tables import Tables, read_table, table_path

__all__ = ["SCHEMAS", "TABLES", "Tables", "read_table", "table_path"]

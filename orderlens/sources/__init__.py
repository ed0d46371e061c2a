"""Raw table schemas and readers."""

from orderlens.sources.raw import RAW_TABLE_NAMES, RawTables, load_raw_tables, read_table, table_path
from orderlens.sources.schemas import RAW_SCHEMAS

__all__ = ["RAW_SCHEMAS", "RAW_TABLE_NAMES", "RawTables", "load_raw_tables", "read_table", "table_path"]

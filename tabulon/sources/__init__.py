"""Table sources: declared schemas and readers."""

from tabulon.sources.readers import read_csv, read_json_lines, read_table, table_file
from tabulon.sources.schemas import TABLES

__all__ = ["TABLES", "read_csv", "read_json_lines", "read_table", "table_file"]

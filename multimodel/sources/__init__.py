"""Readers and writers: declared-schema tables, CSV and JSON files, logs and table versions."""

from multimodel.sources.files import (import_by_position, load_csv_jagged, load_csv_typed,
                                      load_json_array)
from multimodel.sources.sinks import (Checked, TableVersions, write_json_lines, write_run_snapshot,
                                      write_table)
from multimodel.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "Checked", "SCHEMAS", "TableVersions", "import_by_position", "load_csv_jagged",
    "load_csv_typed", "load_json_array", "read_table", "table_path", "write_json_lines",
    "write_run_snapshot", "write_table",
]

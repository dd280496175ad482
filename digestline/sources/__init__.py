"""Sources and sinks: CRM exports, topic captures, tables and topic folders."""

from digestline.sources.exports import read_export, read_exports, union_activities
from digestline.sources.tables import read_table, table_path
from digestline.sources.workspace import run_folder

__all__ = [
    "read_export",
    "read_exports",
    "read_table",
    "run_folder",
    "table_path",
    "union_activities",
]

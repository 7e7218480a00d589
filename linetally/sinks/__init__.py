"""Writers: text folders, CSV tables, message topics and snapshot tables."""

from linetally.sinks.csv_table import CSV_OPTIONS, create_csv_table, read_csv_table
from linetally.sinks.messages import message_records, publish_messages
from linetally.sinks.snapshots import write_snapshot
from linetally.sinks.text import read_text_lines, write_text_lines

__all__ = [
    "CSV_OPTIONS",
    "create_csv_table",
    "message_records",
    "publish_messages",
    "read_csv_table",
    "read_text_lines",
    "write_snapshot",
    "write_text_lines",
]

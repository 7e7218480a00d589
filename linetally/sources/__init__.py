"""Readers with declared schemas: never infer a schema from the data."""

from linetally.sources.collection import people_collection
from linetally.sources.files import text_file_lines, unreadable_files
from linetally.sources.streams import line_stream, message_stream, socket_line_stream, table_stream
from linetally.sources.tables import SCHEMAS, read_table

__all__ = [
    "SCHEMAS",
    "line_stream",
    "message_stream",
    "people_collection",
    "read_table",
    "socket_line_stream",
    "table_stream",
    "text_file_lines",
    "unreadable_files",
]

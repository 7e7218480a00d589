"""Structured Streaming jobs over the line feed and the message log."""

from linetally.streaming.counter import CarriedCounts
from linetally.streaming.runner import dedupe_stream, marker_exists, new_rows, run_until_done, write_batch_outputs

__all__ = ["CarriedCounts", "dedupe_stream", "marker_exists", "new_rows", "run_until_done", "write_batch_outputs"]

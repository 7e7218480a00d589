"""linetally: word counting over line streams, built on Spark DataFrames and Structured Streaming.

The package turns lines of text (from a feed table, a message log, landed files or a live socket)
into tokens, running per-word counts, totals, windowed counts and routed output records.

Subpackages
-----------
functions   Column expressions: tokenizers, case keys, the routing hash, text formats.
operators   DataFrame -> DataFrame building blocks: dedupe, token explode, skew-safe running
            counts, top-k, stop-word cut-offs, sketches, windows, naive Bayes.
sources     Readers with declared schemas for tables, streams, files and in-memory records.
sinks       Writers for text folders, CSV tables, message topics and snapshot tables.
streaming   Stateful streaming counters and a runner for bounded or live streams.
plans       One function per query, each taking (spark, data_dir) and returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]

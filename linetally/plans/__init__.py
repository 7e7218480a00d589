"""Queries: each public function takes (spark, data_dir, **parameters) and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``.
"""

"""Bounded typed collections: in-memory records or a person table with a fixed schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

PERSON_SCHEMA = "name STRING, age INT"


def people_collection(spark: SparkSession, records: Iterable[tuple], schema: str = PERSON_SCHEMA) -> DataFrame:
    """A DataFrame over in-memory records with a declared schema and their list index as ``idx``.

    The index preserves the order in which the records were given, which a DataFrame otherwise
    does not keep.
    """
    rows = [(i, *r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, schema=f"idx BIGINT, {schema}")

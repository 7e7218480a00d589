"""Numbers that tell texts apart where ids do not: ids may be missing, or name several texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.session import new_work_dir, shuffles_released

#: Equal in rows of the same id and text. None of them is ever null, so rows without an id can be joined.
KEY = ["_named", "_id", "_hash"]


def with_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds the columns ``KEY``. Sorted by them, rows without an id come first, then those of smaller id."""
    own = F.col(doc_id).cast("long")
    key = (own.isNotNull(), F.coalesce(own, F.lit(0).cast("long")), F.xxhash64(F.col(text).cast("string")))
    return docs.select("*", *(column.alias(name) for column, name in zip(key, KEY)))


def numbered(rows: DataFrame) -> DataFrame:
    """The distinct keys of the rows, each with a ``number`` of its own that grows in their order.

    They are written to the shared folder, so every step that reads them sees the same numbers.
    """
    folder = new_work_dir(rows.sparkSession, "numbers")
    ordered = rows.select(KEY).distinct().repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    with shuffles_released(rows.sparkSession):
        ordered.withColumn("number", F.monotonically_increasing_id()).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)

"""A bounded sample of labelled texts for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """(label, text) of at most ``max_rows`` texts with a 0/1 label, picked by a hash of their ids.

    The labels are picked before the texts are read, so the side that is sent to every task has
    ``max_rows`` rows at most. If an id is labelled twice, the higher label counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("label", "text")

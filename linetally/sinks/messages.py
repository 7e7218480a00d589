"""Publishing string values as messages to a broker topic.

The record frame (topic, value as UTF-8 bytes, no key) is built separately from the write so that
it can be checked without a broker. Spark's Kafka sink delivers at least once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def message_records(df: DataFrame, value: str = "value", topic: str | Column | None = None) -> DataFrame:
    """Rows shaped as broker records: ``topic`` (string) and ``value`` (UTF-8 bytes), no key.

    ``topic`` is a fixed topic name, a column holding each row's topic, or None to leave routing
    to the writer's ``topic`` option.
    """
    cols = [F.encode(F.col(value), "UTF-8").alias("value")]
    if isinstance(topic, str):
        cols.insert(0, F.lit(topic).alias("topic"))
    elif topic is not None:
        cols.insert(0, topic.alias("topic"))
    return df.select(*cols)


def publish_messages(
    df: DataFrame,
    bootstrap_servers: str,
    topic: str | Column,
    checkpoint: str | None = None,
    value: str = "value",
) -> StreamingQuery | None:
    """Send each row's ``value`` to a Kafka topic (per-row topics when ``topic`` is a column).

    A streaming frame starts a streaming query (returned; it needs ``checkpoint``); a batch frame
    is written at once. Needs the spark-sql-kafka package on the classpath.
    """
    records = message_records(df, value, topic)
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming publish needs a checkpoint location")
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
    return None

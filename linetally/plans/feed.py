"""Base frames over the line feed: distinct lines and their tokens in stream order.

Stream order is arrival order: ``arrived_at``, then ``line_id``, then the token position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linetally.functions import space_tokens, token_count, whitespace_tokens, word_key
from linetally.operators import distinct_by, explode_tokens, order_ranges
from linetally.session import default_chunks, new_work_dir
from linetally.sources import read_table

LINE_ORDER = ["arrived_at", "line_id"]
TOKEN_ORDER = ["arrived_at", "line_id", "pos"]

TOKENIZERS = {"whitespace": whitespace_tokens, "space": space_tokens}


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line_id: redelivered copies (identical rows) collapse to one."""
    return distinct_by(read_table(spark, data_dir, "line_feed"), ["line_id"])


def tokens_of(lines: DataFrame, tokenizer: str = "whitespace", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Explode each line into (keep..., pos, word) rows with the named tokenizer."""
    cols = list(keep) if keep is not None else [c for c in lines.columns if c != "line"]
    return explode_tokens(lines, TOKENIZERS[tokenizer]("line"), cols)


def feed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "whitespace",
    keep: tuple[str, ...] = ("line_id", "channel", "arrived_at"),
) -> DataFrame:
    """Tokens of the distinct feed lines with ``keep`` columns, ``pos`` and ``word``."""
    return tokens_of(feed_lines(spark, data_dir).select(*keep, "line"), tokenizer, keep)


def ranged_feed_lines(spark: SparkSession, data_dir: str, keep: tuple[str, ...], chunks: int | None = None) -> DataFrame:
    """The distinct feed lines with ``keep``, ``line`` and ``chunk``, the range of their stream position."""
    lines = read_table(spark, data_dir, "line_feed").select(*keep, "line")
    return order_ranges(lines, LINE_ORDER, chunks or default_chunks(spark), new_work_dir(spark, "feed-ranges"), distinct=True)


def ranged_feed_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "whitespace",
    keep: tuple[str, ...] = ("line_id", "channel", "arrived_at"),
    chunks: int | None = None,
) -> DataFrame:
    """Like :func:`feed_tokens`, with a ``chunk`` column: the range of the line's stream position.

    Lines (not tokens) are range-partitioned on (arrived_at, line_id), so each line's tokens share
    its chunk and chunks follow stream order.
    """
    ranged = ranged_feed_lines(spark, data_dir, keep, chunks)
    return tokens_of(ranged, tokenizer, (*keep, "chunk"))


def with_word_key(tokens: DataFrame, key: str = "word_key") -> DataFrame:
    return tokens.withColumn(key, word_key("word"))


def line_token_counts(lines: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """Adds ``tokens``: the line's token count (0 for null or blank-only lines, 1 for '')."""
    return lines.withColumn("tokens", token_count(TOKENIZERS[tokenizer]("line")))


def duck_lower(expr: str) -> str:
    """DuckDB SQL for full Unicode lower-casing of ``expr`` as Spark does it.

    DuckDB's ``lower`` maps characters one to one. Full lower-casing differs on the feed's text in
    two places: 'İ' becomes 'i' + combining dot above (U+0307), and a capital sigma that ends a
    word becomes the final form 'ς'.
    """
    return (
        f"lower(regexp_replace(replace({expr}, 'İ', 'i̇'), "
        r"'(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'))"
    )


def duck_upper(expr: str) -> str:
    """DuckDB SQL for full Unicode upper-casing of ``expr`` as Spark does it.

    The feed's characters whose upper case is longer than one character: 'ß' gives 'SS', the
    ligature 'ﬁ' gives 'FI' and 'ŉ' gives 'ʼN'.
    """
    return f"upper(replace(replace(replace({expr}, 'ß', 'SS'), 'ﬁ', 'FI'), 'ŉ', 'ʼN'))"

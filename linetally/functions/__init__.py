"""Column expressions shared by batch and streaming plans. All run inside the JVM."""

from linetally.functions.text import (
    BLANK_CLASS,
    content_lines,
    equals_ignore_case,
    first_word_upper,
    format_person,
    format_word_csv,
    format_word_equals,
    format_word_paren,
    hash_bucket,
    java_string_hash,
    space_tokens,
    token_count,
    whitespace_tokens,
    word_key,
)

__all__ = [
    "BLANK_CLASS",
    "content_lines",
    "equals_ignore_case",
    "first_word_upper",
    "format_person",
    "format_word_csv",
    "format_word_equals",
    "format_word_paren",
    "hash_bucket",
    "java_string_hash",
    "space_tokens",
    "token_count",
    "whitespace_tokens",
    "word_key",
]

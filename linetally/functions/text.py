"""Text column expressions: tokenizers, case keys, first words, the routing hash and formats.

Every function takes and returns :class:`pyspark.sql.Column` objects, so the work stays inside
whole-stage code generation (or, for the hash, inside JVM higher-order functions).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The blanks that separate whitespace tokens: space, tab, LF, vertical tab (U+000B), form feed
# and CR. No-break space and other Unicode spaces are not blanks.
BLANKS = " \t\n\x0b\f\r"
BLANK_CLASS = r"[ \t\n\x0B\f\r]"


def _empty_array() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_keep_leading(line: Column, sep: str, trailing: str) -> Column:
    """Split ``line`` at ``sep`` the way a Java ``String.split`` with limit 0 does.

    The characters in ``trailing`` are removed from the end first, in one pass from there; a
    non-empty line made only of separators gives no tokens, an empty line gives one empty token,
    and leading separators give one empty first token. Null stays null.
    """
    stripped = F.rtrim(line, F.lit(trailing))
    return (
        F.when(line.isNull(), F.lit(None).cast("array<string>"))
        .when((stripped == "") & (line != ""), _empty_array())
        .otherwise(F.split(stripped, sep, -1))
    )


def whitespace_tokens(line: Column | str) -> Column:
    """Tokens separated by runs of ASCII blanks (space, tab, LF, U+000B, FF, CR)."""
    return _split_keep_leading(_col(line), BLANK_CLASS + "+", BLANKS)


def space_tokens(line: Column | str) -> Column:
    """Tokens separated by each single space; tabs and other blanks stay inside tokens."""
    return _split_keep_leading(_col(line), " ", " ")


def token_count(tokens: Column) -> Column:
    """Number of tokens in a token array; 0 for a null line."""
    return F.coalesce(F.size(tokens), F.lit(0)).cast("long")


def word_key(word: Column | str) -> Column:
    """Case-insensitive key of a token: full Unicode lower-casing ('İ' becomes 'i̇')."""
    return F.lower(_col(word))


def first_word_upper(line: Column | str) -> Column:
    """Upper-cased text before the first space (U+0020); the whole line if it has none.

    Cutting before upper-casing gives the same result (no character upper-cases to a space)
    and avoids upper-casing the rest of long lines. 'ß' becomes 'SS'.
    """
    return F.upper(F.substring_index(_col(line), " ", 1))


def java_string_hash(word: Column | str) -> Column:
    """Java's ``String.hashCode``: fold ``h = 31*h + unit`` over UTF-16 code units, as a signed int.

    One pass over the characters; those above U+FFFF count as their two surrogate units. The fold
    runs modulo 2^32 in BIGINT so that ANSI overflow checks never fire.
    """
    w = _col(word)

    def step(h: Column, character: Column) -> Column:
        point = F.ascii(character).cast("long")
        rest = point - 65536
        pair = (h * 31 + F.shiftright(rest, 10) + 55296) % F.lit(4294967296) * 31 + rest.bitwiseAND(F.lit(1023)) + 56320
        return F.when(point < 65536, h * 31 + point).otherwise(pair) % F.lit(4294967296)

    unsigned = F.aggregate(F.split(w, ""), F.lit(0).cast("long"), step)
    signed = F.when(unsigned >= F.lit(2147483648), unsigned - F.lit(4294967296)).otherwise(unsigned)
    return F.when(w.isNull(), F.lit(None)).otherwise(signed).cast("int")


def hash_bucket(hash_value: Column | str) -> Column:
    """Two-way routing bucket: the hash remainder 2 with the sign of the hash (-1, 0 or 1)."""
    return (_col(hash_value) % F.lit(2)).cast("int")


def equals_ignore_case(word: Column | str, target: Column | str) -> Column:
    """True where ``word`` equals ``target`` ignoring case, character by character.

    Two characters match when they are identical, equal after upper-casing, or equal after
    lower-casing, so 'EXİT' and 'exıt' match 'exit' while 'exit.' and 'exits' do not. The test is
    a case-insensitive, Unicode-aware regular expression over the quoted target. ``target`` is a
    column (per-row stop words) or a literal string.
    """
    t = F.lit(target) if isinstance(target, str) else target
    quoted = F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(F.lit(r"(?iu)\A\Q"), quoted, F.lit(r"\E\z"))
    return F.when(t.isNull(), F.lit(False)).otherwise(F.coalesce(F.regexp(_col(word), pattern), F.lit(False)))


def content_lines(content: Column | str) -> Column:
    """Lines of a whole text: split at LF, a CR right before an LF goes with it.

    A final line end does not start another line, empty content has no lines and ``'\\n'`` is one
    empty line. A lone CR, tabs, outer blanks and a leading U+FEFF stay in the text.
    """
    c = _col(content)
    body = F.regexp_replace(c, r"\r?\n\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == "", _empty_array())
        .otherwise(F.split(body, r"\r?\n", -1))
    )


def format_word_csv(word: Column | str, count: Column | str) -> Column:
    """'word,n' with no quoting: the token 'a,' gives 'a,,1'."""
    return F.concat(_col(word), F.lit(","), _col(count).cast("string"))


def format_word_equals(word: Column | str, count: Column | str) -> Column:
    """'Word=n' in the token's original spelling."""
    return F.concat(_col(word), F.lit("="), _col(count).cast("string"))


def format_word_paren(word: Column | str, count: Column | str) -> Column:
    """'(word,n)', the text form of a (word, count) pair."""
    return F.concat(F.lit("("), _col(word), F.lit(","), _col(count).cast("string"), F.lit(")"))


def format_person(name: Column | str, age: Column | str) -> Column:
    """'Name: age N'; a null name or age gives null."""
    return F.concat(_col(name), F.lit(": age "), _col(age).cast("string"))

"""Finds personal data: by its form where that is enough, and by its context where it is not.

E-mail addresses, IP addresses, card and phone numbers of a strict form are found for certain. They are
the seeds of a bootstrapped extraction:

1. The words around a seed are patterns, such as "call _". The same is noted for everything else that
   looks like an identifier or a number; some of it has the looser form of one of the kinds.
2. Patterns and the values found in them are the two sides of a graph. A pattern is as good for a kind as
   the share of its values known to be of that kind, so "the _", which goes with all sorts of numbers, is good
   for none. A value of a kind's looser form that stands in a good pattern becomes known, wherever it occurs.
3. Known values may turn more patterns good, so this is repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.components import join_groups
from linetally.operators import materialize
from linetally.session import new_work_dir, shuffles_released

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT_SIGN = re.compile("@")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match can only begin where a row of digits does, as all of them take in whole rows of digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = str.maketrans("0123456789", "0246813579")

_AT = re.compile(r"@|\x20?[(\[]at[)\]]\x20?|\x20at\x20(?=[A-Za-z0-9-]{1,63}(?:\.|\x20dot\x20)[A-Za-z0-9])")
_LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?|\x20dot\x20)[A-Za-z0-9-]++)*")
_LONG_IP = re.compile(r"(?<![\w:])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){3,7}(?![\w:])")
_NUMBER = re.compile(r"(?<!\w)[0-9](?:[\x20().:/-]{0,2}[0-9])*(?!\w)")
#: Characters on either side that are searched for context, and slots that are passed on at once.
_NEAR, _SLOTS = 60, 50_000
_MARKS = ".,:;!?\"'()[]{}<>|="

Span = tuple[int, int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    return (sum(map(int, digits[::-2])) + sum(map(int, digits[-2::-2].translate(_DOUBLED)))) % 10 == 0


def _addresses(text: str, at: re.Pattern[str], domain: re.Pattern[str]) -> Iterator[tuple[int, int]]:
    """Searches around each at-sign, so that long texts without blanks are read only once."""
    done, found = 0, at.search(text)
    while found:
        own = text[done : found.start()]
        start, rest = done + len(own.rstrip(_LOCAL)), domain.match(text, found.end())
        done = found.end()
        if start < found.start() and rest:
            done = rest.end()
            yield start, done
        found = at.search(text, done)


def strict_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data of a strict form, sorted; ``kind`` is a place in ``KINDS``."""
    spans = [(0, *span) for span in _addresses(text, _AT_SIGN, _DOMAIN)]
    for found in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found[0].split("."))):
            spans.append((1, *found.span()))
    for found in _CARD.finditer(text):
        if 13 <= len(digits := _digits(found[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *found.span()))
    spans.extend((3, *found.span()) for found in _PHONE.finditer(text) if 9 <= len(_digits(found[0])) <= 15)
    return spans


def _loose_spans(text: str, taken: list[Span]) -> list[tuple[list[int], int, int]]:
    """Whatever else looks like an identifier or number, with the kinds that it may be."""
    found: list[tuple[list[int], int, int]] = [([0], *span) for span in _addresses(text, _AT, _LOOSE_DOMAIN)]
    found.extend(([1], *match.span()) for match in _LONG_IP.finditer(text))
    for match in _NUMBER.finditer(text):
        size = len(_digits(match[0]))
        fits = (False, match[0].count(".") > 2, 12 <= size <= 19, 7 <= size <= 15)
        found.append(([kind for kind, may in enumerate(fits) if may], *match.span()))
    out, end, strict = [], 0, sorted((a, b) for _, a, b in taken)
    place = 0
    for kinds, start, stop in sorted(found, key=lambda span: span[1:]):
        while place < len(strict) and strict[place][1] <= start:
            place += 1
        if start >= end and (place == len(strict) or strict[place][0] >= stop):
            out.append((kinds, start, stop))
            end = stop
    return out


def _patterns(text: str, start: int, end: int) -> list[str]:
    before = [word.strip(_MARKS).lower() or word for word in text[max(0, start - _NEAR) : start].split()[-2:]]
    after = [word.strip(_MARKS).lower() or word for word in text[end : end + _NEAR].split()[:1]]
    out = [f"{before[-1]} _"] if before else []
    if len(before) == 2:
        out.append(f"{before[0]} {before[1]} _")
    if before and after:
        out.append(f"{before[-1]} _ {after[0]}")
    return out


_SLOT = "array<struct<kinds: array<int>, start: int, end: int, strict: boolean, value: string, patterns: array<string>>>"
_ARROW_SLOT = pa.list_(
    pa.struct([("kinds", pa.list_(pa.int32())), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
)


def _find_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, first, size = [], 0, 0
        for at, text in enumerate(batch[1]):
            text = text.as_py() or ""
            strict = strict_spans(text)
            spans = [([kind], a, b, True) for kind, a, b in strict] + [(*span, False) for span in _loose_spans(text, strict)]
            rows.append([
                {"kinds": kinds, "start": a, "end": b, "strict": sure, "value": (text[a:b].lower() if kinds in ([0], [1]) else _digits(text[a:b]))[:_NEAR], "patterns": _patterns(text, a, b)}
                for kinds, a, b, sure in spans
            ])
            size += len(spans)
            if size >= _SLOTS or at == len(batch) - 1:
                yield pa.RecordBatch.from_arrays([batch[0].slice(first, len(rows)), pa.array(rows, _ARROW_SLOT)], names=["row", "slots"])
                rows, first, size = [], at + 1, 0


def _known_values(slots: DataFrame, folder: str, min_known: int, confidence: float, rounds: int) -> DataFrame:
    """(value, kind) of what good patterns make known; see the head of this module."""
    pairs = slots.select(F.explode("patterns").alias("pattern"), "value", "kinds", "strict").groupBy("pattern", "value", "kinds", "strict").agg(
        F.max(F.when(F.col("strict"), F.col("kinds")[0])).alias("kind")
    )
    edges = materialize(pairs.withColumn("sure", F.col("strict").cast("double")), f"{folder}/graph-0")
    total = edges.count()
    for number in range(1, rounds + 1):
        by_kind = F.array(*(F.sum(F.when(F.col("kind") == k, F.col("sure")).otherwise(0.0)) for k in range(len(KINDS))))
        rated = edges.groupBy("pattern").agg(F.count("*").alias("size"), by_kind.alias("sums"))
        rated = rated.withColumn("most", F.array_max("sums")).withColumn("best", (F.array_position("sums", F.col("most")) - 1).cast("int"))
        good = rated.where((F.col("most") >= min_known) & (F.col("most") >= confidence * F.col("size"))).drop("sums")
        met = join_groups(edges.where("kind is null"), good, "pattern", "size", total).where(F.array_contains("kinds", F.col("best")))
        found = met.groupBy("value", "kinds").agg(F.max(F.struct((F.col("most") / F.col("size")).alias("sure"), "best")).alias("found"))
        edges = edges.join(found.withColumn("strict", F.lit(False)), ["value", "kinds", "strict"], "left").select(
            "pattern", "value", "kinds", "strict", F.coalesce("kind", "found.best").alias("kind"), F.greatest("sure", "found.sure").alias("sure")
        )
        edges = materialize(edges, f"{folder}/graph-{number}")
    return edges.where("not strict and kind is not null").select("value", "kinds", "kind").distinct()


def find_identifiers(
    docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text", min_known: int = 5, confidence: float = 0.8, rounds: int = 3
) -> DataFrame:
    """The columns ``keep`` of each row, and ``identifiers``: an array of (kind, start, end, strict).

    Places count characters from 0, and ``end`` is the first one after. Identifiers are sorted by kind, in the
    order of ``KINDS``, then by start. ``strict`` ones have a form that is enough. The others stand where a
    pattern with at least ``min_known`` known values of their kind, and that share of ``confidence`` of all its
    values, has been found within ``rounds`` rounds; or their value is known from such a place.

    A null or empty text has no identifiers. Repeated rows each get their own result, but add one value only
    to a pattern. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "identifiers")
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).cast("string").alias("text"))
    with shuffles_released(spark):
        found = rows.mapInArrow(_find_slots, f"row {rows.schema['row'].dataType.simpleString()}, slots {_SLOT}")
        found = materialize(found.withColumn("number", F.monotonically_increasing_id()), f"{folder}/slots")
        slots = found.select("number", F.inline("slots"))
        known = materialize(_known_values(slots, folder, min_known, confidence, rounds), f"{folder}/known")
    more = slots.where("not strict").join(known, ["value", "kinds"])
    added = more.groupBy("number").agg(F.collect_list(F.struct("kind", "start", "end", "strict")).alias("added"))
    strict = F.transform(F.filter("slots", lambda s: s.strict), lambda s: F.struct(s.kinds[0].alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict")))
    spans = F.array_sort(F.concat(strict, F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int,strict:boolean>>"))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(spans, lambda s: F.struct(names[s.kind].alias("kind"), s.start.alias("start"), s.end.alias("end"), s.strict.alias("strict")))
    return found.join(added, "number", "left").select("row.*", named.alias("identifiers"))

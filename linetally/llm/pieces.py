"""Exact SentencePiece byte-pair encoding and decoding of whole texts.

The encoder finds the one sequence of pieces that merging would give, without merging the text. From
the left, the longest piece is taken that is compatible with the one before it: merging the two pieces'
characters again must give the same two. An automaton finds the longest piece at a position, and a table
the next shorter one. Where no piece fits, the position is marked in a bit field, and the piece before it
is shortened.

Pieces never span a blank that follows another character, so words are encoded once and kept.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.buffers import ranges

_BLANK = "▁"
_WORDS = re.compile(" +[^ ]*")
#: Words, and pairs of pieces, kept at most. Words not met again while as many others were are forgotten.
_KEPT, _KEPT_PAIRS = 250_000, 400_000


class PieceCodec:
    """Encodes and decodes with the vocabulary of a SentencePiece BPE model that has byte pieces."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("Å  ﬁ ") != f"{_BLANK}Å{_BLANK * 2}ﬁ{_BLANK}":
            raise ValueError("only models that keep their text as it is are supported")
        self.end = library.eos_id()
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.bytes = np.zeros(256, np.int32)
        plain: list[bytes] = []
        self.finder = ahocorasick.Automaton()
        for number in range(library.get_piece_size()):
            piece = library.id_to_piece(number)
            if library.is_byte(number):
                self.bytes[int(piece[3:5], 16)] = number
                plain.append(bytes([int(piece[3:5], 16)]))
            elif library.is_control(number) or library.is_unused(number):
                plain.append(b"")
            elif library.is_unknown(number):
                plain.append(" ⁇ ".encode())
            else:
                self.ids[piece], self.score[piece] = number, library.get_score(number)
                plain.append(piece.replace(_BLANK, " ").encode())
        if any(_BLANK in piece.lstrip(_BLANK) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        #: The order in which pairs merge, by what they give; characters come first.
        places = {score: place for place, score in enumerate(sorted(set(self.score.values()), reverse=True))}
        self.order = {piece: places[score] if len(piece) > 1 else -1 for piece, score in self.score.items()}
        #: The two pieces that each longer piece is merged from.
        self.halves: dict[str, list[str]] = {}
        for piece in self.ids:
            parts = self.merged(piece, 2)
            if len(parts) <= 2:  # others never come out of merging
                self.finder.add_word(piece, piece)
                self.halves[piece] = parts
        #: The longest piece that each beginning of a piece starts with, and the next shorter one of each piece.
        self.longest: dict[str, str] = {}
        self.shorter: dict[str, str] = {}
        for piece in self.finder.keys():
            found = ""
            for end in range(1, len(piece) + 1):
                start = piece[:end]
                if start in self.finder:
                    self.shorter[start] = found
                    found = start
                self.longest[start] = found
        self.known = {piece for piece in self.ids if len(piece) == 1}
        self._plain = np.frombuffer(b"".join(plain), np.uint8)
        self._width = np.array([len(x) for x in plain])
        self._start = np.cumsum(self._width) - self._width
        self._fits: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._older_words: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {}

    def merged(self, text: str, least: int = 1) -> list[str]:
        """The pieces of a short string by merging until ``least`` are left: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > least:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _compatible(self, left: str, right: str) -> bool:
        fits = self._fits.get((left, right))
        if fits is None:
            if len(self._fits) >= _KEPT_PAIRS:
                self._fits.clear()
            fits = self._fits[left, right] = self.stay_apart(left, right)
        return fits

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives the same two.

        Takes their merges back, the latest first, and looks for a pair across the border that would have merged before.
        """
        order, limit = self.order, len(self.order)
        while order.get(left + right, limit) >= limit:
            first, second = order[left], order[right]
            if first > second:
                limit, left = first, self.halves[left][1]
            elif second >= 0:
                limit, right = second + 1, self.halves[right][0]
            else:
                return True
        return False

    def _search(self, text: str) -> list[str]:
        """The pieces of a string of known characters."""
        reach, longest, shorter, fits = self.finder.longest_prefix, self.longest, self.shorter, self._fits
        out: list[str] = []
        failed, at, before = 0, 0, ""
        rest = text
        while rest:
            piece = longest[rest[: reach(rest)]]
            while True:
                while piece:  # from the longest piece here to the shortest
                    if not (failed and failed >> (at + len(piece)) & 1):
                        fit = not before or fits.get((before, piece))
                        if fit or fit is None and self._compatible(before, piece):
                            break
                    piece = shorter[piece]
                if piece:
                    break
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
                before = out[-1] if out else ""
                piece = shorter[piece]
            out.append(piece)
            at += len(piece)
            before, rest = piece, text[at:]
        return out

    def _part(self, text: str) -> bytes:
        """Ids of a string that nothing around it merges with, as 32-bit integers."""
        if self.known.issuperset(text):
            numbers = [self.ids[piece] for piece in self._search(text)]
        else:  # a character without a piece is written as its bytes, and nothing merges across it
            numbers, begin = [], 0
            for place, character in enumerate([*text, None]):
                if character is None or character not in self.known:
                    numbers += [self.ids[piece] for piece in self._search(text[begin:place])]
                    begin = place + 1
                    if character is not None:
                        numbers += self.bytes[list(character.encode())].tolist()
        return np.array(numbers, np.int32).tobytes()

    def _kept(self, text: str) -> bytes:
        found = self._parts.get(text)
        if found is None:
            if len(self._parts) >= _KEPT:
                self._parts.clear()
            found = self._parts[text] = self._part(text)
        return found

    def _word(self, word: str) -> bytes:
        """Ids of a word and the blank before it, as 32-bit integers."""
        found = self._words.get(word) or self._older_words.get(word) or self._new_word(word)
        if "\n" not in word or "\n" in self.known:  # otherwise lines are kept one by one
            if len(self._words) >= _KEPT:
                self._older_words, self._words = self._words, {}
            self._words[word] = found
        return found

    def _new_word(self, word: str) -> bytes:
        first, *rest = word.replace(" ", _BLANK).split("\n")
        if rest and "\n" not in self.known:
            new_line = self.bytes[10:11].tobytes()
            return (self._words.get(first) or self._word(first)) + b"".join(new_line + self._kept(part) for part in rest)
        return self._part("\n".join([_BLANK + first, *rest]))

    def encode(self, text: str) -> bytes:
        """Ids of a text as 32-bit integers, without an end id."""
        if not text:
            return b""
        words = text.split(" ")
        if "" in words or _BLANK in text:
            words = [word[1:] for word in _WORDS.findall(" " + text.replace(_BLANK, " "))]
        known, word = self._words.get, self._word
        return b"".join([known(w) or word(w) for w in words])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of id sequences that follow one another in ``ids``. Bytes that are no UTF-8 read as U+FFFD."""
        data = self._plain[ranges(self._start[ids], self._width[ids])]
        ends = np.concatenate(([0], np.cumsum(self._width[ids])))[offsets]
        texts = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        return [text[1:] if text.startswith(" ") else text for text in texts]


_codecs: dict[bytes, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The codec of a model; a Python worker builds it once."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = PieceCodec(model)
    return _codecs[model]


def _replaced(df: DataFrame, run, source: str, into: str, kind: str) -> DataFrame:
    """``df`` with ``into`` made from ``source`` by a function over Arrow arrays."""
    rest = [c for c in df.columns if c != into]

    def batches(items: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in items:
            for begin in range(0, batch.num_rows, 500):
                some = batch.slice(begin, 500)
                yield pa.RecordBatch.from_arrays([some.column(0), run(some.column(1))], names=["_row", "_new"])

    rows = df.select(F.struct(*rest).alias("_row"), F.col(source).alias("_source"))
    new = rows.mapInArrow(batches, f"_row {rows.schema['_row'].dataType.simpleString()}, _new {kind}")
    return new.select(*(F.col(f"_row.`{c}`").alias(c) for c in rest), F.col("_new").alias(into))


def _encoder(model: bytes, end: bool) -> Callable[[pa.Array], pa.Array]:
    def run(column: pa.Array) -> pa.Array:
        own = codec(model)
        last = np.array([own.end] if end else [], np.int32).tobytes()
        parts = [own.encode(value or "") + last for value in column.to_pylist()]
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in parts])))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(parts), np.int32)))

    return run


def _decoder(model: bytes) -> Callable[[pa.Array], pa.Array]:
    def run(column: pa.Array) -> pa.Array:
        numbers, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().fill_null(0).to_numpy()
        return pa.array(codec(model).decode(numbers, np.concatenate(([0], np.cumsum(sizes)))), pa.string())

    return run


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model_file: str, text: str = "text", into: str = "ids", end: bool = True) -> DataFrame:
    """Adds each text's ids as an array, closed by the model's end id unless ``end`` is false.

    Only the calling program reads ``model_file``. A null text counts as empty. A column named like
    ``into`` is replaced.
    """
    rows = docs.withColumn(text, F.col(text).cast("string"))
    return _replaced(rows, _encoder(_read(model_file), end), text, into, "array<int>")


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Adds the text of each array of ids; control ids are silent. Null reads as no ids."""
    return _replaced(encoded, _decoder(_read(model_file)), ids, into, "string")


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Adds what :func:`encode` and then :func:`decode` give, in one pass with one Python worker per task."""
    model = _read(model_file)
    there, back = _encoder(model, True), _decoder(model)

    def run(column: pa.Array) -> pa.Array:
        found = there(column)
        return pa.StructArray.from_arrays([found, back(found)], names=["ids", "text"])

    rows = docs.withColumn(text, F.col(text).cast("string"))
    both = _replaced(rows, run, text, "_pieces", "struct<ids: array<int>, text: string>")
    return both.withColumns({ids: F.col("_pieces.ids"), decoded: F.col("_pieces.text")}).drop("_pieces")

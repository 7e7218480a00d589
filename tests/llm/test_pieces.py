"""The piece codec against the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece

from linetally.llm import pieces

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
#: Odd strings made up for the test: blanks, control and marker characters, unknown letters.
ODD = ["", " ", "  ", "a", " a  b ", "\ta\nb\r\n", "\n\n", "▁x a▁b", "<s>x</s><0x0A>", "\x00", "\U0001f600 \U0001f9ff", "aaaaaaaaaaaaaaaa", "word " * 3000, "�", "1234567 89"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_equal_the_library(library):
    rng = random.Random(5)
    own = pieces.codec(open(MODEL, "rb").read())
    letters = "eeettaaoinshrdlu   ..,\n-éñßABC019Ж漢☃"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 80))) for _ in range(4000)]
    texts += ["".join(rng.choice([" ", "", ""]) + rng.choice(list(own.ids)) for _ in range(12)) for _ in range(4000)]
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.int32)
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids, np.array([0, len(ids)])) == [library.decode(ids.tolist())], text


def test_pairs_that_stay_apart_are_told_without_merging():
    own, rng = pieces.codec(open(MODEL, "rb").read()), random.Random(6)
    known = [piece for piece in own.halves if len(piece) < 7]
    pairs = [(rng.choice(known), rng.choice(known)) for _ in range(10_000)]
    pairs += [(piece[:at], piece[at:]) for piece in known[:5000] for at in range(1, len(piece)) if {piece[:at], piece[at:]} <= own.halves.keys()]
    pairs += [(piece, piece) for piece in known]
    assert all(own.stay_apart(*pair) == (own.merged("".join(pair)) == [*pair]) for pair in pairs)


def test_columns_and_odd_rows(spark, library):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*ODD, None, "a"])], "doc_id long, text string, ids int").repartition(3)
    encoded = pieces.encode(docs, MODEL)
    assert encoded.columns == ["doc_id", "text", "ids"]
    for row in pieces.decode(encoded, MODEL, into="back").collect():
        assert row.ids == [*library.encode(row.text or ""), 2]
        assert row.back == library.decode(row.ids)
    both = pieces.encode_and_decode(docs, MODEL, decoded="back")
    assert both.columns == ["doc_id", "text", "ids", "back"]
    assert all((row.ids, row.back) == ([*library.encode(row.text or ""), 2], library.decode(row.ids)) for row in both.collect())
    assert pieces.decode(pieces.encode(docs.limit(0), MODEL), MODEL).collect() == []

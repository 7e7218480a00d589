"""Token id files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from linetally.llm import idfiles
from linetally.session import new_work_dir

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_texts():
    """Invented texts with all sorts of blanks, signs and letters."""
    rng = random.Random(3)
    some = ["", " ", "\n", "  x", "a\n\nb", "a\n b", "a \nb", "it's we'll", "½ Ⅷ 12a", "<|endoftext|> x", "tab\tx 　y", "x\x85y", "w " * 5000, "é漢😀", None]
    return some + ["".join(rng.choice("abtheé 19.,'\n ") for _ in range(rng.randint(1, 60))) for _ in range(2000)]


def test_files_hold_every_text_in_order(spark, monkeypatch):
    library = Tokenizer.from_file(FILE)
    texts = made_up_texts()
    docs = spark.createDataFrame([(3 * i - 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    folder = new_work_dir(spark, "ids")
    idfiles.write_ids(docs, folder, FILE, 2)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in idfiles.checksums(idfiles.read_ids(spark, folder)).collect()}
    start, want = 0, {}
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[3 * i - 50] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b c")], "doc_id long, text string")
    for some, count in ((docs, 3), (docs.limit(0), 0)):
        folder = new_work_dir(spark, "ids")
        idfiles.write_ids(some, folder, FILE, 2)
        rows = idfiles.read_ids(spark, folder).orderBy("start").collect()
        assert len(rows) == count
        assert [r.start for r in rows] == [0, 3, 5][:count]


def test_new_words_of_many_texts_are_looked_up_together():
    with open(FILE, encoding="utf-8") as file:
        cache = idfiles.WordCache(file.read())
    library, calls = cache.library, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    cache.library = Counted()
    texts = [f"some word{chr(97 + i % 26)}{chr(97 + i // 26)}, and more." for i in range(600)]
    ids, sizes = cache.encode(pa.array(texts))
    want = [library.encode(text).ids for text in texts]
    assert ids.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want))
    assert len(calls) < 5

"""Test items found in documents, against exact containment over all pairs."""

from __future__ import annotations

import random
import re

from linetally.llm.leaks import find_leaks


def shingles(text, words=5):
    found = re.findall(r"\w+", (text or "").lower())
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def test_finds_every_item_that_documents_hold(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.choice([5, 9, 14, 30, 59, 130])))) for i in range(60)]
    docs = []
    for i in range(150):  # made-up documents, some with a whole, edited or half item inside
        text = [word() for _ in range(rng.choice([3, 40, 700]))]
        if i % 3:
            item = rng.choice(items)[1].split()
            if i % 4 == 0:
                item = item[: len(item) // 2]
            if i % 5 == 0 and len(item) > 40:
                item[20] = word()
            at = rng.randrange(len(text))
            text[at:at] = [w.upper() + "," for w in item]
        docs.append((i, " ".join(text), "clash"))
    docs += [(900, None, ""), (901, "", ""), (902, " . ", ""), (0, items[0][1], "")]
    items += [(900, None), (901, ""), (902, "too short")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, containment string").repartition(3)
    found = find_leaks(frame, spark.createDataFrame(items, "item_id long, text string"))
    got = sorted((r.doc_id, r.item_id, round(r.containment, 6)) for r in found.collect())
    want = []
    for doc, text, _ in docs:
        for item, other in items:
            own = shingles(other)
            if own and len(own & shingles(text)) >= 0.8 * len(own):
                want.append((doc, item, round(len(own & shingles(text)) / len(own), 6)))
    assert got == sorted(want) and len(want) > 50
    assert find_leaks(frame.limit(0), frame.limit(0).withColumnRenamed("doc_id", "item_id")).collect() == []


def test_finds_the_shortest_items_wherever_they_stand(spark):
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("abcdef") for _ in range(6)) for _ in range(n))
    items = [(i, text(5 + i % 8)) for i in range(800)]
    docs = [(i, f"{text(rng.randrange(40))} {item} {text(40)}") for i, item in items]  # made-up documents
    docs.append((-1, f"{items[0][1]} {items[0][1]} {items[1][1]}"))
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    found = find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(-1, 0), (-1, 1)] + [(i, i) for i, _ in items]

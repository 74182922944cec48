"""Benchmark passages in documents against sliding every item along every document; all texts are made up."""

from __future__ import annotations

import random

from tallyspark.llm import decontaminate

RANDOM = random.Random(11)


def some_words(count, kinds=400):
    return [f"w{RANDOM.randrange(kinds)}" for _ in range(count)]


def best_place(doc, item):
    """(n_equal, start) of the item's best place, or None without enough equal words."""
    compared, best = min(20, len(item)), None
    for start in range(1 - len(item), len(doc)):
        first, last = max(-start, 0), min(len(item), len(doc) - start)
        equal = [doc[start + k] == item[k] for k in range(first, last)]
        for at in range(len(equal) - compared + 1):
            found = sum(equal[at:at + compared])
            if 5 * found >= 4 * compared and (best is None or found > best[0]):
                best = found, start
    return best


def test_places_equal_those_of_sliding_items_along_documents(spark):
    items = [some_words(n) for n in (8, 9, 15, 20, 21, 60)] + [["a", "b"] * 15, ["a"] * 12]
    docs = [some_words(120) for _ in range(4)] + [["a", "b"] * 40, ["a"] * 9, ["a"] * 30, []]
    for item in items[:6]:
        for replaced in (0, len(item) // 5, len(item) // 3):
            copy = list(item)
            for at in RANDOM.sample(range(len(item)), replaced):
                copy[at] = "other"
            cut = copy[len(copy) // 3:]
            docs += [some_words(30) + copy + some_words(5), cut, cut + some_words(9), some_words(9) + copy[:25]]
    texts = spark.createDataFrame([(k, " ".join(d)) for k, d in enumerate(docs)] * 2, "doc_id long, text string")
    asked = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] * 2, "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_equal, r.start)
             for r in decontaminate.benchmark_overlaps(texts, asked).collect()}
    want = {(d, i): best_place(doc, item) for d, doc in enumerate(docs) for i, item in enumerate(items)}
    assert found == {pair: place for pair, place in want.items() if place}


def test_short_items_are_found_as_whole_lines(spark):
    docs = spark.createDataFrame([
        (1, "First line\n\n  who wrote\tThis?\r\nlast"), (2, "They asked who wrote this? yesterday"), (3, None),
        (4, "who wrote this?\nwho wrote this?"), (None, "who wrote this?"), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Who wrote this?"), (8, ""), (9, None), (10, " \n ")],
                                  "item_id long, text string")
    found = decontaminate.benchmark_overlaps(docs, items).collect()
    assert sorted(map(tuple, found)) == [(1, 7, 2, 3, 3), (4, 7, 0, 3, 3)]

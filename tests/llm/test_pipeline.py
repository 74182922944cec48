"""The corpus pipeline from tables to packed pieces, on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline


def prose(words, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijk", k=6)) for _ in range(words))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, workdir):
    passage, shared = prose(40, 1), "Subscribe to our weekly letter"
    texts = {1: prose(120, 2), 2: prose(120, 2), 3: prose(90, 3) + " " + passage, 4: "too short", 5: None, 6: "",
             7: prose(3000, 4), 8: prose(80, 5) + "\n" + prose(80, 6)}
    texts |= {20 + k: f"{prose(100, 20 + k)}\n{shared}" for k in range(12)}
    rows = [(k, t, "en", f"site{k}", len(t or "")) for k, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        os.path.join(workdir, "benchmark.parquet"))

    left, docs = [], documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == documents.columns
        left.append({r.doc_id: r.text for r in docs.collect()})
    good, deduped, single, clean = left
    assert set(texts) - set(good) == {4, 5, 6}
    assert set(deduped) == set(good)
    assert sum(shared in t for t in deduped.values()) < 12 and deduped[8] == texts[8]
    assert set(deduped) - set(single) == {2}
    assert set(single) - set(clean) == {3}

    pieces = corpus_pipeline.run(spark, workdir).collect()
    assert {p.doc_id for p in pieces} == set(clean)
    held = {}
    for p in pieces:
        held[p.sequence_id] = held.get(p.sequence_id, 0) + p.length
    assert max(held.values()) <= 1024

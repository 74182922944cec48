"""Periodic runs, source mixes and hard negatives against plain versions of their rules."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import mixing, negatives, periodic, queries


def plain_runs(words: list, min_length: int, min_periods: int) -> list[tuple]:
    """All runs by trying every period."""
    found = []
    for period in range(1, len(words) // min_periods + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = (all(words[k] == words[k + q] for k in range(at, at + length - q)) for q in range(1, period))
            if end > at and length >= max(min_length, min_periods * period) and not any(smaller):
                found.append((at, length, period))
            at = end + 1
    return sorted(found)


def test_suffix_trees_find_the_runs_that_every_period_tried_finds():
    pick = random.Random(5)
    for _ in range(400):
        words = [pick.randrange(pick.choice([1, 2, 4])) for _ in range(pick.randint(1, 30))]
        words += words[:pick.randint(1, 5)] * pick.randint(0, 6)
        for limits in ((6, 4), (3, 2)):
            assert [tuple(r) for r in periodic.runs_of(words, *limits).tolist()] == plain_runs(words, *limits)


# Made-up texts: prose, a chant, nested repeats, white space of all kinds, nothing.
CHANTS = ["one two " * 9 + "end", "x " * 5, "x " * 6, "a b a b a b a b\tc\na b a b a b a b", None, "", " \n ",
          "start " + "ja nein " * 4 + "ja " + "ja " * 30, " ".join(f"w{k % 97}" for k in range(97 * 5)),
          " ".join(f"w{k}" for k in range(5000))]


def test_texts_keep_one_period_of_each_run(spark):
    docs = spark.createDataFrame([*enumerate(CHANTS), (None, CHANTS[0]), (0, CHANTS[0])], "doc_id long, text string")
    got = periodic.collapse_runs(docs.withColumn("runs", F.lit(1))).collect()
    assert len(got) == len(CHANTS) + 2
    for row in got:
        words = (CHANTS[row.doc_id or 0] or "").split()
        runs = plain_runs(words, 6, 4)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in gone)
    most = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in queries.periodic_runs(docs).collect()}
    assert most[0] == (1, 0, 18, 2, 9000) and most[1] == (0, None, None, None, None)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def _mix_docs(spark):
    pick = random.Random(2)
    rows = [(k, "w " * pick.randint(0, 40), source) for k, source in enumerate(
        ["big"] * 900 + ["small"] * 60 + [None] * 60 + ["Z"] * 200)]
    # Odd rows: no words, no text, no id, a repeated row, a source without words.
    return spark.createDataFrame([*rows, (2000, None, "big"), (None, "a b", "Z"), rows[0], (2001, "", "void")],
                                 "doc_id long, text string, source string").repartition(5)


def test_sources_are_taken_near_their_targets(spark):
    docs = _mix_docs(spark)
    plan = mixing.mixing_plan(docs, keep=["doc_id", "source"]).collect()
    sizes = {r.source: r.source_size for r in plan}
    # By code point: Z 5, big 2, small 1, void 5, and null 2. Z, void and null stop at three times their size.
    want = {s: 3 * sizes[s] for s in ("Z", "void", None)}
    rest = sum(sizes.values()) - sum(want.values())
    want |= {"big": rest * 2 / 3, "small": rest / 3}
    assert {r.source: pytest.approx(r.target) for r in plan} == want
    for source in sizes:
        taken = sum(r.copies * r["size"] for r in plan if r.source == source)
        assert abs(taken - want[source]) <= 40
    assert all(0 <= r.copies <= 3 for r in plan) and len(plan) == docs.count()
    again = mixing.mixing_plan(docs.repartition(2), keep=["doc_id", "source"]).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    assert mixing.mixing_plan(docs.limit(0)).count() == 0


def test_the_mix_repeats_whole_rows(spark):
    docs = _mix_docs(spark).withColumn("size", F.lit("kept"))
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns
    assert drawn.count() == mixing.mixing_plan(docs).agg(F.sum("copies")).first()[0]
    assert drawn.join(docs, docs.columns, "left_anti").where("doc_id is not null and source is not null").isEmpty()


def plain_negatives(rows: list[tuple], anchors: set) -> list[tuple]:
    out = []
    for anchor, label, vector in (r for r in rows if r[0] in anchors):
        ranked = sorted((-int(vector @ v), i, other) for i, other, v in rows)
        for score, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            near = [r for r in ranked if r[2] != label and -80 * score <= -100 * r[0] <= -100 * score][:5]
            out += [(anchor, positive, k, r[1], -score, -r[0]) for k, r in enumerate(near, 1)]
    return sorted(out)


def test_slots_answer_every_window(spark, monkeypatch):
    pick = np.random.default_rng(4)
    # Coarse vectors give many ties; the last rows are odd and take no part.
    vectors = pick.integers(-2, 4, (600, 6)) / 256
    labels = pick.integers(0, 3, 600)
    rows = [(k, int(label), v.tolist()) for k, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(1000, None, [1.0]), (1001, 1, None), (1002, 1, [1.0, None]), (1003, 1, [float("nan")]), (1004, 1, [float("inf")])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").repartition(3)
    want = plain_negatives([(k, label, np.floor(np.array(v) * 256)) for k, label, v in rows], set(range(0, 600, 20)))
    # Small cells, so that anchors and rows are divided.
    monkeypatch.setattr(negatives, "CELL_ANCHORS", 7)
    monkeypatch.setattr(negatives, "CELL_ROWS", 90)
    found = negatives.hard_negatives(table, F.col("vec_id") % 20 == 0)
    assert sorted(tuple(r) for r in found.collect()) == want and want
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0

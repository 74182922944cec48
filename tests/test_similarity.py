"""Similarity join, components and label spreading against brute force."""

from __future__ import annotations

import itertools
import random
import re

from tallyspark.operators import similarity


def _grams(key):
    n = re.sub(r"\s+", " ", key).strip()
    return {n[i:i + 3] for i in range(len(n) - 2)} if len(n) >= 3 else set()


# Made-up merchant keys: variants, a chain of near-duplicates and short keys.
KEYS = ["noodle bar ", "noodle  bar", "noodle bars", "noodle barss", "noodle barsss",
        "cafe etoile", "cafe etoil", "fuel stop", "ab", "", "zz top", "fuel stop 2x",
        "pharmacy central", "pharmacy centr", "parcelbay online ", "parcelbay onlin"]


def _brute(keys, t):
    g = {k: _grams(k) for k in keys}
    return {(a, b) for a, b in itertools.combinations(sorted(set(keys)), 2)
            if g[a] and g[b] and len(g[a] & g[b]) / len(g[a] | g[b]) >= t}


def test_prefix_filtered_join_finds_exactly_the_brute_force_pairs(spark):
    keys = spark.createDataFrame([(k,) for k in KEYS], "key string")
    for t in (0.5, 0.8):
        got = {(r.a, r.b) for r in similarity.similar_pairs(keys, t).collect()}
        assert got == _brute(KEYS, t)


def test_names_that_share_a_word_only_are_dropped_in_the_join(spark):
    """400 made-up names with a common word make 79,800 pairs, of which 200 are similar."""
    pick = random.Random(3)
    names = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=14)) + " noodle bar" for _ in range(200)]
    names += [name + "s" for name in names]
    keys = spark.createDataFrame([(k,) for k in names], "key string")
    for t in (0.5, 0.8):
        assert {tuple(r) for r in similarity.similar_pairs(keys, t).select("a", "b").collect()} == _brute(names, t)
        assert similarity.candidate_pairs(similarity.gram_sets(keys), t).count() < 250


def test_components_follow_chains(spark):
    keys = spark.createDataFrame([(k,) for k in KEYS], "key string")
    edges = similarity.similar_pairs(keys, 0.8)
    comps = {r.node: r.component for r in similarity.connected_components(
        keys.selectExpr("key as node"), edges).collect()}
    parent = {k: k for k in KEYS}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k
    for a, b in _brute(KEYS, 0.8):
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in KEYS:
        groups.setdefault(find(k), []).append(k)
    want = {k: min(members) for members in groups.values() for k in members}
    assert comps == want


def test_names_of_equal_grams_join_one_group(spark):
    names = KEYS + ["fuel  stop", " fuel stop", "fuel stop  ", "cafe  etoil"]
    keys = spark.createDataFrame([(k,) for k in names], "key string")
    nodes = keys.selectExpr("key as node")
    groups = [{tuple(r) for r in similarity.connected_components(nodes, links).collect()}
              for links in (similarity.alias_links(keys, 0.8), similarity.similar_pairs(keys, 0.8))]
    assert groups[0] == groups[1]
    # Four spellings of one name need three links, not six.
    assert similarity.alias_links(keys.where("key like '%fuel%stop%' and key not like '%2x'"), 0.8).count() == 3


def test_labels_spread_to_similar_names_only(spark):
    keys = spark.createDataFrame([(k,) for k in KEYS], "key string")
    edges = similarity.similar_pairs(keys, 0.5)
    seeds = spark.createDataFrame([("noodle bar ", "dining"), ("fuel stop", "car/bike/metro")],
                                  "node string, category string")
    out = {r.node: (r.category, r.source) for r in similarity.propagate_labels(
        keys.selectExpr("key as node"), edges, seeds).collect()}
    assert out["noodle bar "] == ("dining", "map")
    assert out["noodle barsss"] == ("dining", "propagated")
    assert out["fuel stop 2x"] == ("car/bike/metro", "propagated")
    assert out["zz top"] == (None, None)


def test_long_chains_are_followed_to_their_end(spark):
    names = [f"n{k:03d}" for k in range(110)]
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    edges = spark.createDataFrame(list(zip(names, names[1:], [0.9] * 109)), "a string, b string, similarity double")
    assert {r.component for r in similarity.connected_components(nodes, edges).collect()} == {"n000"}

"""Merchant-name similarity: an exact set-similarity join and graph propagation.

Names are compared as sets of character 3-grams with Jaccard similarity. The
join is exact but avoids comparing every pair: with grams ordered by global
frequency (rarest first), two sets with Jaccard >= t must share a gram among
the first ``|A| - ceil(t * |A|) + 1`` grams of each (prefix filtering), and
their sizes must be within a factor t (length filtering). Candidates are
generated only from those rare prefix grams. The join itself drops nearly all of
them by the grams that can still be common and by a bit signature of each set, so
only pairs that are most likely similar are written, and these are verified exactly.

Connected components and label propagation iterate joins over the edge list
until nothing changes; every round is checkpointed to the shared checkpoint
folder so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window, functions as F

from tallyspark.operators.components import connected_components, cut_lineage


def gram_sets(keys: DataFrame, key: str = "key", n: int = 3) -> DataFrame:
    """Distinct character n-grams of each key, white space runs collapsed, ends trimmed."""
    norm = F.trim(F.regexp_replace(F.col(key), r"\s+", " "))
    grams = F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.length(norm) - (n - 1)),
        lambda i: F.substring(norm, i, n)))
    return keys.select(key, F.when(F.length(norm) >= n, grams)
                       .otherwise(F.array().cast("array<string>")).alias("grams"))


#: Bits of a set's signature, in 64-bit numbers.
SIGNATURE = [f"s{k}" for k in range(4)]


def _with_signature(sets: DataFrame) -> DataFrame:
    """Sets with a bit for the hash of each gram; differing bits are never more than differing grams."""
    slots = F.transform("grams", lambda gram: F.pmod(F.xxhash64(gram), F.lit(64 * len(SIGNATURE))))
    return sets.withColumn("slots", slots).withColumns({name: F.expr(
        f"aggregate(slots, 0L, (bits, x) -> bits | if(x div 64 = {k}, shiftleft(1L, cast(x % 64 as int)), 0L))")
        for k, name in enumerate(SIGNATURE)}).drop("slots")


def _prefix_tokens(sets: DataFrame, key: str, threshold: float) -> DataFrame:
    """(key, gram, size, left, signature) for the rarest ``size - ceil(t * size) + 1`` grams of each set.

    ``left`` counts the gram and the more frequent ones after it.
    """
    exploded = _with_signature(sets).select(key, F.size("grams").alias("size"), *SIGNATURE, F.explode("grams").alias("gram"))
    freq = exploded.groupBy("gram").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "gram")
    w = Window.partitionBy(key).orderBy("df", "gram")
    prefix_len = F.col("size") - F.ceil(F.lit(threshold) * F.col("size")) + 1
    return ranked.withColumn("r", F.row_number().over(w)).where(F.col("r") <= prefix_len).select(
        key, "gram", "size", (F.col("size") - F.col("r") + 1).alias("left"), *SIGNATURE)


def candidate_pairs(sets: DataFrame, threshold: float, key: str = "key") -> DataFrame:
    """Pairs (a, b), a < b, that hold all similar ones and few others."""
    prefix = _prefix_tokens(sets, key, threshold)
    a, b = prefix.alias("a"), prefix.alias("b")
    both = F.col("a.size") + F.col("b.size")
    differing = sum(F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}"))) for name in SIGNATURE)
    # At the first gram that two sets share, all others that they share are still to come.
    common = F.least("a.left", "b.left")
    cand = a.join(b, (F.col("a.gram") == F.col("b.gram"))
                  & (differing <= both * F.lit((1 - threshold) / (1 + threshold) + 1e-9))
                  & (common >= both * F.lit(threshold / (1 + threshold) - 1e-9))
                  & (F.col("b.size") >= F.lit(threshold) * F.col("a.size"))
                  & (F.col("a.size") >= F.lit(threshold) * F.col("b.size"))
                  & (F.col(f"a.{key}") < F.col(f"b.{key}")))
    return cand.select(F.col(f"a.{key}").alias("a"), F.col(f"b.{key}").alias("b")).distinct()


def similar_pairs(keys: DataFrame, threshold: float, key: str = "key") -> DataFrame:
    """Pairs (a, b), a < b, whose gram sets have Jaccard similarity >= ``threshold``."""
    sets = gram_sets(keys, key).where(F.size("grams") > 0)
    pairs = candidate_pairs(sets, threshold, key)
    ga = sets.select(F.col(key).alias("a"), F.col("grams").alias("ga"))
    gb = sets.select(F.col(key).alias("b"), F.col("grams").alias("gb"))
    scored = pairs.join(ga, "a").join(gb, "b").select(
        "a", "b", (F.size(F.array_intersect("ga", "gb")) / F.size(F.array_union("ga", "gb")))
        .alias("similarity"))
    return scored.where(F.col("similarity") >= F.lit(threshold))


def alias_links(keys: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links that connect what all similar pairs connect.

    Keys with equal gram sets, such as those that differ in spaces only, are each linked to
    the first of them, and only these first keys are compared with others.
    """
    sets = gram_sets(keys).where(F.size("grams") > 0).select("key", F.array_sort("grams").alias("grams"))
    firsts = cut_lineage(sets.groupBy("grams").agg(F.min("key").alias("first")))
    alike = sets.join(firsts, "grams").where(F.col("key") != F.col("first")).select(
        F.col("first").alias("a"), F.col("key").alias("b"))
    return similar_pairs(firsts.select(F.col("first").alias("key")), threshold).select("a", "b").unionByName(alike)


def merchant_alias_groups(ledger: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Merchant keys of card rows grouped into clusters of spelling variants."""
    keys = ledger.where(F.col("card_number") != -1).select(
        F.coalesce("business_or_person", F.lit("")).alias("key")).distinct()
    keys = cut_lineage(keys)
    edges = alias_links(keys, threshold)
    comps = connected_components(keys.select(F.col("key").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("business_or_person"), F.col("component").alias("group_key"), "size")


def propagate_labels(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Spread seed labels over weighted edges until no label changes.

    ``seeds`` (node, category) keep their labels. In each round every
    unlabelled node with labelled neighbours takes the category with the
    largest total edge weight among them (ties: smaller category), recording
    the round and the winning weight share. Labels, once given, stay, so the
    rounds end when one assigns nothing: at most the graph's diameter.
    """
    both = edges.select("a", "b", F.col("similarity").alias("w")).unionByName(
        edges.select(F.col("b").alias("a"), F.col("a").alias("b"), F.col("similarity").alias("w")))
    both = cut_lineage(both)
    seeded = nodes.join(seeds, "node", "left").select(
        "node", "category",
        F.when(F.col("category").isNotNull(), F.lit("map")).alias("source"),
        F.when(F.col("category").isNotNull(), F.lit(0)).alias("round"),
        F.when(F.col("category").isNotNull(), F.lit(1.0)).alias("score"))
    state = cut_lineage(seeded)
    for rnd in count(1):
        votes = both.join(state.where(F.col("category").isNotNull())
                          .select(F.col("node").alias("a"), "category"), "a")
        per = votes.groupBy(F.col("b").alias("node"), "category").agg(F.sum("w").alias("weight"))
        # Largest weight first, then the smaller category.
        best = per.groupBy("node").agg(
            F.min(F.struct((-F.col("weight")).alias("nw"), F.col("category").alias("c")))
            .alias("_w"),
            F.sum("weight").alias("_total"))
        choice = best.select("node", F.col("_w.c").alias("cand"),
                             (-F.col("_w.nw") / F.col("_total")).alias("cand_score"))
        nxt = state.join(choice, "node", "left")
        take = F.col("category").isNull() & F.col("cand").isNotNull()
        nxt = nxt.select(
            "node",
            F.when(take, F.col("cand")).otherwise(F.col("category")).alias("category"),
            F.when(take, F.lit("propagated")).otherwise(F.col("source")).alias("source"),
            F.when(take, F.lit(rnd)).otherwise(F.col("round")).alias("round"),
            F.when(take, F.col("cand_score")).otherwise(F.col("score")).alias("score"),
            take.alias("changed"))
        nxt = cut_lineage(nxt)
        state = nxt.drop("changed")
        if nxt.where(F.col("changed")).isEmpty():
            break
    return state


def label_propagation(ledger: DataFrame, merchant_labels: DataFrame, categories: DataFrame,
                      threshold: float = 0.5) -> DataFrame:
    """Categories for the ledger's merchant keys, spread from map labels to similar names.

    Nodes are distinct merchant keys of card rows; edges link keys whose
    3-gram Jaccard similarity is at least ``threshold``, weighted by it. Seeds
    are the keys' map labels (lowest valid label_id).
    """
    from tallyspark.operators.labels import map_labels

    keys = cut_lineage(ledger.where(F.col("card_number") != -1).select(
        F.coalesce("business_or_person", F.lit("")).alias("key")).distinct())
    edges = similar_pairs(keys, threshold)
    seeds = map_labels(merchant_labels, categories).select(
        F.col("business_or_person").alias("node"), "category")
    out = propagate_labels(keys.select(F.col("key").alias("node")), edges, seeds)
    return out.select(F.col("node").alias("business_or_person"), "category", "source",
                      "round", "score")

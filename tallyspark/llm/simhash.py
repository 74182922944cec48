"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Distinct fingerprints are dealt to shards so that any two within the radius meet
in at least one: the 64 bits are cut into more blocks than the radius has bits,
and a shard holds the fingerprints that agree on some of the blocks. In each
shard a BK-tree (children keyed by their Hamming distance to the parent) answers
all searches, following only edges within the radius. A crowded shard is split
into several trees of bounded size, and every fingerprint of the shard visits
each of them. Links join into components; only links that connect two parts of a
shard are kept, so a large group of copies never turns into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.operators.components import component_stars, cut_lineage

#: Members up to which a tree's node is a leaf.
LEAF = 4
#: Fingerprints that a shard should have at most, if they were spread evenly.
SHARD_SIZE = 2048
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of one text: bit k is 1 if it is set in over half of the shingles' hashes.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; one
    without words has the fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    shingles = [joined[a:b] for a, b in zip(starts, ends[min(shingle, len(words)) - 1:])]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(42))), dtype=">u8").astype(np.uint64)
    # Eight counters of eight bits stand side by side in a number; 255 additions never overflow one.
    groups, counts = np.arange(0, len(hashes), 255), np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, groups)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, bits) of every document; ``bits`` is the fingerprint as a signed long."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "bits": bits.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, bits long")


def build_tree(bits: np.ndarray, members: np.ndarray) -> tuple:
    """A BK-tree: a leaf of a few members, or a parent and its subtrees by distance."""
    if len(members) <= LEAF:
        return members, {}
    parent, rest = members[:1], members[1:]
    distance = np.bitwise_count(bits[rest] ^ bits[parent])
    return parent, {int(d): build_tree(bits, rest[distance == d]) for d in np.unique(distance)}


def search_tree(tree: tuple, bits: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[tuple]:
    """Arrays (asked, found) of all pairs within the radius, a node of the tree at a time."""
    members, children = tree
    distance = np.bitwise_count(bits[asked][:, None] ^ bits[members][None, :])
    row, col = np.nonzero(distance <= radius)
    yield asked[row], members[col]
    for edge, child in children.items():
        near = asked[np.abs(distance[:, 0].astype(np.int64) - edge) <= radius]
        if len(near):
            yield from search_tree(child, bits, near, radius)


def spanning_links(bits: np.ndarray, in_tree: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the same parts as all links between members of the tree and the others.

    If all members are in the tree, they are searched among themselves.
    """
    # numpy counts the bits of a signed number's absolute value.
    bits, everyone = bits.view(np.uint64), np.arange(len(bits))
    asked = everyone if in_tree.all() else everyone[~in_tree]
    part, links = everyone.copy(), []
    for left, right in search_tree(build_tree(bits, everyone[in_tree]), bits, asked, radius):
        while len(apart := np.flatnonzero(part[left] != part[right])):
            a, b = int(left[apart[0]]), int(right[apart[0]])
            links.append((a, b))
            part[part == part[a]] = part[b]
            left, right = left[apart], right[apart]
    return links


def _shard_keys(bits: Column, radius: int, blocks: int) -> Column:
    """For each choice of ``blocks - radius`` blocks, a hash of the bits in them."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(k), bits.bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])


def blocks_for(count: int, radius: int) -> int:
    """The fewest blocks, and so the fewest shards for each fingerprint, that keep shards small."""
    blocks = radius + 1
    while count > SHARD_SIZE << 64 * (blocks - radius) // blocks:
        blocks += 1
    return blocks


def near_links(points: DataFrame, radius: int, blocks: int | None = None, tree_size: int = 4096) -> DataFrame:
    """(a, b): links between ``node``s whose ``bits`` differ in at most ``radius`` places.

    The links connect exactly what all such pairs connect. ``points`` has one row
    for each distinct ``bits``. ``blocks`` (over ``radius``) sets how finely shards
    are cut; more blocks mean smaller shards and more of them for each point. By default
    it follows the number of points.
    """
    blocks = blocks or blocks_for(points.count(), radius)
    keyed = points.select("node", "bits", F.explode(
        _shard_keys(F.col("bits"), radius, blocks)).alias("shard"))
    trees = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "shard", F.ceil(F.col("n") / tree_size).alias("trees"))
    # Member of tree i meets tree j of its shard in the group (i, j) with i <= j.
    own = F.pmod(F.xxhash64("bits"), F.col("trees"))
    met = (keyed.join(trees, "shard").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
           .select(F.xxhash64("shard", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"),
                   (F.col("own") <= F.col("other")).alias("in_tree"), "node", "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches, "meeting"):
            meeting, in_tree = group["meeting"], group["in_tree"]
            edges = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1], [True]]))
            found = []
            for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
                if in_tree[begin:end].any():
                    links = spanning_links(group["bits"][begin:end], in_tree[begin:end], radius)
                    found += [(begin + a, begin + b) for a, b in links]
            if found:
                pairs = group["node"][np.array(found)]
                yield pa.RecordBatch.from_pydict({"a": pairs[:, 0].copy(), "b": pairs[:, 1].copy()})

    return (met.repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(link, "a long, b long"))


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted batches, cut anew so that no group of equal keys is divided."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
        held = new if held is None else {n: np.concatenate([held[n], new[n]]) for n in new}
        last = int(np.searchsorted(held[key], held[key][-1]))
        if last:
            yield {n: c[:last] for n, c in held.items()}
            held = {n: c[last:] for n, c in held.items()}
    if held is not None:
        yield held


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, bits, component_id) for each document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of at
    most ``radius`` differing bits, the document itself included; it is null if no
    document there has a ``doc_id``. Texts without
    words share the fingerprint 0. A repeated ``doc_id`` gives as many rows; an
    empty table gives none; other columns are ignored.
    """
    marks = cut_lineage(fingerprints(docs, shingle))
    return marks.join(_fingerprint_groups(marks, radius), "bits").select("doc_id", "bits", "component_id")


def _fingerprint_groups(marks: DataFrame, radius: int) -> DataFrame:
    """(bits, component_id) for each different fingerprint."""
    points = cut_lineage(marks.groupBy("bits").agg(F.min("doc_id").alias("first")))
    stars = component_stars(near_links(points.select(F.col("bits").alias("node"), "bits"), radius))
    parts = points.join(stars.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("part"))
    lowest = parts.groupBy("part").agg(F.min("first").alias("component_id"))
    return parts.join(lowest, "part").select("bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with all its columns.

    Rows that repeat this ``doc_id`` stay, since nothing tells which of them to keep.
    So do rows without ``doc_id``, unless their group has a document with one.
    """
    marks = cut_lineage(fingerprints(docs, shingle))
    groups = cut_lineage(_fingerprint_groups(marks, radius))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col("doc_id").alias("doc_id"),
                       F.col("text").alias("text"))
    first = marks.join(groups, "bits").where("doc_id = component_id").select("doc_id").distinct()
    named = rows.join(first, "doc_id", "left_semi").select("row")
    # Rows without doc_id are known by a hash of their text.
    nameless = rows.where(F.col("doc_id").isNull()).withColumn("hash", F.xxhash64("text"))
    texts = fingerprints(nameless.select(F.col("hash").alias("doc_id"), "text"), shingle)
    alone = (texts.join(groups.where(F.col("component_id").isNull()), "bits")
             .select(F.col("doc_id").alias("hash")).distinct())
    return named.unionByName(nameless.join(alone, "hash", "left_semi").select("row")).select("row.*")

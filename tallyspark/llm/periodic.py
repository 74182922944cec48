"""Stretches of text that repeat the same few words over and over, found and collapsed.

A run is a longest stretch of words that repeats with one period. Every run holds a
Lyndon word of its period's length as the longest one at its place, in the usual order of
words or in the reverse one. So each place gives two candidate periods, and each candidate
is extended in both directions as far as the words keep the period. Both extensions are
longest common extensions: the depth of the lowest common ancestor of two leaves in a suffix
tree (Ukkonen) of the words, and of the words read backwards. Its Euler tour, written down
as the depths between neighbouring leaves, answers each with a range minimum.

A run of four periods or more repeats each of its word triples three times. Passages
without such triples can't be part of a run, so trees are built for the others only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.words import TextBlock, mix, seeded, text_blocks, whole_windows, window_hashes

#: Words in the passages whose repetition decides where a run may be.
GRAM = 3


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers from 0 on."""

    def __init__(self, values: list[int]):
        # The end mark is smaller than all values, so every suffix has a leaf of its own.
        self.values = [*values, -1]
        self.children: list[dict[int, int] | None] = [None, {}]
        self.first, self.stop, self.link, self.leaves = [0, 0], [0, 0], [0, 0], []
        self._build()

    def _node(self, first: int, stop: int, inner: bool) -> int:
        self.children.append({} if inner else None)
        self.first.append(first)
        self.stop.append(stop)
        self.link.append(0)
        return len(self.first) - 1

    def _build(self) -> None:
        values, children, first, stop, link = self.values, self.children, self.first, self.stop, self.link
        root = node = 1
        edge = length = waiting = 0
        for at, value in enumerate(values):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                below = children[node].get(values[edge])
                if below is None:
                    branch = node
                else:
                    size = min(stop[below], at + 1) - first[below]
                    if length >= size:
                        node, edge, length = below, edge + size, length - size
                        continue
                    if values[first[below] + length] == value:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    branch = self._node(first[below], first[below] + length, True)
                    children[node][values[edge]] = branch
                    first[below] += length
                    children[branch][values[first[below]]] = below
                leaf = self._node(at, len(values), False)
                children[branch][value] = leaf
                # Leaves come in the order of their suffixes.
                self.leaves.append(leaf)
                if unlinked:
                    link[unlinked] = branch
                unlinked = branch
                waiting -= 1
                if node == root and length:
                    length, edge = length - 1, at - waiting + 1
                else:
                    node = link[node] or root

    def tour(self, backwards: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each suffix, and the depth at which each leaf parts from the one before it.

        ``backwards`` turns the order of values around; the end mark stays the smallest.
        """
        suffix = {leaf: k for k, leaf in enumerate(self.leaves)}
        order, depths, stack = [], [], [(1, 0, 0)]
        while stack:
            node, above, parted = stack.pop()
            below = self.children[node]
            if below is None:
                order.append(suffix[node])
                depths.append(parted)
                continue
            depth = above + self.stop[node] - self.first[node]
            keys = sorted(below, reverse=not backwards)
            if backwards and keys[0] == -1:
                keys = [*keys[1:], -1]
            stack += [(below[key], depth, depth) for key in keys[:-1]]
            stack.append((below[keys[-1]], depth, parted))
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        return rank, np.array(depths, dtype=np.int32)


class CommonExtensions:
    """How many values agree from two places on, in constant time for each question."""

    def __init__(self, rank: np.ndarray, depths: np.ndarray):
        self.rank, self.levels = rank, [depths]
        while 2 << len(self.levels) - 1 <= len(depths):
            low, step = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(low[:-step], low[step:]))

    def ask(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The common lengths of the suffixes at ``left`` and those at other places ``right``."""
        a, b = self.rank[left], self.rank[right]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.levels[k][low[own]], self.levels[k][high[own] - (1 << int(k))])
        return found


def _lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place: it ends where the next smaller suffix begins."""
    ranks, ends, stack = rank.tolist(), [0] * len(rank), []
    for at, own in enumerate(ranks):
        while stack and ranks[stack[-1]] > own:
            ends[stack.pop()] = at
        stack.append(at)
    return np.array(ends[:-1], dtype=np.int64) - np.arange(len(rank) - 1)


def runs_of(values: list[int], min_length: int, min_periods: int) -> np.ndarray:
    """(start, length, period) of all runs of a list of numbers, by start, then period."""
    count = len(values)
    tree = SuffixTree(values)
    rank, depths = tree.tour()
    ahead = CommonExtensions(rank, depths)
    behind = CommonExtensions(*SuffixTree(values[::-1]).tour())
    period = np.concatenate([_lyndon_lengths(rank), _lyndon_lengths(tree.tour(backwards=True)[0])])
    at = np.tile(np.arange(count), 2)
    inside = at + period < count
    at, period = at[inside], period[inside]
    end = at + period + ahead.ask(at, at + period)
    # Read backwards, place k is place count - 1 - k; the first word has none before it.
    begin, more = at.copy(), at > 0
    begin[more] -= behind.ask(count - at[more], count - at[more] - period[more])
    length = end - begin
    long = length >= np.maximum(min_length, min_periods * period)
    return np.unique(np.stack([begin, length, period], axis=1)[long], axis=0)


def _passages(block: TextBlock, hashes: np.ndarray, min_length: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """(first, stop) of stretches of words that hold all runs: each triple comes back often enough."""
    grams, at = window_hashes(hashes, GRAM), whole_windows(block, GRAM)
    part, least = block.text_of_word[at], min(min_periods - 1, min_length - GRAM + 1)
    while len(at):
        key = mix(grams[at] + part.astype(np.uint64) * seeded(1))
        _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        often = counts[inverse] >= least
        left, before = at[often], part[often]
        new = np.concatenate([[True], (np.diff(left) != 1) | (np.diff(before) != 0)])[:len(left)]
        part = np.cumsum(new)
        enough = (np.bincount(part, minlength=1) >= min_length - GRAM + 1)[part]
        if enough.all() and often.all():
            edges = np.flatnonzero(new)
            yield from zip(left[edges].tolist(), (left[np.append(edges[1:], len(left)) - 1] + GRAM).tolist())
            return
        at, part = left[enough], part[enough]


def collapse_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """(doc_id, text, n_words, runs): the runs of each document, and its text with one period of each.

    A run is a stretch of at least ``min_length`` words and ``min_periods`` (two or more)
    periods that no neighbouring word extends; its period is the smallest. ``runs`` lists
    (start, length, period) in words, by start, then period. From ``text`` every word is
    gone that some run holds after its first period; the others are joined by single spaces.

    Null and empty texts have no words and no runs and give an empty text. Repeated rows
    give repeated results; an empty table gives none; other columns are ignored.
    """
    if min_periods < 2 or min_length <= min_periods:
        raise ValueError("a run needs two periods or more, and more words than periods")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes = block.hashes()
                found, edges = [np.zeros((0, 3), np.int64)], np.zeros(len(hashes) + 1, dtype=np.int64)
                for first, stop in _passages(block, hashes, min_length, min_periods):
                    values = np.unique(hashes[first:stop], return_inverse=True)[1].tolist()
                    found.append(runs_of(values, min_length, min_periods) + [first, 0, 0])
                begin, length, period = np.concatenate(found).T
                np.add.at(edges, begin + period, 1)
                np.add.at(edges, begin + length, -1)
                keep = np.cumsum(edges)[:-1] == 0
                texts = [b" ".join(compress((text or "").encode().split(), keep[a:b].tolist())) for text, a, b in zip(
                    batch.column("text").slice(block.first_row, len(block)).to_pylist(), block.bounds, block.bounds[1:])]
                text = np.searchsorted(block.bounds, begin, "right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(begin - block.bounds[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"])
                places = np.searchsorted(begin, block.bounds).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(block.first_row, len(block)),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": np.diff(block.bounds),
                    "runs": pa.ListArray.from_arrays(pa.array(places), runs)})

    return docs.select("doc_id", "text").mapInArrow(
        collapse, "doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>")

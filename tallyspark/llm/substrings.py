"""Passages that an earlier document, or an earlier place, already has, removed word by word.

Seeds: the smallest hash among the runs of a few words in a window is its anchor, so
equal windows have equal anchors. Neighbouring windows with one anchor form a stretch.
Extension: where an anchor always stands in the same stretch, whole stretches are
compared, otherwise each of their windows. What follows the first of equal stretches or
windows is a repeat, and those that overlap make up the maximal repeats.

Two filters of fixed size tell which anchors occur twice, and which in different
stretches. A passage that a third of all documents share costs a few rows for each
place, never a pair of places. Full filters would only let more rows through to the
comparison, so results do not depend on their size. Stretches and windows are compared
by 64-bit hashes: among a trillion of them, fewer than one in ten million is mistaken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.words import TextBlock, mix, text_blocks, whole_windows, window_hashes

ANCHOR_WORDS = 8
#: Bits of each anchor filter as a power of two: 16 megabytes.
FILTER_BITS = 27


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``size`` values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = best(values[:-step], values[step:])
        width += step
    return values


@dataclass
class Stretches:
    """Neighbouring windows of one text that have the same anchor."""

    first: np.ndarray      # first word of each stretch
    windows: np.ndarray    # number of its windows
    anchor: np.ndarray
    content: np.ndarray    # a hash of all its words
    single: np.ndarray     # a hash of each window of the block

    @classmethod
    def of(cls, block: TextBlock, hashes: np.ndarray, length: int) -> Stretches:
        at = whole_windows(block, length)
        if not len(at):
            return cls(at, at, *[np.zeros(0, np.uint64)] * 3)
        grams = window_hashes(hashes, ANCHOR_WORDS)
        low = _sliding(grams, length - ANCHOR_WORDS + 1, np.minimum)
        # The next window has another anchor if this one's stands at its start, or if a smaller one comes in.
        ends = np.append(grams[at[:-1]] == low[at[:-1]], True)
        ends[:-1] |= (low[at[1:]] < low[at[:-1]]) | (np.diff(at) != 1)
        last = at[ends]
        first = at[np.concatenate([[True], ends[:-1]])]
        whole = window_hashes(hashes, length)
        # A stretch is shorter than two windows, so its first and last window hold all of its words.
        content = mix(whole[first] * np.uint64(3) + whole[last] + (last - first).astype(np.uint64))
        return cls(first, last - first + 1, low[first], content, whole)


@dataclass
class AnchorFilters:
    """Bits for the anchors found twice or more, and for those found in different stretches."""

    repeated: np.ndarray
    varied: np.ndarray

    def candidates(self, block: TextBlock, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, number of windows, hash) of all stretches and single windows to compare."""
        found = Stretches.of(block, hashes, length)
        slot = found.anchor >> np.uint64(64 - FILTER_BITS)
        number, bit = (slot >> np.uint64(6)).astype(np.int64), slot & np.uint64(63)
        repeated, varied = ((bits[number] >> bit & np.uint64(1)).astype(bool) for bits in (self.repeated, self.varied))
        whole, count = repeated & ~varied, found.windows[varied]
        single = np.repeat(found.first[varied] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return (np.concatenate([found.first[whole], single]),
                np.concatenate([found.windows[whole], np.ones(len(single), np.int64)]),
                np.concatenate([found.content[whole], found.single[single]]))


def _anchor_filters(docs: DataFrame, length: int) -> AnchorFilters:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                found = Stretches.of(block, block.hashes(), length)
                yield pa.RecordBatch.from_pydict(
                    {"anchor": found.anchor.view(np.int64), "content": found.content.view(np.int64)})

    slot = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 as int))")
    numbers = (docs.select("text").mapInArrow(find, "anchor long, content long").groupBy("anchor")
               .agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
               .where("n > 1").groupBy(F.shiftright(slot, 6).alias("number"))
               .agg(F.bit_or(bit).alias("repeated"),
                    F.bit_or(F.when(F.col("low") != F.col("high"), bit).otherwise(F.lit(0))).alias("varied")).toArrow())
    filters = []
    for name in ("repeated", "varied"):
        bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
        bits[numbers.column("number").to_numpy()] = numbers.column(name).to_numpy()
        filters.append(bits.view(np.uint64))
    return AnchorFilters(*filters)


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """(doc_id, text, n_words, n_removed): each document without what repeats earlier text.

    A word goes if a window of ``length`` words around it also starts earlier: in a
    document with a smaller ``doc_id``, or earlier in the same one. The words left
    are joined by single spaces. ``length`` must be over eight.

    Null and empty texts have no words and give an empty text. Rows alike in
    ``doc_id`` and text are one document; those with one ``doc_id`` and different
    texts are ordered by a hash of the text. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.shiftrightunsigned(F.xxhash64("text"), 40).alias("copy"))
    filters = _anchor_filters(docs, length)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes = block.hashes()
                at, _, content = filters.candidates(block, hashes, length)
                text = block.text_of_word[at]
                rows = pa.array(text + block.first_row)
                place = np.asarray(batch.column("copy"))[text + block.first_row] << 32 | at - block.bounds[text]
                yield pa.RecordBatch.from_pydict({
                    "content": content.view(np.int64),
                    "doc_id": batch.column("doc_id").take(rows), "place": place})

    firsts = (docs.mapInArrow(places, "content long, doc_id long, place long")
              .groupBy("content").agg(F.min(F.struct("doc_id", "place")).alias("first"))
              .groupBy(F.col("first.doc_id").alias("_doc"), F.shiftright("first.place", 32).alias("_copy"))
              .agg(F.collect_list(F.col("first.place").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).alias("firsts")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("firsts")
            for block in text_blocks(batch.column("text")):
                hashes = block.hashes()
                starts, windows, _ = filters.candidates(block, hashes, length)
                part = own.slice(block.first_row, len(block))
                origin = np.repeat(block.bounds[:-1], part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                first = np.zeros(len(hashes) + 1, dtype=bool)
                first[part.flatten().to_numpy(zero_copy_only=False) + origin] = True
                again = ~first[starts]
                starts, ends = starts[again], (starts + windows + length - 1)[again]
                edges = np.bincount(starts, minlength=len(first)) - np.bincount(ends, minlength=len(first))
                keep = np.cumsum(edges)[:len(hashes)] == 0
                texts = []
                for k, text in enumerate(batch.column("text").slice(block.first_row, len(block)).to_pylist()):
                    words = (text or "").encode().split()
                    texts.append(b" ".join(compress(words, keep[block.bounds[k]:block.bounds[k + 1]].tolist())))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(block.first_row, len(block)),
                    "text": pa.array(texts, pa.binary()).cast(pa.string()),
                    "n_words": np.diff(block.bounds), "n_removed": block.per_text(~keep)})

    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("copy") == F.col("_copy"))
    return (docs.join(firsts, same, "left").select("doc_id", "text", "firsts")
            .mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long"))

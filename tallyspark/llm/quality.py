"""Quality rules for documents, with repetition measured on a suffix array of words.

All suffixes of a text are sorted word by word (prefix doubling). The longest
common prefix of neighbours in that order gives, for each word, the longest
passage that starts there and is found elsewhere in the same text: the depth of
the deepest longest-common-prefix interval that holds the suffix. The union of
these passages is the repeated part of the text. A document is rejected if this
part or its longest passage is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.words import IS_SPACE, TextBlock, mix, text_blocks

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[[ord(c) for c in SYMBOLS]] = True

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, longest_repeat long, covered_words long, "
          "base_failed boolean, kept boolean")


def repeat_lengths(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words in the longest passage that starts at each word and recurs in its own text.

    ``words`` holds word hashes and ``text`` the number of the text of each word.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    # Equal words of different texts count as different, so no passage crosses texts.
    order, rank, repeated = _groups(mix(words + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    levels, step = [rank], 1
    active = order[repeated]
    while len(active):
        after = active + step
        follows = np.where((after < n) & (text[np.minimum(after, n - 1)] == text[active]),
                           rank[np.minimum(after, n - 1)] + 1, 0)
        old = rank[active]
        order, place, repeated = _groups(old * (n + 1) + follows)
        # Suffixes keep their group's place in the whole order and are sorted within it.
        first = np.full(len(active), 0)
        sorted_old = old[order]
        opens = np.flatnonzero(np.concatenate([[True], sorted_old[1:] != sorted_old[:-1]]))
        first[order] = np.repeat(opens, np.diff(np.append(opens, len(active))))
        rank = rank.copy()
        rank[active] = old + place - first
        levels.append(rank)
        active, step = active[order[repeated]], step * 2
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    common = _common_prefixes(suffixes, levels)
    lengths = np.empty(n, dtype=np.int64)
    lengths[suffixes] = np.maximum(np.append(0, common), np.append(common, 0))
    return lengths


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted order; for each key the place where its equals begin; whether sorted keys have equals."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
    opens = np.flatnonzero(new)
    sizes = np.diff(np.append(opens, len(keys)))
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.repeat(opens, sizes)
    return order, rank, np.repeat(sizes > 1, sizes)


def _common_prefixes(suffixes: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Common words of each two neighbouring suffixes, from the ranks of every doubling step."""
    common = np.zeros(len(suffixes) - 1, dtype=np.int64)
    pairs = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    left, right, length = suffixes[pairs], suffixes[pairs + 1], np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank = np.append(levels[level], -1)
        same = np.flatnonzero(rank[left] == rank[right])
        for side in (left, right, length):
            side[same] += 1 << level
    common[pairs] = length
    return common


def covered_words(block: TextBlock, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Words of each text in the union of passages given by first word and length."""
    n = len(block.starts)
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return block.per_text(np.cumsum(edges[:n]) > 0)


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    seen, count = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\r\x0b\x0c"):
            count += line in seen
            seen.add(line)
    return count


def _measure(texts: pa.Array, min_repeat: int, max_covered: float, max_repeat: int) -> Iterator[dict]:
    for block in text_blocks(texts):
        n_words = np.diff(block.bounds)
        lengths = repeat_lengths(block.hashes(), block.text_of_word)
        threes = np.flatnonzero(lengths >= 3)
        repeat_words = covered_words(block, threes, np.full(len(threes), 3))
        long = np.flatnonzero(lengths >= min_repeat)
        covered = covered_words(block, long, lengths[long])
        longest = np.zeros(len(block), dtype=np.int64)
        np.maximum.at(longest, block.text_of_word[long], lengths[long])
        begins_char = (block.data & 0xC0) != 0x80
        failed = (n_words < 50) | (100 * repeat_words > 50 * n_words)
        yield {
            "n_words": n_words,
            "word_chars": block.per_text(begins_char & ~IS_SPACE[block.data], block.offsets),
            "n_symbols": block.per_text(_IS_SYMBOL[block.data], block.offsets),
            "n_repeat_words": repeat_words, "longest_repeat": longest, "covered_words": covered,
            "base_failed": failed,
            "kept": ~failed & (covered <= max_covered * n_words) & (longest <= max_repeat),
        }


def quality_report(docs: DataFrame, min_repeat: int = 10, max_covered: float = 0.5,
                   max_repeat: int = 100) -> DataFrame:
    """One row per document: its measures and whether it is kept.

    A document fails the base rules with under 50 words, or if over half of its
    words lie in three-word windows found twice or more. It fails the suffix
    rules if repeated passages of ``min_repeat`` or more words cover over
    ``max_covered`` of it, or if one has over ``max_repeat`` words.

    Null and empty texts have no words and fail. Repeated rows give repeated
    results; an empty table gives none; columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            parts = list(_measure(texts, min_repeat, max_covered, max_repeat))
            if not parts:
                continue
            found = {k: pa.array(np.concatenate([p[k] for p in parts])) for k in parts[0]}
            found["doc_id"] = ids
            found["n_dup_lines"] = pa.array([duplicate_lines(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_pydict({k.split()[0]: found[k.split()[0]] for k in RESULT.split(", ")})

    return docs.select("doc_id", "text").mapInArrow(measure, RESULT)


def keep_good(docs: DataFrame, **rules) -> DataFrame:
    """The documents that pass, with all their columns; rules as in ``quality_report``.

    The verdict is computed beside the row, so no join is needed and repeated
    ``doc_id`` values are judged row by row.
    """
    schema = docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = {"min_repeat": 10, "max_covered": 0.5, "max_repeat": 100} | rules
        for batch in batches:
            parts = [p["kept"] for p in _measure(batch.column("text"), **limits)]
            if parts:
                yield batch.filter(pa.array(np.concatenate(parts)))

    return docs.mapInArrow(keep, schema)

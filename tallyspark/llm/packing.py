"""Packing tokenized documents into sequences of one length, with few gaps.

Packing looks at lengths only, and there are at most as many lengths as a
sequence has places. So the plan is made on the counts of pieces by length:
first the dominance reduction of Martello and Toth fixes sets of pieces that some
best packing surely holds, then best-fit decreasing packs what is left. The plan
is a short table of patterns and their numbers of repetitions. Each piece finds
its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tallyspark.llm.tokens import encoder, vocabulary_path
from tallyspark.operators.components import cut_lineage

#: Lengths and how many pieces of each stand in one sequence; and the number of such sequences.
Pattern = tuple[tuple[tuple[int, int], ...], int]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, capacity: int, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Token pieces of each document, the end id included; the first of a long one may be shorter."""
    content = open(vocabulary_path(tokenizer), encoding="utf-8").read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows, part = [], batch.slice(at, 256)
                ids = encoder(content).encode(part.column("text").to_pylist())
                for doc_id, own in zip(part.column("doc_id").to_pylist(), ids):
                    own += end
                    total = len(own) // 4
                    edges = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, k, a, b - a, zlib.crc32(own[4 * a:4 * b]))
                             for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                names = [c.split()[0] for c in PIECES.split(", ")]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def dominant_sets(counts: Counter, capacity: int) -> list[Pattern]:
    """Take out of ``counts`` the sets that dominate all others holding their largest piece.

    A piece that nothing fits beside stands alone. If a single further piece can
    join it, or one fills the sequence, the largest that fits dominates. If two can
    join but not three, the largest single one dominates if it is at least as long
    as any pair that fits.
    """
    fixed: list[Pattern] = []
    for length in sorted(counts, reverse=True):
        while counts[length]:
            room, n = capacity - length, counts[length]
            counts[length] -= 1
            small = _smallest(counts, 3)
            partner = next((p for p in range(min(room, capacity), 0, -1) if counts[p]), 0)
            counts[length] += 1
            if not partner:
                fixed.append((((length, 1),), n))
                counts[length] = 0
                continue
            one_only = sum(small[:2]) > room or len(small) < 2
            two_only = sum(small) > room or len(small) < 3
            if not (partner == room or one_only or two_only and partner >= _best_pair(counts, length, room)):
                break
            if partner == length:
                times = n // 2 if partner == room or one_only else 1
                fixed.append((((length, 2),), times))
                counts[length] -= 2 * times
            else:
                times = min(n, counts[partner]) if partner == room or one_only else 1
                fixed.append((((length, 1), (partner, 1)), times))
                counts[length] -= times
                counts[partner] -= times
    return fixed


def _smallest(counts: Counter, number: int) -> list[int]:
    found: list[int] = []
    for length in sorted(k for k, n in counts.items() if n):
        found += [length] * min(counts[length], number - len(found))
        if len(found) == number:
            break
    return found


def _best_pair(counts: Counter, taken: int, room: int) -> int:
    """The largest sum of two further pieces that fits the room."""
    left = counts - Counter([taken])
    lengths, best = sorted(left), 0
    for a in lengths:
        b = next((b for b in reversed(lengths) if a + b <= room and (a != b or left[a] > 1)), 0)
        best = max(best, a + b if b else 0)
    return best


def best_fit(counts: Counter, capacity: int) -> list[Pattern]:
    """Best-fit decreasing: each piece, longest first, joins the fullest sequence with room for it."""
    open_by_room: dict[int, list[Pattern]] = {}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = next((r for r in range(length, capacity) if open_by_room.get(r)), capacity)
            # What fits once into the fullest sequence goes on there while there is room.
            held, times = open_by_room[room].pop() if room < capacity else ((), left)
            each = min(room // length, left)
            used = min(times, left // each)
            open_by_room.setdefault(room - each * length, []).append((held + ((length, each),), used))
            if room < capacity and used < times:
                open_by_room[room].append((held, times - used))
            left -= each * used
    return [pattern for patterns in open_by_room.values() for pattern in patterns]


def plan_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold exactly the counted pieces."""
    left = Counter({length: n for length, n in counts.items() if n})
    return dominant_sets(left, capacity) + best_fit(+left, capacity)


def _places(patterns: list[Pattern]) -> dict[str, np.ndarray]:
    """For each length, ranks in steps: from which rank on, which sequence, how many in each, and where."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        offset = 0
        for length, each in pattern:
            rows.append((length, taken[length], sequence, each, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table.T))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None,
                   end_id: int = 2) -> DataFrame:
    """Place every token of every document in sequences of at most ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start (its document's
    tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit numbers), sequence_id and offset in the sequence. Only documents over
    ``capacity`` are cut.

    Null and empty texts are a single end id. Repeated rows are packed as often as
    they occur; an empty table gives no rows; other columns are ignored.
    """
    pieces = cut_lineage(document_pieces(docs, capacity, tokenizer, end_id)
                         .withColumn("part", F.spark_partition_id()))
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_patterns(counts, capacity))

    # Ranks within a length: those of earlier partitions first, so no task sees all pieces of a length.
    before = by_part.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("own", own).join(before, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places["length"] << 48 | places["rank"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            ahead, slot = np.divmod(rank - places["rank"][at], places["each"][at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(places["sequence"][at] + ahead),
                 pa.array(places["offset"][at] + slot * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PIECES + ", sequence_id long, offset long")

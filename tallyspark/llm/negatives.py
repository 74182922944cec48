"""Hard negatives for training embeddings: rows of other labels that come close to an anchor's positives.

Each pair of an anchor and one of its positives asks for the best rows of other labels in a
window of scores that ends at the positive's own. These windows overlap, so they are not
searched one by one. The positives' scores, their windows' upper limits, cut the scores into
disjoint slots. Tasks and Spark's aggregation keep the best few of each slot. From the lowest
slot upwards, those of a slot and all below it then hold the answer to the window that ends there.

Anchors meet all rows in cells: a group of anchors and a share of the rows, which one
task scores as a matrix product. A cell has a bounded size, and no cell returns more than
the best few rows of each slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tallyspark.operators.components import cut_lineage

CELL_ANCHORS, CELL_ROWS = 4096, 32_768
#: Rows scored at once; their scores with all anchors of a cell take 32 megabytes.
STEP_ROWS = 1024


class _Cell:
    """The best rows found so far for the anchors of one cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: np.ndarray | None,
                 keep: int, lowest: int):
        self.ids, self.labels, self.vectors, self.limits = ids, labels, vectors, limits
        self.keep, self.lowest = keep, lowest
        self.slots = 1 if limits is None else limits.shape[1]
        self.slot, self.score, self.row = (np.zeros(0, kind) for kind in (np.int64, np.float64, np.int64))
        # Scores under a full slot's last one can't enter it.
        self.least = np.full(len(ids) * self.slots, -np.inf)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        width = min(vectors.shape[1], self.vectors.shape[1])
        scores = self.vectors[:, :width] @ vectors[:, :width].T
        same = self.labels[:, None] == labels[None, :]
        if self.limits is None:
            anchor, row = np.nonzero(same & (self.ids[:, None] != ids[None, :]) & (scores >= self.least[:, None]))
            slot, score = anchor, scores[anchor, row]
        else:
            anchor, row = np.nonzero(~same & (scores <= self.limits[:, :1]))
            score = scores[anchor, row]
            place = (self.limits[anchor] >= score[:, None]).sum(axis=1) - 1
            slot = anchor * self.slots + place
            fits = (100 * score >= self.lowest * self.limits[anchor, place]) & (score >= self.least[slot])
            slot, score, row = slot[fits], score[fits], row[fits]
        if not len(slot):
            return
        slot, score = np.concatenate([self.slot, slot]), np.concatenate([self.score, score])
        row = np.concatenate([self.row, ids[row]])
        order = np.lexsort((row, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = order[rank < self.keep]
        self.slot, self.score, self.row = slot[rank < self.keep], score[best], row[best]
        last = rank == self.keep - 1
        self.least[slot[last]] = score[order[last]]

    def best(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "anchor_id": self.ids[self.slot // self.slots], "slot": self.slot % self.slots,
            "score": self.score.astype(np.int64), "vec_id": self.row})


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of numbers as rows of a matrix; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1])[None, :] < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _best_in_slots(anchors: DataFrame, rows: DataFrame, keep: int, lowest: int = 0) -> DataFrame:
    """(anchor_id, slot, score, vec_id, rank): the first ``keep`` rows of each slot of each anchor.

    Without ``limits`` anchors have one slot, for other rows of their label; with them, a
    slot up to each limit, for rows of other labels.
    """
    n_anchors, n_rows = anchors.count(), rows.count()
    groups, shares = max(1, -(-n_anchors // CELL_ANCHORS)), max(1, -(-n_rows // CELL_ROWS))
    number = lambda column, parts: F.pmod(F.xxhash64(column), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    columns = ["group", "share", "is_row", "vec_id", "label", "vector", "limits"]
    met = (anchors.select("*", number("vec_id", groups).alias("group"), every(shares).alias("share"), F.lit(False).alias("is_row"))
           .select(*columns).unionByName(
        rows.select("*", number("vec_id", shares).alias("share"), every(groups).alias("group"), F.lit(True).alias("is_row"),
                    F.lit(None).cast("array<double>").alias("limits")).select(*columns)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, cell = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in columns[:3]]).astype(np.int64)
            edges = [0, *(np.flatnonzero((np.diff(keys) != 0).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                part, own, is_row = batch.slice(a, b - a), (keys[0, a], keys[1, a]), keys[2, a]
                if own != key:
                    if cell is not None:
                        yield cell.best()
                    key, held, cell = own, [], None
                if not is_row:
                    held.append(part)
                    continue
                if cell is None and held:
                    group = pa.concat_batches(held)
                    limits = group.column("limits")
                    cell = _Cell(*_columns(group), None if limits.null_count else _limits(limits), keep, lowest)
                if cell is not None:
                    for at in range(0, b - a, STEP_ROWS):
                        cell.add(*_columns(part.slice(at, STEP_ROWS)))
        if cell is not None:
            yield cell.best()

    found = (met.repartition("group", "share").sortWithinPartitions("group", "share", "is_row")
             .mapInArrow(search, "anchor_id long, slot long, score long, vec_id long"))
    own = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= keep)


def _columns(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (part.column("vec_id").to_numpy(zero_copy_only=False), part.column("label").to_numpy(zero_copy_only=False),
            _matrix(part.column("vector")))


def _limits(column: pa.Array) -> np.ndarray:
    """Limits of each anchor, highest first; missing ones are lower than any score."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    limits = _matrix(column)
    limits[np.arange(limits.shape[1])[None, :] >= sizes[:, None]] = -np.inf
    return limits


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   lowest: int = 80, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` have ``vec_id``, ``label`` and ``embedding``. Components are multiplied by
    ``scale`` and rounded down, so scores are whole numbers and ties are exact; scores of up to
    2^53 are. An anchor's positives are its first other rows of the same label, by score,
    then ``vec_id``. For each of them come the first rows of other labels that score at most as
    high as the positive and at least ``lowest`` percent of that.

    Rows with a null label or vector, or a null or infinite component, take no part. Of
    several anchors with one ``vec_id`` one is used; other repeated rows count as often as they
    occur. Shorter vectors count as if they ended in zeros. An empty table gives no rows.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = cut_lineage(rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"),
        F.transform(number, lambda x: F.floor(x * scale).cast("double")).alias("vector")))
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("one")).select(
        "vec_id", "one.*")
    rows = rows.drop("is_anchor")
    near = cut_lineage(_best_in_slots(anchors.withColumn("limits", F.lit(None).cast("array<double>")), rows, positives))
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.col("score").cast("double")), asc=False).alias("limits"))
    far = _best_in_slots(anchors.join(limits, "vec_id"), rows, negatives, lowest)

    # The window that ends at a positive's score is made up of its slot and those below.
    pair = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                       (F.col("rank") - 1).alias("from_slot"))
    other = far.select("anchor_id", "slot", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    met = pair.join(other, "anchor_id").where(
        (F.col("slot") >= F.col("from_slot")) & (F.col("negative_score") * 100 >= F.col("positive_score") * lowest))
    own = Window.partitionBy("anchor_id", "from_slot").orderBy(F.desc("negative_score"), "negative_id")
    return met.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

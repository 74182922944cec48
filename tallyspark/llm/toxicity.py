"""Toxicity scores from a logistic regression over hashed words, word pairs and skip-grams.

The regression is fitted by FTRL-proximal updates: every weight has its own
learning rate, and an L1 penalty keeps weights at zero unless the labels speak
for them. Shards of the labelled rows are worked through in parallel; after each
pass their states are averaged. What remains is one small table of weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tallyspark.llm.words import TextBlock, mix, seeded, text_blocks
from tallyspark.operators.components import cut_lineage

#: Weights as a power of two, and parts of the labelled rows that are fitted side by side.
WEIGHT_BITS = 20
SHARDS = 4
RATE, SMOOTH, L1, L2 = 2.0, 1.0, 8.0, 0.001


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word, pair of neighbours, and pair with one word between."""
    words, text = block.hashes(), block.text_of_word
    texts, features = [text], [words]
    for gap in (1, 2):
        if len(words) > gap:
            same = text[:-gap] == text[gap:]
            texts.append(text[:-gap][same])
            features.append(mix(words[:-gap] * seeded(gap) + words[gap:])[same])
    return np.concatenate(texts), (np.concatenate(features) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


def _blocks(texts: pa.Array) -> Iterator[TextBlock]:
    return text_blocks(texts, lower=True, marks=False)


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((SMOOTH + np.sqrt(n)) / RATE + L2))


def fit(labelled: DataFrame, passes: int = 6) -> np.ndarray:
    """Weights from rows (doc_id, text, label 0 or 1); the last one is the bias.

    The rows should be a bounded sample, see ``labelled_sample``. A fifth of them is not
    learned from: it sets the scale of the scores, so that 0.5 parts the labels. Rows with
    a null label are left out. Without any rows, all weights are zero.
    """
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column("text")):
                text, feature = _features(block)
                present = np.unique(text << WEIGHT_BITS | feature)
                bounds = np.searchsorted(present, np.arange(len(block) + 1) << WEIGHT_BITS)
                values = pa.array((present & ((1 << WEIGHT_BITS) - 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(block.first_row, len(block)) for c in ("doc_id", "spare", "label")),
                     pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)],
                    names=["doc_id", "spare", "label", "features"])

    spare = F.pmod(F.xxhash64("doc_id", F.lit("spare")), F.lit(5)) == 0
    rows = labelled.where(F.col("label").isNotNull()).select("doc_id", spare.alias("spare"), "label", "text")
    # A shard is a partition from here on, so that no pass moves any row.
    rows = cut_lineage(rows.mapInArrow(prepare, "doc_id long, spare boolean, label int, features array<int>")
                       .repartition(SHARDS, "doc_id").sortWithinPartitions("doc_id"))
    size = (1 << WEIGHT_BITS) + 1
    total = np.zeros((2, size), dtype=np.float32)
    for _ in range(passes):
        # Tasks and disks hold the state of one pass at a time, the driver one shard's change.
        state = labelled.sparkSession.sparkContext.broadcast(total)
        total = total.copy()
        changes = rows.where("not spare").mapInArrow(_shard_pass(state), "change binary")
        for row in changes.toLocalIterator(prefetchPartitions=True):
            total += np.frombuffer(row["change"], np.float32).reshape(2, size) / np.float32(SHARDS)
        state.destroy()
    weights = _weights(*total.astype(np.float64))
    margins = rows.where("spare").mapInArrow(_margins(weights), "margin double, label int").toPandas()
    scale, shift = calibration(margins["margin"].to_numpy(), margins["label"].to_numpy())
    weights *= scale
    weights[-1] += shift
    return weights.astype(np.float32)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Label and features of each row; the bias is its last feature."""
    features = batch.column("features")
    values = features.flatten().to_numpy().astype(np.int64)
    ends = np.cumsum(features.value_lengths().to_numpy(zero_copy_only=False))
    for label, a, b in zip(batch.column("label").to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()):
        yield label, np.append(values[a:b], 1 << WEIGHT_BITS)


def _shard_pass(state: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One pass over a shard from the given state; returns how the state changes as one block."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        z, n = state.value.astype(np.float64)
        for batch in batches:
            for label, at in _rows(batch):
                weight = _weights(z[at], n[at])
                error = 1 / (1 + np.exp(-np.clip(weight.sum(), -30, 30))) - label
                z[at] += error - (np.sqrt(n[at] + error ** 2) - np.sqrt(n[at])) / RATE * weight
                n[at] += error ** 2
        change = (np.stack([z, n]) - state.value).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"change": pa.array([change.tobytes()], pa.binary())})

    return work


def _margins(weights: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "margin": pa.array([float(weights[at].sum()) for _, at in _rows(batch)], pa.float64()),
                "label": batch.column("label")})

    return work


def calibration(margins: np.ndarray, labels: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """Scale and shift with which margins predict the labels best, by logistic regression.

    Without rows of both labels, or if margins tell nothing, they stay as they are.
    """
    ones, zeros = int((labels == 1).sum()), int((labels == 0).sum())
    if not ones or not zeros:
        return 1.0, 0.0
    # Targets short of 0 and 1 keep the scale finite where margins part the labels fully.
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    columns, found = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(found @ columns, -30, 30)))
        curve = (columns * (chance * (1 - chance))) @ columns.T + 1e-6 * np.eye(2)
        found = found - np.clip(np.linalg.solve(curve, columns @ (chance - target)), -2, 2)
    return (float(found[0]), float(found[1])) if found[0] > 0 else (1.0, 0.0)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> DataFrame:
    """(doc_id, text, label) of at most ``max_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``label``. The bound keeps the fit small; scores
    are given to all documents.
    """
    chosen = labels.where("doc_id is not null and label is not null").select(
        "doc_id", F.col("label").cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of each document, between 0 and 1.

    Null and empty texts get the score of the bias alone. Repeated rows give
    repeated results; columns other than ``doc_id`` and ``text`` are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch.column("text")):
                text, feature = _features(block)
                telling = weights[feature] != 0
                present = np.unique(text[telling] << WEIGHT_BITS | feature[telling])
                sums = np.bincount(present >> WEIGHT_BITS, weights[present & ((1 << WEIGHT_BITS) - 1)], len(block))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(block.first_row, len(block)),
                    "score": 1 / (1 + np.exp(-np.clip(sums + weights[-1], -30, 30)))})

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double")

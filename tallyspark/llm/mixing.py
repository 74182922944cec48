"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, up to a limit of repetition. A
document's expected number of copies is its source's target over the source's size. These
expectations are summed up along the source's documents, one random offset is added, and a
document is taken once for each whole number that its part of the sum crosses. Documents
stand in the order of their sizes, so what is taken differs from the target by little more
than the largest document, and no document is taken more often than the limit allows.

All steps are built-in functions. Sums along a source come from the sizes of sorted
partitions, so no task holds all documents of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.operators.components import cut_lineage
from tallyspark.operators.ordering import with_position

#: Random offsets are multiples of one over this, so that adding whole numbers to them is exact.
OFFSETS = 1 << 20
#: Sources whose targets are sent to every task, at about 100 bytes each.
BROADCAST_SOURCES = 500_000
WORD = r"[^ \t\n\x0B\f\r]+"


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add ``target`` to sources with their ``source_size``: the words to take from each.

    Weights go to the sources in their order (by code point, null last) and start again
    after the last one. Targets add up to the size of all sources; none is above
    ``max_repeats`` times its source's size, and what that leaves over goes to the others by
    weight.
    """
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("turn") - 1) % len(weights) + 1).cast("int"))
    weighed = cut_lineage(with_position(sources, [F.col("source").asc_nulls_last()], "turn").withColumn("weight", turn))
    limit = F.col("source_size") * max_repeats
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    # Words for each unit of weight. More sources reach their limits as it rises, until none does.
    unit, full = 0.0, -1
    while True:
        held = limit <= F.col("weight") * F.lit(unit)
        left = weighed.agg(F.count_if(held), F.sum(F.when(held, limit).otherwise(0)),
                           F.sum(F.when(held, 0).otherwise(F.col("weight")))).first()
        if left[0] == full or not left[2]:
            break
        full, unit = left[0], (total - left[1]) / left[2]
    return weighed.select("source", "source_size", F.least(
        limit.cast("double"), F.col("weight") * F.lit(float(unit))).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3, seed: int = 1,
                keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """How often the mix takes each document: the columns ``keep``, then size, source_size, target, copies.

    ``docs`` has ``doc_id``, ``text`` and ``source``; sizes are numbers of words. A null
    ``source`` is a source of its own. Null and empty texts have size 0 and are taken
    like others of their source; in a source of such texts alone, never. Repeated rows
    count as often as they occur; an empty table gives no rows. The same documents and
    ``seed`` give the same plan.
    """
    own = F.struct(*[F.col(c) for c in keep]).alias("_own")
    sized = cut_lineage(docs.select(
        own, F.col("source").alias("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.col("doc_id").alias("doc_id")))
    placed = with_position(sized, [F.col(c) for c in ("source", "size", "doc_id")])
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("first"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_repeats)
    plans = cut_lineage(targets.join(sources.select(F.col("source").alias("same"), "first"),
                         F.col("source").eqNullSafe(F.col("same"))).select(
        F.col("source").alias("_source"), "source_size", "target", "first"))
    # While sources are few, no task gets all documents of one.
    plans = F.broadcast(plans) if plans.count() <= BROADCAST_SOURCES else plans

    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(OFFSETS)) / F.lit(float(OFFSETS))
    before = F.col("position") - F.col("first")
    copies = F.floor((before + 1) * each + offset) - F.floor(before * each + offset)
    return placed.join(plans, F.col("source").eqNullSafe(F.col("_source"))).select(
        "_own.*", "size", "source_size", "target", copies.cast("long").alias("copies"))


def draw_mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents, each as often as the plan takes it, with all their columns."""
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    plan = mixing_plan(docs.select(row, "doc_id", "text", "source"), keep=["row"], **settings)
    return plan.where("copies > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")

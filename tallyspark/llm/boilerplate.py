"""Lines that many sites share, removed from documents.

The number of sites of each line comes from HyperLogLog sketches, which Spark
merges across partitions; a line on a third of all pages costs one small sketch
for each partition. Estimates have an error, so lines near the threshold are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyspark.operators.components import cut_lineage

#: log2 of the sketch's registers, and three times its relative standard error.
SKETCH_BITS = 12
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)
#: Shared lines that are sent to every task, at 50 bytes each.
BROADCAST_LINES = 1_000_000


def document_lines(docs: DataFrame, site: str, min_words: int) -> DataFrame:
    """(doc_id, copy, at, line, site) of lines with enough words; ``line`` is a hash of the trimmed line.

    ``copy`` is a hash of the text, which tells documents with one ``doc_id`` apart.
    """
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("copy"), F.col(site).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("at", "content"))
    plain = F.btrim("content", F.lit(" \t\x0b\f\r"))
    enough = rf"^(?:[^ \t\x0B\f\r]++[ \t\x0B\f\r]++){{{min_words - 1}}}[^ \t\x0B\f\r]"
    return lines.where(plain.rlike(enough)).select("doc_id", "copy", "at", "site", F.xxhash64(plain).alias("line"))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first): lines of at least ``min_sites`` sites, and where each stands first."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct("doc_id", "copy", "at")).alias("first"))
    spread = cut_lineage(spread.where(F.col("sites") >= F.floor(F.lit(min_sites * (1 - MARGIN)))))
    close = spread.where(F.col("sites") <= F.ceil(F.lit(min_sites * (1 + MARGIN)))).select("line")
    close = F.broadcast(close) if close.count() <= BROADCAST_LINES else close
    exact = (lines.join(close, "line", "left_semi")
             .groupBy("line").agg(F.countDistinct("site").alias("exact")))
    return (spread.join(exact, "line", "left")
            .where(F.coalesce("exact", "sites") >= min_sites).select("line", "first"))


def without_shared_lines(docs: DataFrame, site: str = "source", min_sites: int = 10, min_words: int = 1) -> DataFrame:
    """(row, text, n_lines, n_removed): each document's other columns, its text without shared lines, and counts.

    See ``remove_shared_lines``.
    """
    lines = document_lines(docs, site, min_words)
    shared = cut_lineage(shared_lines(lines, min_sites))
    # Few lines are shared by so many sites. While they are few, no task gets all places of a common one.
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_LINES else shared
    here = F.struct("doc_id", "copy", "at")
    marks = (lines.join(shared, "line").where(F.col("first") != here)
             .groupBy("doc_id", "copy").agg(F.collect_set("at").alias("gone")))
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row"), F.col("doc_id").alias("doc_id"),
                       F.xxhash64("text").alias("copy"), F.col("text").alias("text"))
    joined = rows.join(marks, ["doc_id", "copy"], "left").withColumn("lines", F.split("text", "\n"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    left = F.array_join(F.transform(places, lambda at: F.get("lines", at)), "\n")
    return joined.select(
        "row", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("n_removed"))


def remove_shared_lines(docs: DataFrame, **limits) -> DataFrame:
    """All documents, without lines that stand on at least ``min_sites`` (10) different sites.

    A line's first place in the corpus (smallest ``doc_id``, then line) keeps it, so
    nothing is lost altogether. Lines are compared without white space at their ends;
    blank ones, and those under ``min_words`` (1) words, always stay. ``site`` names the column
    of sites. The columns are those of ``docs`` with ``text`` rewritten, then ``n_lines`` and
    ``n_removed``, which replace columns of these names.

    Every row stays, with an empty text if all its lines go. Null texts stay null
    and have no lines; null sites count as none; rows without ``doc_id`` are not
    changed; an empty table stays empty.
    """
    counts = ["n_lines", "n_removed"]
    return without_shared_lines(docs, **limits).select(
        *[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in counts], *counts)

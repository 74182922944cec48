"""The corpus jobs over a folder of tables, each with its production settings.

Each function takes ``(spark, tables_dir)``, reads whole tables and returns the
whole result. ``documents`` has ``doc_id``, ``text`` and ``source``; ``benchmark``
has ``item_id`` and ``text``; ``labels`` has ``doc_id`` and ``toxic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.llm import (
    boilerplate, decontaminate, licenses, mixing, packing, periodic, quality, sequences, simhash,
    substrings, toxicity,
)
from tallyspark.session import scratch_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, a row for each document and item."""
    return decontaminate.benchmark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1,024."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    cleaned = boilerplate.remove_shared_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, how many repeat earlier text, and a checksum of the others."""
    kept = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents never serve as labelled rows."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(toxicity.labelled_sample(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.find_notices(read_table(spark, tables_dir, "documents"))


def token_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files written and read back."""
    folder = scratch_path(spark, "token-sequences")
    files = sequences.write_sequences(read_table(spark, tables_dir, "documents"), folder)
    return sequences.read_documents(spark, folder, files)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes from each document."""
    plan = mixing.mixing_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the run with the most periods, and checksums.

    The checksums are over all runs as lines of start, length and period, and over the
    text with one period of each run.
    """
    found = periodic.collapse_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # Whole numbers of this size have different quotients as doubles, too.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("place"), (-r["period"]).alias("short"),
        r.alias("run"))))["run"]
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.col("most.length") * 1000 / F.col("most.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))

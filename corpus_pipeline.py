"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all rows that the one
before it left. ``run`` writes every stage's result as Parquet and reads it back,
so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tallyspark.llm import boilerplate, decontaminate, packing, quality, simhash
from tallyspark.llm.queries import read_table
from tallyspark.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with all their columns.

    Null and empty texts don't pass. Repeated rows are judged alike and all stay or go.
    """
    return quality.keep_good(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that many sources share; ``n_chars``, if there, follows the text.

    Null texts stay null, and repeated rows lose the same lines. Other columns stay as they are.
    """
    def column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col("row")[name].alias(name)

    return boilerplate.without_shared_lines(docs).select(*[column(name) for name in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Texts without words, null ones included, are duplicates of each other. Rows that repeat
    the ``doc_id`` of the one that stays stay too.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, with all their columns.

    Null and empty texts stay, and so do rows without ``doc_id``. Repeated rows go together.
    """
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every remaining token in sequences of 1,024.

    Null and empty texts are a single end token, and repeated rows are packed as often as they
    occur. Only ``doc_id`` is carried on from the documents' columns.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_shared_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

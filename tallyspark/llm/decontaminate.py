"""Documents that hold passages of an evaluation set, found with spaced seeds.

A seed is a hash of some of eight consecutive words; fixed masks say which
positions count, so a passage with replaced words still shares seeds with its
original. Seeds of both sides are joined, and around each hit the document and
the item are compared word by word on the same alignment.

All steps are built-in functions. The sizes that matter are one small row for
each word and mask, probed against the seeds of the evaluation set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPAN = 8
#: Positions of the span that count, for each mask. However the replaced fifth of a passage's
#: words is spread, one mask fits between them.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 5, 7), (0, 1, 3, 4, 5), (1, 4, 5, 6, 7))
#: Seeds of the evaluation set are broadcast up to this many rows (under 100 MB), else shuffled.
BROADCAST_ROWS = 2_000_000

_SPACE = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    """Lower-cased words between white space; null and blank texts give one empty word."""
    plain = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_SPACE))
    return F.split(plain, r"[ \t\n\x0B\f\r]+")


def seeds(texts: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, seed) for each window of eight words and each mask."""
    hashed = texts.select(*keys, F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("h"))
    used = sorted({at for mask in MASKS for at in mask})
    windows = F.greatest(F.size("h") - (SPAN - 1), F.lit(0))
    shifted = F.arrays_zip(*[F.slice("h", at + 1, windows).alias(f"w{at}") for at in used])
    masked = [F.xxhash64(F.lit(k), *[F.col("w")[f"w{at}"] for at in mask]) for k, mask in enumerate(MASKS)]
    return (hashed.select(*keys, F.posexplode(shifted).alias("at", "w"))
            .select(*keys, "at", F.explode(F.array(*masked)).alias("seed")))


def _best_agreement(words: Column, item: Column, start: Column, compared: Column) -> Column:
    """The most equal words in ``compared`` places on end, with the item laid on the document at ``start``.

    It is null where fewer places than that overlap.
    """
    found = F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(item) + F.least(start, F.lit(0)))
    # One-element arrays let a value be computed once and used in several places.
    equal = F.transform(F.array(found), lambda own: F.zip_with(
        own, F.slice(item, F.greatest(-start, F.lit(0)) + 1, F.size(own)), lambda a, b: (a == b).cast("int")))
    return F.transform(equal, lambda same: F.when(F.size(same) >= compared, F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(same) - compared, F.lit(0)) + 1),
        lambda at: F.aggregate(F.slice(same, at, compared), F.lit(0), lambda total, x: total + x)))))[0]


def _whole_lines(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Lines of documents that have exactly the words of an item."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    same = (lines.select("doc_id", "line", words_of(F.col("text")).alias("words")).join(items, "words")
            .groupBy("doc_id", "item_id").agg(F.min("line").alias("line"), F.first(F.size("words")).alias("n")))
    before = words_of(F.array_join(F.slice(F.split("text", "\n"), 1, F.col("line")), "\n"))
    return docs.select("doc_id", "text").join(same, "doc_id").select(
        "doc_id", "item_id", F.size(F.filter(before, lambda w: w != "")).alias("start"),
        F.col("n").alias("n_equal"), F.col("n").alias("n_compared")).distinct()


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 20,
                       agreement: float = 0.8) -> DataFrame:
    """(doc_id, item_id, start, n_equal, n_compared): passages of items found in documents.

    A passage counts if, in some ``min_words`` consecutive words of the item (all
    of a shorter one), at least ``agreement`` of the words equal those of the
    document at the same places. There is one row for each document and item,
    with the best place; ``start`` is the document's word that stands at the
    item's first one (negative if the document begins later).

    Items under eight words have no seed, and their words may stand together by chance.
    They are found where they make up a whole line of a document, word for word.

    Null and empty texts match nothing; rows without ``doc_id`` are not reported; repeated
    rows give one result; other columns are ignored.
    """
    items = (benchmark.where(F.col("item_id").isNotNull()).select("item_id", words_of(F.col("text")).alias("words"))
             .where(F.col("words")[0] != "").distinct())
    wanted = seeds(benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct(),
                   "item_id").withColumnRenamed("at", "item_at").distinct()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    # The places of one item in one document are at most as many as their words.
    pairs = (seeds(docs, "doc_id").join(wanted, "seed").groupBy("doc_id", "item_id")
             .agg(F.collect_set(F.col("at") - F.col("item_at")).alias("starts")))
    compared = F.least(F.lit(min_words), F.size("item"))
    places = F.transform(F.array(words_of(F.col("text"))), lambda words: F.transform("starts", lambda start: F.struct(
        _best_agreement(words, F.col("item"), start, compared).alias("n_equal"), (-start).alias("place"))))
    found = (docs.select("doc_id", "text")
             .join(pairs.join(items.withColumnRenamed("words", "item"), "item_id"), "doc_id")
             .select("doc_id", "item_id", compared.alias("n_compared"), F.array_max(places[0]).alias("best"))
             .where(F.col("best.n_equal") >= F.lit(agreement) * F.col("n_compared"))
             .groupBy("doc_id", "item_id").agg(F.max(F.struct("best", "n_compared")).alias("b"))
             .select("doc_id", "item_id", (-F.col("b.best.place")).alias("start"), "b.best.n_equal", "b.n_compared"))
    short = items.where(F.size("words") < SPAN)
    return found if short.isEmpty() else found.unionByName(_whole_lines(docs, short))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents without any such passage, with all their columns; rows without ``doc_id`` stay."""
    found = benchmark_overlaps(docs, benchmark, **limits).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)

"""Removing benchmark passages from training documents, with DataFrame functions only.

Benchmark texts are cut into windows of ten normalised words.  Their hashes
form a small table that is broadcast while it is proven small; every window
of every document is hashed and looked up there, and each hit is verified on
its words before it counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table, small_side
from tillyield.sources.storage import ensure_checkpoint_dir

WINDOW = 10
BROADCAST_ROWS = 1_000_000  # a lookup table of at most this many rows (about 200 MB) is broadcast
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GAPS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, GAPS), "")


def count_words(text: Column) -> Column:
    """The number of normalised words, found without lower-casing the text."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), GAPS_ANY_CASE), ""))


def benchmark_windows(items: DataFrame, window: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of each item: ``item_id``, ``size``, ``hash`` and ``passage``.

    An item with fewer words than ``window`` is one window; one without words has none.
    """
    words = items.select(F.col(id_col).alias("item_id"), normalised_words(F.col(text_col)).alias("words"))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.least(F.size("words"), F.lit(window)).alias("size"))
        .select("item_id", "size", "words", F.explode(F.expr("sequence(1, size(words) - size + 1)")).alias("at"))
        .select("item_id", "size", F.expr("slice(words, at, size)").alias("passage"))
        .select("item_id", "size", F.xxhash64("passage").alias("hash"), "passage")
        .distinct()
    )


def passage_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Verified occurrences of benchmark windows: ``doc_id``, ``at`` (from 1), ``size``, ``item_id``.

    Every run of ``window`` words holds one whole block of half that length
    that starts at a multiple of it.  So only those blocks of a document are
    hashed and looked up; the table holds each window under every block it can
    be met by, and a hit counts once all words of the window agree.
    """
    windows = benchmark_windows(items, window)
    known = windows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()  # a row for each window size
    if not known:
        empty = docs.select(id_col, F.lit(0).alias("at"), F.lit(0).alias("size"))
        return empty.join(items.select(F.col("item_id")).where("false"))
    small = window * sum(r["n"] for r in known) <= BROADCAST_ROWS
    words = docs.select(F.col(id_col), normalised_words(F.col(text_col)).alias("words"))

    def occurrences(size: int) -> DataFrame:
        block = (size + 1) // 2
        table = (
            windows.where(F.col("size") == size)
            .select("item_id", "size", "passage", F.explode(F.sequence(F.lit(0), F.lit(size - block))).alias("skip"))
            .withColumn("hash", F.xxhash64(*(F.get("passage", F.col("skip") + k) for k in range(block))))
        )
        picks = ", ".join(f"get(words, {block} * b + {k})" for k in range(block))
        hashes = F.expr(f"transform(sequence(0, greatest(size(words) div {block}, 1) - 1), b -> xxhash64({picks}))")
        # The outer form keeps Spark from adding a filter that hashes every block twice.
        hashed = words.select(id_col, "words", hashes.alias("hashes"))
        if small:
            found = hashed.select(id_col, "words", F.posexplode_outer("hashes").alias("b", "hash"))
            met = found.join(F.broadcast(table), "hash")
        else:  # shuffle the hashes alone and fetch the words of what they meet
            found = hashed.select(id_col, F.posexplode_outer("hashes").alias("b", "hash"))
            met = found.join(table, "hash").join(words, id_col)
        at = F.col("b") * block - F.col("skip") + 1
        seen = F.slice("words", F.greatest(at, F.lit(1)), size)
        # An equality would become a join key, built for every block instead of every hit.
        verified = (at >= 1) & (seen <= F.col("passage")) & (seen >= F.col("passage"))
        return met.where(verified).select(id_col, at.alias("at"), "size", "item_id")

    return reduce(DataFrame.unionByName, (occurrences(r["size"]) for r in known))


#: Words covered by spans that are sorted by their start; overlapping spans count once.
COVERED = """aggregate(
    array_sort(spans), struct(0 as n, 0 as last),
    (a, s) -> struct(
        a.n + greatest(0, s.at + s.size - 1 - greatest(a.last, s.at - 1)) as n,
        greatest(a.last, s.at + s.size - 1) as last),
    a -> a.n)"""


def contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per contaminated document: ``n_hit`` words inside benchmark windows and the sorted ``items`` found."""
    return (
        passage_hits(docs, items, window, id_col, text_col)
        .groupBy(id_col)
        .agg(
            F.collect_set(F.struct("at", "size")).alias("spans"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .select(id_col, F.expr(COVERED).alias("n_hit"), "items")
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns.

    Documents without words, with NULL text or a NULL id are clean and stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = passage_hits(docs, items, window).select("doc_id").distinct().checkpoint()
    return docs.join(small_side(found), "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, words inside benchmark passages and the items they come from."""
    docs = read_table(spark, folder, "documents")
    counts = docs.select("doc_id", count_words(F.col("text")).cast("bigint").alias("n_words"))
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counts.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )

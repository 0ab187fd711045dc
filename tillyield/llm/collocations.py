"""Phrases whose words occur together more often than their frequencies suggest.

Tasks count the words and word n-grams of a shard of text, with word numbers of
their own.  Once all words are counted, the frequent ones get global numbers, and
each shard's n-grams become a counting quotient filter: three word numbers are
permuted invertibly and split into a quotient, which places them, and the full
remainder.  Nothing is lost, so filters that are merged over all shards hold exact
counts, and the phrases can be read back from them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table
from tillyield.operators.ranking import ordered_positions
from tillyield.sources.storage import ensure_checkpoint_dir, fresh_path

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across these
PLAIN = bytes(ord(".") if i in BREAKS else ord(" ") if i == 9 else i for i in range(256))
SHARD_WORDS = 2_000_000  # a task's memory grows with them
TEXT_STEP = 1 << 20  # bytes of a text that are split into words at once
FILTER_SIZE = 1 << 20  # n-grams of all shards that one merge works on, about
TALLY = "shard bigint, lang string, words array<binary>, counts array<bigint>, pairs binary, triples binary, size bigint"
PARTS = 256  # of a language's phrases, ranked apart first
NUMBER = "decimal(14,0)"  # products of two counts and a million stay exact


def pack(*columns: np.ndarray) -> bytes:
    """Compressed columns of whole numbers; the first should be sorted."""
    table = np.stack([np.diff(columns[0], prepend=columns[0].dtype.type(0)), *columns[1:]]).astype(np.uint64)
    planes = table.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    table = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[..., 0]
    return [np.cumsum(table[0], dtype=np.uint64), *table[1:]]


def _parts(text: bytes) -> Iterator[bytes]:
    """The text, lower-cased and with one kind of break, in parts that end at breaks."""
    text, at = text.lower().translate(PLAIN), 0
    while at < len(text):
        end = text.find(b".", at + TEXT_STEP)
        end = len(text) if end < 0 else end + 1
        yield text[at:end]
        at = end


def _ngrams(words: np.ndarray) -> tuple[bytes, bytes, int]:
    """Distinct pairs of neighbours, and triples as a pair and a word; 0 stands for a break."""
    inside = (words[:-1] > 0) & (words[1:] > 0)
    pairs, which, n = np.unique(
        (words[:-1] << np.uint64(32) | words[1:])[inside], return_inverse=True, return_counts=True
    )
    number = np.zeros(len(words), np.uint64)
    number[:-1][inside] = which
    whole = inside[:-1] & inside[1:]
    triples, m = np.unique((number[:-2] << np.uint64(32) | words[2:])[whole], return_counts=True)
    return pack(pairs, n), pack(triples, m), len(pairs) + len(triples)


class _Shard:
    """The words of one language that a task has read lately."""

    def __init__(self):
        self.numbers = defaultdict(count(1).__next__, {b".": 0})
        self.words = [np.zeros(1, np.uint64)]

    def add(self, part: bytes) -> int:
        words = part.replace(b".", b" . ").split()
        self.words += [np.fromiter(map(self.numbers.__getitem__, words), np.uint64, len(words)), np.zeros(1, np.uint64)]
        return len(words)

    def row(self, lang: str) -> tuple:
        words = np.concatenate(self.words)
        return lang, list(self.numbers)[1:], np.bincount(words.astype(np.int64), minlength=len(self.numbers))[1:], *_ngrams(words)


def _tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count words and n-grams by language, shard after shard."""
    number = count(TaskContext.get().partitionId() << 32)
    shards, held = defaultdict(_Shard), 0
    names = [c.split()[0] for c in TALLY.split(", ")]

    def close() -> Iterator[pd.DataFrame]:
        for lang in list(shards):
            yield pd.DataFrame([(next(number), *shards.pop(lang).row(lang))], columns=names)

    for frame in frames:
        for lang, text in zip(frame["lang"], frame["text"]):
            for part in _parts(text):
                held += shards[lang].add(part)
                if held >= SHARD_WORDS:
                    yield from close()
                    held = 0
            shards[lang].words.append(np.zeros(1, np.uint64))
    yield from close()


def _mix(x: np.ndarray, y: np.ndarray, bits: int) -> np.ndarray:
    mixed = x * np.uint64(0x9E3779B97F4A7C15) ^ y * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed >> np.uint64(64 - bits)


def permute(a: np.ndarray, b: np.ndarray, c: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of three numbers of ``bits`` bits each."""
    for _ in range(2):
        a = a ^ _mix(b, c, bits)
        b = b ^ _mix(a, c, bits)
        c = c ^ _mix(a, b, bits)
    return a, b << np.uint64(bits) | c


def restore(quotient: np.ndarray, remainder: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The three numbers that ``permute`` was given."""
    a, b, c = quotient, remainder >> np.uint64(bits), remainder & np.uint64((1 << bits) - 1)
    for _ in range(2):
        c = c ^ _mix(a, b, bits)
        b = b ^ _mix(a, c, bits)
        a = a ^ _mix(b, c, bits)
    return a, b, c


def _filters(shard: pd.DataFrame, numbers: pd.DataFrame, bits: int, blocks: int) -> pd.DataFrame:
    """A shard's n-grams of numbered words as filters, one for each range of quotients."""
    rows = []
    for pairs, triples, size in zip(shard["pairs"], shard["triples"], shard["words"]):
        known = np.zeros(size + 1, np.uint64)
        known[numbers["local"]] = numbers["id"]
        (pair, n), (triple, m) = unpack(pairs, 2), unpack(triples, 2)
        first, second = known[pair >> np.uint64(32)], known[pair & np.uint64(0xFFFFFFFF)]
        of, third = triple >> np.uint64(32), known[triple & np.uint64(0xFFFFFFFF)]
        a, b = np.concatenate([first, first[of]]), np.concatenate([second, second[of]])
        c, n = np.concatenate([np.zeros_like(first), third]), np.concatenate([n, m])
        keep = (a > 0) & (b > 0) & np.concatenate([np.ones(len(first), bool), third > 0])
        quotient, remainder = permute(a[keep], b[keep], c[keep], bits)
        order = np.lexsort((remainder, quotient))
        columns = quotient[order], remainder[order], n[keep][order]
        block = columns[0] * np.uint64(blocks) >> np.uint64(bits)
        edges = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
        rows += [(i, pack(*(x[s:e] for x in columns))) for i, (s, e) in enumerate(zip(edges, edges[1:])) if s < e]
    return pd.DataFrame(rows, columns=["block", "filter"])


def merge(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quotients, remainders and summed counts of several filters."""
    quotient, remainder, n = (np.concatenate(x) for x in zip(*(unpack(f, 3) for f in filters)))
    order = np.lexsort((remainder, quotient))
    quotient, remainder = quotient[order], remainder[order]
    first = np.flatnonzero(np.r_[True, (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])])
    return quotient[first], remainder[first], np.add.reduceat(n[order], first)


def count_phrases(docs: DataFrame, least: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Count the words, and the phrases of two and three words, that occur ``least`` times or more.

    Returns words (``id``, ``lang``, ``word``, ``n``), phrases (``a``, ``b`` and
    ``c``, the ids of their words, with ``c`` 0 for two words, and ``n``), and all
    words per language (``lang``, ``n``).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(
        F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    path = fresh_path(spark, "phrase-counts")
    texts.mapInPandas(_tally, TALLY).write.parquet(path)
    shards = spark.read.parquet(path)

    local = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts"))).select(
        "shard", "lang", (F.col("pos") + 1).alias("local"), F.col("col.words").cast("string").alias("word"), "col.counts"
    )
    counted = local.groupBy("lang", "word").agg(F.sum("counts").alias("n")).where(F.col("n") >= least)
    words = ordered_positions(counted, [F.asc("lang"), F.asc("word")]).withColumnRenamed("position", "id").checkpoint()
    bits = max(1, words.count().bit_length())
    if bits > 32:
        raise ValueError("over four billion frequent words; raise the least count")
    blocks = 1 + (shards.agg(F.sum("size")).first()[0] or 0) // FILTER_SIZE

    def filters(shard: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        return _filters(shard, numbers, bits, min(blocks, 1 << bits))

    def phrases(block: pd.DataFrame) -> pd.DataFrame:
        quotient, remainder, n = merge(block["filter"].tolist())
        often = n >= least
        ids = restore(quotient[often], remainder[often], bits)
        return pd.DataFrame(dict(zip("abcn", (x.astype(np.int64) for x in (*ids, n[often])))))

    numbers = local.join(words.select("lang", "word", "id"), ["lang", "word"]).select("shard", "local", "id")
    ngrams = spark.read.parquet(path).select("shard", "pairs", "triples", F.size("words").alias("words"))
    by_shard = ngrams.groupBy("shard").cogroup(numbers.groupBy("shard")).applyInPandas(filters, "block int, filter binary")
    counts = by_shard.groupBy("block").applyInPandas(phrases, "a bigint, b bigint, c bigint, n bigint").checkpoint()
    totals = shards.select("lang", F.aggregate("counts", F.lit(0).cast("bigint"), lambda s, n: s + n).alias("n"))
    return words, counts, totals.groupBy("lang").agg(F.sum("n").alias("n"))


def _cut(k: int, left: str, right: str) -> Column:
    """Score of a phrase cut after ``k`` words: a million times its squared count over the product of its parts' counts."""
    a, l, r = (f"cast({c} as {NUMBER})" for c in ("a", left, right))
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * {a} * {a}) div ({l} * {r})")
    return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of two or three words in each language (``lang``) of ``docs`` (``text``).

    ``a`` is a phrase's count, at least ``least``; ``l`` and ``r`` are the counts
    of its parts at the cut that scores lowest, ``n`` counts the language's words.
    A phrase is left out if a longer one that holds it has at least ``covered``
    per cent of its count.  A NULL language is ``und``; NULL and empty texts have
    no words; repeated rows count each time; an empty table gives an empty result.
    """
    words, counts, totals = count_phrases(docs, least)
    pairs = counts.where("c = 0").select("a", "b", F.col("n").alias("pair"))
    triples = counts.where("c != 0")

    def word(i: str, place: int) -> DataFrame:
        more = ["lang"] if place == 1 else []
        return words.select(F.col("id").alias(i), F.col("word").alias(f"w{place}"), F.col("n").alias(f"f{place}"), *more)

    longer = triples.select("a", "b", "n").union(triples.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    short = pairs.join(longer, ["a", "b"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("pair") * covered)
    )
    two = short.join(word("a", 1), "a").join(word("b", 2), "b").select(
        "lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), F.col("pair").alias("a"), "f1", "f2"
    )
    three = (
        triples.join(pairs.withColumnRenamed("pair", "start"), ["a", "b"])
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("pair").alias("end")), ["b", "c"])
        .join(word("a", 1), "a")
        .join(word("b", 2), "b")
        .join(word("c", 3), "c")
        .select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("n").alias("a"), "f1", "end", "start", "f3")
    )
    scored = two.select("lang", "phrase", "a", _cut(1, "f1", "f2").alias("cut")).union(
        three.select("lang", "phrase", "a", F.least(_cut(1, "f1", "end"), _cut(2, "start", "f3")).alias("cut"))
    )
    # The leaders of parts of a language come first, so that no task sorts all phrases of a large one.
    order = F.desc("cut.score"), F.desc("a"), F.asc("phrase")
    part = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(PARTS))).orderBy(*order)
    leaders = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    whole = Window.partitionBy("lang").orderBy(*order)
    best = leaders.withColumn("rank", F.row_number().over(whole)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of every language in the documents of ``folder``."""
    return collocations(read_table(spark, folder, "documents"))

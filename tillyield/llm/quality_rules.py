"""Rule-based quality filtering: one threshold table, compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillyield.llm.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that for with are on was by this be at from or an it as "
    "le la les de des du et en un une que dans pour sur est "
    "der die das und ist von mit im den zu sich nicht ein auf "
    "el los las del y por con una para se al como"
).split()


@dataclass(frozen=True)
class Rule:
    """A measure and the range a good document keeps it in; a NULL measure passes."""

    measure: str
    least: float | None = None
    most: float | None = None

    def passes(self) -> Column:
        value = F.col(self.measure)
        bounds = [value >= self.least] * (self.least is not None) + [value <= self.most] * (self.most is not None)
        return F.coalesce(reduce(and_, bounds), F.lit(True))


#: Documents that break one of these are not worth measuring further.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_word_pct", most=50))
RULES = (
    Rule("mean_word_chars", least=2, most=16),
    Rule("symbol_ratio", most=0.1),
    Rule("dup_line_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
)

#: Words inside three-word windows that occur at least twice. Windows are sorted by hash, so equal ones
#: are neighbours; each repeated window adds the words that the next repeated one does not start with.
REPEATED = """
aggregate(
    sort_array(transform(
        filter(by_hash, (w, i) -> w.h = get(by_hash, i - 1).h or w.h = get(by_hash, i + 1).h), w -> w.at)),
    struct(0 as n, -3 as last),
    (a, at) -> struct(a.n + least(3, at - a.last) as n, at as last),
    a -> a.n)"""
WINDOWS = "transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))"


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules read, all computed within each row.

    A NULL text measures like an empty one: counts are 0 and ratios NULL.
    Existing columns of the same names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_words = F.nullif(F.col("n_words"), F.lit(0))
    stops = F.expr("size(filter(words, w -> lower(w) in ({})))".format(", ".join(f"'{w}'" for w in STOP_WORDS)))
    return (
        docs.withColumns(
            {
                "words": F.array_remove(F.split(text, SPACE), ""),
                "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
                "n_symbols": (F.size(F.split(text, SYMBOLS)) - 1).cast("bigint"),
            }
        )
        .withColumn("windows", F.expr(WINDOWS))
        .withColumns(
            {
                "n_words": F.size("words").cast("bigint"),
                "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
                "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
                "stop_words": stops,
                "by_hash": F.when(
                    F.size(F.array_distinct("windows")) < F.size("windows"),
                    F.expr("sort_array(transform(windows, (h, i) -> struct(h as h, i as at)))"),
                ),
            }
        )
        .withColumn("n_repeat_words", F.coalesce(F.expr(REPEATED), F.lit(0)).cast("bigint"))
        .withColumns(
            {
                "repeat_word_pct": 100 * F.col("n_repeat_words") / n_words,
                "mean_word_chars": F.col("word_chars") / n_words,
                "symbol_ratio": F.col("n_symbols") / n_words,
                "dup_line_ratio": F.col("n_dup_lines") / F.nullif(F.size("lines"), F.lit(0)),
                "stop_word_ratio": F.col("stop_words") / n_words,
            }
        )
        .drop("words", "lines", "windows", "by_hash", "stop_words")
    )


def apply_rules(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures, ``base_failed`` (a base rule is broken) and ``kept`` (no rule is broken)."""
    base = reduce(and_, (r.passes() for r in BASE_RULES))
    return text_measures(docs, text_col).withColumns(
        {"base_failed": ~base, "kept": reduce(and_, (r.passes() for r in RULES), base)}
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    judged = apply_rules(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ratios = ["mean_word_chars", "symbol_ratio", "dup_line_ratio", "stop_word_ratio"]
    return judged.select("doc_id", *counts, "base_failed", "kept", *ratios)

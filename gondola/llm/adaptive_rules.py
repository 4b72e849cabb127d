"""Text quality rules whose limits follow the corpus: quantile sketches per language and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.common import cut_lineage, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """An upper limit on a share: the upper quartile plus ``spread`` quartile ranges, and ``margin`` at least.

    The margins only keep groups in which hardly any text has such parts from
    rejecting the first ones that do.
    """

    name: str
    part: str
    whole: str
    margin: float
    spread: float = 6.0


RULES = (
    Rule("symbol_share", "n_symbols", "word_chars", 0.04),
    Rule("capital_share", "n_capitals", "word_chars", 0.02),
    Rule("repeat_share", "n_repeat_words", "n_words", 0.20),
    Rule("dup_line_share", "n_dup_lines", "n_lines", 0.30),
)


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeat_words(hashes: Column, n: Column) -> Column:
    """Words that lie in a window of WINDOW words found twice or more in the text.

    Windows are compared by hash.  Only texts with a repeated window sort
    their windows; equal neighbours give the repeated places, and each place
    covers the words up to the next one.
    """
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW),
                          lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, i + 1), p + WINDOW) - p))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(w: Column) -> Column:
        ordered = F.array_sort(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.transform(F.array(ordered), lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])),
            lambda x: x["i"])))[0]

    def of(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            F.transform(F.array(repeated(w)), covered)[0])

    return F.when(n < WINDOW, F.lit(0).cast("long")).otherwise(F.transform(F.array(windows), of)[0])


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use; a null text counts as one without words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    hashed = docs.withColumns({
        "_word_hashes": F.transform(words_of(whole), lambda w: F.xxhash64(w)),
        "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
        "word_chars": F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": _count_of(whole, SYMBOLS),
        "n_capitals": _count_of(whole, CAPITALS),
    })
    n = F.size("_word_hashes")
    return hashed.withColumns({
        "n_words": n.cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_word_hashes"), n),
    }).drop("_word_hashes", "_lines")


def adaptive_limits(measured: DataFrame, groups: tuple[str, str] = ("lang", "source"), rules: tuple[Rule, ...] = RULES,
                    min_rows: int = 200) -> DataFrame:
    """One row per pair of group values with the upper limit of every rule.

    Every document with words enters the sketch of its group.  Sketches merge:
    those of a language are made from those of its sources, and the corpus
    sketch from the languages.  A group with fewer than ``min_rows`` documents
    takes the limits of its language, and a small language those of the corpus.
    """
    outer, inner = groups
    names = [r.name for r in rules]
    per_group = cut_lineage(
        measured.where("n_words > 0").groupBy(outer, inner)
        .agg(F.count("*").alias("n"),
             *[F.kll_sketch_agg_double(F.col(r.part) / F.greatest(F.col(r.whole), F.lit(1))).alias(r.name)
               for r in rules]))
    merged = [F.kll_merge_agg_double(name).alias(name) for name in names]
    per_outer = per_group.groupBy(outer).agg(F.sum("n").alias("n"), *merged)
    overall = per_outer.agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(name).alias(name) for name in names])

    def with_limits(df: DataFrame, prefix: str) -> list[Column]:
        limits = []
        for r in rules:
            low, high = (F.kll_sketch_get_quantile_double(df[r.name], F.lit(q)) for q in (0.25, 0.75))
            limits.append((high + F.greatest(F.lit(r.margin), r.spread * (high - low))).alias(f"{prefix}{r.name}"))
        return limits

    own = per_group.select(outer, inner, (F.col("n") >= min_rows).alias("_own"), *with_limits(per_group, "_own_"))
    middle = per_outer.select(F.col(outer).alias("_outer"), (F.col("n") >= min_rows).alias("_middle"),
                              *with_limits(per_outer, "_middle_"))
    top = overall.select(*with_limits(overall, "_top_"))
    return (own.join(middle, F.col(outer).eqNullSafe(F.col("_outer")), "left").join(F.broadcast(top))
            .select(outer, inner, *[
                F.when(F.col("_own"), F.col(f"_own_{x}")).when(F.col("_middle"), F.col(f"_middle_{x}"))
                .otherwise(F.col(f"_top_{x}")).alias(f"max_{x}") for x in names]))


def apply_adaptive_rules(docs: DataFrame, groups: tuple[str, str] = ("lang", "source"),
                         rules: tuple[Rule, ...] = RULES, min_words: int = 20, max_repeat_percent: int = 30,
                         min_rows: int = 200) -> DataFrame:
    """Judge every document by the limits of its language and source.

    ``docs`` has doc_id, text and the two group columns; other columns are
    left out.  Returns one row per row of ``docs``: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, the
    groups, and failed_rules (names, in order).

    base_failed marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of words in repeated windows.  A null or
    empty text fails it.  Null group values form groups of their own; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    measured = cut_lineage(text_measures(docs.select("doc_id", "text", *groups)).drop("text"))
    limits = adaptive_limits(measured, groups, rules, min_rows)
    keys = [f"_{g}" for g in groups]
    limits = limits.withColumnsRenamed(dict(zip(groups, keys, strict=True)))
    same = [measured[g].eqNullSafe(F.col(k)) for g, k in zip(groups, keys, strict=True)]
    failed = F.array_compact(F.array(*[
        F.when(F.col(r.part) / F.greatest(F.col(r.whole), F.lit(1)) > F.col(f"max_{r.name}"), F.lit(r.name))
        for r in rules]))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.join(limits, same, "left")
            .withColumns({"base_failed": base_failed, "failed_rules": failed})
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), *groups, "failed_rules"))

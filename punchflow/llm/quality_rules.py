"""Text quality rules whose thresholds follow each language and source.

Every document gets a few counts.  Per language and source, quantile sketches of
the derived ratios give an upper fence: the third quartile plus a multiple of the
distance to the first one.  They see each distinct text once, and only texts within
the fixed limits, so that copies of one page do not set the limits for it.  Sketches merge into
one for each language, which counts beside the source's own: much for a source with few
texts, and less with every further one.

Everything is made of built-in functions on the rows themselves; the counts of a
document need no shuffle, and only hashes and ratios are moved to find copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punchflow.llm.columns import counted_for_join, text_of, words_of

SYMBOLS = "[#*$%&|<>]"
WORD = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 5
#: Fixed lower limits: fewer words, or more per cent of words in repeated windows, always fail.
LEAST_WORDS = 10
MOST_REPEATED = 20

#: Ratios that are judged by the documents around, from the counts.
RATIOS = {
    "symbols": lambda c: c["n_symbols"] / F.greatest(c["n_words"], F.lit(1)),
    "dup_lines": lambda c: c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1)),
}
#: The least distance of the quartiles that counts, as most documents of a source may have the same ratio.
LEAST_SPREAD = {"symbols": 0.05, "dup_lines": 0.2}


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body's own lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated(words: Column) -> Column:
    """How many words lie in windows of 5 words that occur more than once."""
    def windows(hashes: Column) -> Column:
        each = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW_WORDS))))
        return F.slice(each, F.lit(1), F.size(hashes) - (WINDOW_WORDS - 1))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS)),
                                                          F.lit(WINDOW_WORDS)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def twice(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"]).eqNullSafe(True)
                        | (w["hash"] == F.get(ordered, i + 1)["hash"]).eqNullSafe(True))
        return _bound(F.sort_array(F.transform(same, lambda w: w["at"])), covered)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(placed, twice))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return F.when(F.size(words) <= WINDOW_WORDS, 0).otherwise(_bound(_bound(hashes, windows), count))


def counts(text: Column) -> Column:
    """A text's counts as one struct; null counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, of
    ``n_lines`` lines with a word; ``n_repeat_words`` the words in windows of five
    that occur twice or more in the text.
    """
    def of(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return _bound(words_of(text), lambda words: _bound(lines, lambda lines: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeated(words).cast("long").alias("n_repeat_words"))))

    return _bound(text_of(text), of)


def measured(documents: DataFrame, text: str = "text", language: str = "lang", source: str = "source") -> DataFrame:
    """``doc_id, lang, source, text_hash, counts`` of each document."""
    return documents.select("doc_id", F.col(language).alias("lang"), F.col(source).alias("source"),
                            F.xxhash64(text_of(F.col(text))).alias("text_hash"), counts(F.col(text)).alias("counts"))


def fences(measures: DataFrame, reach: float = 3.0, language_texts: int = 25) -> DataFrame:
    """``of_lang, of_source, fence_<ratio>``: the highest ratio that passes in each language and source.

    ``reach`` is the fence's distance from the third quartile, in distances of the
    quartiles.  A source's quartiles are averaged with its language's, which weigh as
    much as ``language_texts`` of its texts.  Null names are a group.  Copies of a text count once, and documents beyond
    the fixed limits do not count; a language of only such documents has no fence.
    """
    n = F.col("counts")
    # Null ratios do not count; a filter instead would make Spark compute the counts twice.
    texts = measures.select("lang", "source", "text_hash", *(
        F.when(~base_failed(n), ratio(n)).alias(name) for name, ratio in RATIOS.items())).distinct()
    by_source = texts.groupBy("lang", "source").agg(
        F.count(next(iter(RATIOS))).alias("n"), *(F.kll_sketch_agg_double(name).alias(name) for name in RATIOS))
    by_language = by_source.groupBy(F.col("lang").alias("of_lang")).agg(
        F.sum("n").alias("lang_n"), *(F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in RATIOS))
    both = by_source.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang")))

    def fence(name: str) -> Column:
        def quartile(rank: float) -> Column:
            own, shared = (F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))
                           for n, sketch in (("n", name), ("lang_n", f"lang_{name}")))
            weight = F.col("n") / (F.col("n") + language_texts)
            return F.coalesce(weight * own + (1 - weight) * shared, shared)

        low, high = quartile(0.25), quartile(0.75)
        return (high + reach * F.greatest(high - low, F.lit(LEAST_SPREAD[name]))).alias(f"fence_{name}")

    return counted_for_join(both.select("of_lang", F.col("source").alias("of_source"), *map(fence, RATIOS)))


def _same_group(language: Column, source: Column) -> Column:
    return language.eqNullSafe(F.col("of_lang")) & source.eqNullSafe(F.col("of_source"))


def base_failed(n: Column) -> Column:
    """Whether a document's counts fail the fixed limits."""
    return (n["n_words"] < LEAST_WORDS) | (100 * n["n_repeat_words"] > MOST_REPEATED * n["n_words"])


def within_fences(n: Column) -> Column:
    """Whether no ratio is beyond its group's fence."""
    return F.forall(F.array(*(F.coalesce(ratio(n) <= F.col(f"fence_{name}"), F.lit(True)) for name, ratio in RATIOS.items())), lambda ok: ok)


def judged(measures: DataFrame, limits: DataFrame) -> DataFrame:
    """The measures with ``base_failed`` and ``kept``: passed the fixed limits and every fence of its group."""
    n = F.col("counts")
    return measures.join(limits, _same_group(F.col("lang"), F.col("source")), "left").select(
        *measures.columns, base_failed(n).alias("base_failed"), (~base_failed(n) & within_fences(n)).alias("kept"))


def passing(documents: DataFrame) -> DataFrame:
    """The documents that pass, columns unchanged.

    The counts are computed twice, once for the fences and once for the filter:
    that costs less than moving every text through a shuffle.
    """
    limits = fences(measured(documents))
    joined = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("row")).join(
        limits, _same_group(F.col("row.lang"), F.col("row.source")), "left")
    return joined.where(_bound(counts(F.col("row.text")), lambda n: ~base_failed(n) & within_fences(n))).select("row.*")

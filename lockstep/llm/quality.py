"""Quality filtering based on distribution divergence, using only built-in Spark functions.

Two reference histograms are computed per language from a corpus: character classes and most common
words. A document fails if its Jensen-Shannon distance from either is too large, or if it is very
short or repetitive. Words are split on ASCII whitespace without normalization, so all rules share
one tokenization. Scoring does not shuffle document text.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lockstep.llm.rows import LookupTable, nest_row, let, unnest_row
from lockstep.operators.frames import with_pushdown_barrier
from lockstep.scratch import Scratch

_WORD = r"[^\x20\x09-\x0D]+"
_ONLY_LETTERS = r"^[\p{L}\p{M}]+\z"
# Listed explicitly because Java uses a lookup table for these, which is faster than a range check.
_COMMON_CHARS = f" {string.ascii_lowercase}"
_NON_SPACE_WHITESPACE = r"\t\n\x0B\f\r"
_LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# Uppercase letters, digits and prose punctuation. Lowercase letters, whitespace and all other
# symbols form three more classes.
_RARE_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:?!¿¡'\"()\p{Pd}\p{Pi}\p{Pf}。，、")
_N_CLASSES = len(_RARE_CLASSES) + 3
_ANY_LANGUAGE = ""
# Longer words are first counted by hash bucket. Neither setting affects the results.
_SHORT_WORD_CHARS = 5
_LONG_WORD_BUCKETS = 4096
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT_COLUMNS = (
    *_COUNT_COLUMNS,
    "base_failed",
    "kept",
    "char_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Documents with fewer words always fail.
        repeat_window: Size, in words, of the n-grams checked for repetition.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
        max_char_distance: Maximum character-class distance for a long text, from 0 to 1.
        max_word_distance: Maximum common-word distance for a long text, from 0 to 1.
        char_slack: Tolerance for sampling noise in short texts. This value divided by the text
            length is added to the squared threshold.
        word_slack: The same tolerance for the common-word distance, divided by the word count.
        guard_chars: Below this length, the character-class distance is too noisy and is skipped.
        guard_words: Below this word count, the common-word distance is too noisy and is skipped.
        common_words: Number of alphabetic words with their own bin. All other words share one.
        min_reference_documents: Minimum document count for a language to get a reference profile.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.18
    max_word_distance: float = 0.22
    char_slack: float = 20.0
    word_slack: float = 6.0
    guard_chars: int = 200
    guard_words: int = 50
    common_words: int = 16
    min_reference_documents: int = 10


def compute_reference_profiles(
    docs: DataFrame, scratch: Scratch, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``class_shares``, ``common_words`` and ``word_shares`` for each ``lang``.

    Each class proportion is the median across documents, which is robust to outliers. The row with
    an empty ``lang`` holds the character-class distribution pooled across all languages.
    """
    texts = docs.where(F.length("text") >= max(1, rules.guard_chars)).select(
        F.nullif(F.col("lang").cast("string"), F.lit(_ANY_LANGUAGE)).alias("lang"),
        "text",
    )
    # Round the proportions so that the exact median needs at most 10,001 counters.
    medians = [
        F.median(F.rint(10_000 * F.col("shares")[index])) / 10_000
        for index in range(_N_CLASSES)
    ]
    lang_keys = F.explode(F.array_compact(F.array("lang", F.lit(_ANY_LANGUAGE))))
    class_profiles = (
        with_pushdown_barrier(
            texts, "shares", _normalize_counts(_class_counts(F.col("text")))
        )
        .select("shares", lang_keys.alias("lang"))
        .groupBy("lang")
        .agg(F.array(*medians).alias("medians"), F.count("*").alias("n_documents"))
        .where(F.col("n_documents") >= rules.min_reference_documents)
        .select("lang", _normalize_counts(F.col("medians")).alias("class_shares"))
    )
    word_profiles = _find_common_words(texts.dropna(), scratch, rules.common_words)
    return class_profiles.join(word_profiles, "lang", "left")


def _find_common_words(texts: DataFrame, scratch: Scratch, top_k: int) -> DataFrame:
    """Find each language's exact top words and frequencies without shuffling its full vocabulary.

    Nearly all distinct words are long and rare, so long words are counted by hash bucket. Only
    buckets whose count is high enough to contain a top word are recounted by individual word.
    """
    word = F.explode(_split_words(F.col("text"))).alias("word")
    is_long = F.length("word") > _SHORT_WORD_CHARS
    bucket = F.when(is_long, F.pmod(F.hash("word"), F.lit(_LONG_WORD_BUCKETS)))
    counts = scratch.keep(
        texts.select("lang", word)
        .groupBy(
            "lang",
            F.when(~is_long, F.col("word")).alias("word"),
            bucket.alias("bucket"),
        )
        .count()
    )
    word_counts = counts.where("bucket IS NULL").drop("bucket")
    min_top_count = F.zeroifnull(F.get("top.count", top_k - 1))
    candidate_buckets = LookupTable.keep(
        counts.where("bucket IS NOT NULL")
        .join(_top_words(word_counts, top_k), "lang", "left")
        .where(F.col("count") >= min_top_count)
        .groupBy("lang")
        .agg(F.collect_list("bucket").alias("buckets")),
        scratch,
    )
    if candidate_buckets.n_bytes:
        words = candidate_buckets.join_to(texts, "lang", "inner").select(
            "lang", "buckets", word
        )
        candidate_words = words.where(F.array_contains("buckets", bucket))
        word_counts = word_counts.unionByName(
            candidate_words.groupBy("lang", "word").count()
        )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    top_words = _top_words(word_counts, top_k).join(totals, "lang")
    return top_words.select(
        "lang",
        F.col("top.word").alias("common_words"),
        _normalize_counts(_append_remainder(F.col("top.count"), F.col("total"))).alias(
            "word_shares"
        ),
    )


def _top_words(counts: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top`` alphabetic words and counts per ``lang``. Ties break lexicographically."""
    # Spark applies this limit in every task before the shuffle, so no task gets a whole vocabulary.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    return (
        counts.where(F.col("word").rlike(_ONLY_LETTERS))
        .withColumn("place", rank)
        .where(F.col("place") <= top_k)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias(
                "top"
            )
        )
    )


def evaluate_quality(
    docs: DataFrame,
    scratch: Scratch,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Add counts, distances, ``base_failed`` and ``kept`` to rows with ``text`` and ``lang``.

    The counts are ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in an n-gram that
    occurs more than once). ``references`` are computed from ``docs`` unless provided.

    A distance is null, and passes, if the text is shorter than ``guard_chars`` or ``guard_words``
    respectively, or has no reference profile. Thresholds are inclusive. A null or unknown language
    is compared only by character classes, against the pooled profile. Null or empty text has no
    words and fails. Duplicate rows are each evaluated, and empty input produces empty output.
    """
    return unnest_row(
        _score_quality(docs, scratch, rules, references), *_RESULT_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame,
    scratch: Scratch,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``."""
    return unnest_row(_score_quality(docs, scratch, rules, references).where("kept"))


def _score_quality(
    docs: DataFrame, scratch: Scratch, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    profiles = LookupTable.keep(
        (
            compute_reference_profiles(docs, scratch, rules)
            if references is None
            else references
        ),
        scratch,
    )
    pooled = profiles.rows.where(F.col("lang") == _ANY_LANGUAGE).first()
    fallback = F.lit(pooled and pooled.class_shares).cast("array<double>")
    df = nest_row(docs).select("row", F.col("row.lang").cast("string").alias("lang"))
    df = profiles.join_to(df, "lang", "left")

    metrics = let(
        F.coalesce("row.text", F.lit("")),
        lambda text: _compute_metrics(text, rules, fallback),
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    chars_pass = _is_within_limit(
        "char_distance", rules.max_char_distance, rules.char_slack, "n_chars"
    )
    words_pass = _is_within_limit(
        "word_distance", rules.max_word_distance, rules.word_slack, "n_words"
    )
    return (
        with_pushdown_barrier(df, "measures", metrics)
        .select("row", "measures.*")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & chars_pass & words_pass)
    )


def _is_within_limit(
    distance_col: str, limit: float, slack: float, length_col: str
) -> Column:
    threshold = F.sqrt(limit**2 + F.try_divide(F.lit(slack), length_col))
    return F.coalesce(F.col(distance_col) <= threshold, F.lit(True))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance of two distributions, from 0 (equal) to 1 (disjoint)."""

    def kl_term(prob: Column, other: Column) -> Column:
        return F.when(prob > 0, prob * F.log2(2 * prob / (prob + other))).otherwise(0.0)

    terms = F.zip_with(left, right, lambda p, q: (kl_term(p, q) + kl_term(q, p)) / 2)
    return F.sqrt(F.abs(_sum(terms)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts, lambda arr: F.transform(arr, lambda n: F.try_divide(n, _sum(arr)))
    )


def _append_remainder(counts: Column, total: Column) -> Column:
    """Append ``total - sum(counts)`` to ``counts``."""
    return let(
        counts.cast("array<double>"), lambda arr: F.array_append(arr, total - _sum(arr))
    )


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _class_counts(text: Column) -> Column:
    """Count lowercase letters, whitespace, each of ``_RARE_CLASSES`` and all other characters.

    The frequent classes are stripped first, so the others are counted on a much shorter string.
    """

    def count_classes(parts: Column) -> Column:
        n_chars = parts.n_chars
        n_whitespace = parts.white_space
        rare_chars = parts.rare
        counts = [_count_chars(rare_chars, char_class) for char_class in _RARE_CLASSES]
        n_lowercase = n_chars - n_whitespace - F.length(rare_chars)
        return _append_remainder(F.array(n_lowercase, n_whitespace, *counts), n_chars)

    def split_classes(remaining: Column) -> Column:
        n_common = F.octet_length(text) - F.octet_length(remaining)
        n_spaces = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
        return F.struct(
            (n_common + F.length(remaining)).alias("n_chars"),
            (n_spaces + _count_chars(remaining, _NON_SPACE_WHITESPACE)).alias(
                "white_space"
            ),
            F.regexp_replace(
                remaining, f"[{_NON_SPACE_WHITESPACE}{_LOWERCASE_LETTERS}]+", ""
            ).alias("rare"),
        )

    return let(
        let(F.regexp_replace(text, f"[{_COMMON_CHARS}]+", ""), split_classes),
        count_classes,
    )


def _split_words(text: Column) -> Column:
    """Split on whitespace, normalizing it first because a single-character split avoids a regex."""
    return F.array_remove(
        F.split(F.regexp_replace(text, f"[{_NON_SPACE_WHITESPACE}]", " "), " "), ""
    )


def _compute_metrics(
    text: Column, rules: QualityRules, pooled_profile: Column
) -> Column:
    """Return a struct of the text's counts and its distances from the row's reference profile."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    char_distance = F.when(
        F.length(text) >= max(1, rules.guard_chars),
        jensen_shannon(
            _normalize_counts(_class_counts(text)),
            F.coalesce("class_shares", pooled_profile),
        ),
    )

    def build_metrics(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))),
            _count_repeated_words(words, rules.repeat_window),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(_COUNT_COLUMNS, counts)
            ),
            F.length(text).alias("n_chars"),
            char_distance.alias("char_distance"),
            _word_distance(words, rules).alias("word_distance"),
        )

    return let(_split_words(text), build_metrics)


def _word_distance(words: Column, rules: QualityRules) -> Column:
    def build_histogram(bins: Column) -> Column:
        return F.transform(
            "common_words",
            lambda _, index: F.size(bins) - F.size(F.array_remove(bins, index + 1)),
        )

    def compute_distance(common_words: Column) -> Column:
        bins = F.transform(
            words, lambda word: F.array_position(common_words, word).cast("int")
        )
        counts = _append_remainder(
            let(F.array_remove(bins, 0), build_histogram), F.size(words)
        )
        return jensen_shannon(_normalize_counts(counts), F.col("word_shares"))

    # Copy the common words out of the binary row format to avoid deserializing them for every word.
    unpacked = F.transform("common_words", lambda word: word)
    can_score = F.col("common_words").isNotNull() & (
        F.size(words) >= max(1, rules.guard_words)
    )
    return F.when(can_score, let(unpacked, compute_distance))


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count words covered by repeated n-grams. Sorting 64-bit hashes keeps this near linear."""

    def find_repeats(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before = F.get(sorted_ngrams, index - 1)
            after = F.get(sorted_ngrams, index + 1)
            return (ngram.hash == before.hash) | (ngram.hash == after.hash)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.lit(width), F.get(starts, index + 1) - start)

        return _sum(F.transform(starts, non_overlapping_length))

    def count_repeated(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates, let(let(F.sort_array(ngrams), find_repeats), count_covered)
        )

    n_repeated = F.when(
        F.size(words) > width, let(_window_hashes(words, width), count_repeated)
    )
    return F.coalesce(n_repeated, F.lit(0.0))


def _window_hashes(words: Column, width: int) -> Column:
    """Hash each n-gram of ``width`` words by combining the hashes of its two halves."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    shift = width // 2

    def hash_pairs(halves: Column) -> Column:
        left, right = (
            F.slice(halves, start, F.size(halves) - shift) for start in (1, 1 + shift)
        )
        return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

    return (
        hash_pairs(words)
        if width == 2
        else let(_window_hashes(words, width - shift), hash_pairs)
    )

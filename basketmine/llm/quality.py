"""A quality filter based on interpretable rules learned from text statistics, using only built-in Spark functions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from basketmine.llm.columns import bind, or_empty
from basketmine.llm.decision_list import DecisionList, learn_decision_list
from basketmine.llm.fitting import sample_per_class

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text; all are 0 for null or blank text.

    - ``n_words``, ``word_chars``, ``n_distinct_words``: words are separated by ASCII whitespace.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals``, ``n_non_letters``: uppercase and non-letter characters within words.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any repeated 5-gram, including its first occurrence.
    """

    def compute_counts(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        special_chars = parts.unusual
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(words)),
            "n_symbols": _count_chars(special_chars, _SYMBOLS),
            "n_capitals": _count_chars(special_chars, r"\p{Lu}"),
            "n_non_letters": F.length(special_chars)
            - _count_chars(special_chars, r"\p{L}\p{M}"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WORDS,
                bind(_word_ngrams(words), _count_repeated_words),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    text = or_empty(text)
    parts = struct(
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
        # Most characters are in none of the counted classes, so strip them up front to scan them only once.
        regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("unusual"),
    )
    return bind(parts, compute_counts)


def fails_base_rules(statistics: Column) -> Column:
    """Check whether a text has fewer than ten words, or more than 20% of its words in repeated n-grams."""
    n_words = statistics.n_words
    return (n_words < MIN_WORDS) | (
        100 * statistics.n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    doc_stats: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> DecisionList:
    """Learn rules that identify low-quality texts among those that pass the base rules.

    ``doc_stats`` has ``doc_id`` and the ``statistics`` from ``text_statistics``. ``labels`` has ``doc_id``
    and ``quality``, where 0 is low quality. At most ``max_examples`` rows per class are collected. Null labels
    and IDs are ignored, and duplicate rows count once. No rules are learned unless both classes are present.
    """
    binary_labels = labels.select(
        "doc_id", (col("quality").cast("int") == 0).alias("is_bad")
    ).distinct()
    passing = doc_stats.filter(~fails_base_rules(col("statistics")))
    examples = passing.select(
        "doc_id", _features(col("statistics")).alias("features")
    ).join(binary_labels, "doc_id")
    sample = sample_per_class(examples, "is_bad", "doc_id", max_examples)
    rows = sorted(sample.select(F.hash("doc_id"), "is_bad", "features").collect())
    feature_dtype = [
        (name, float) for name in examples.schema["features"].dataType.names
    ]
    features = np.array([tuple(row.features) for row in rows], feature_dtype)
    return learn_decision_list(features, np.array([row.is_bad for row in rows], bool))


def rejection_reason(statistics: Column, rules: DecisionList) -> Column:
    """Return the rejection reason: ``base rules``, the first matching learned rule, or null if the text passes."""
    return when(fails_base_rules(statistics), "base rules").otherwise(
        rules.reason(_features(statistics))
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter out rows rejected by any rule, preserving all columns. Null and empty texts fail the base rules."""
    return docs.filter(
        bind(
            text_statistics("text"),
            lambda statistics: rejection_reason(statistics, rules),
        ).isNull()
    )


def _features(statistics: Column) -> Column:
    """Build the features that rules can test: the word count and length-normalized ratios."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "distinct_word_share": ("n_distinct_words", "n_words"),
        "symbol_share": ("n_symbols", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "non_letter_share": ("n_non_letters", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
    }
    return struct(
        statistics.n_words.alias("n_words"),
        *(
            try_divide(statistics[numerator], statistics[denominator]).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ),
    )


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(regexp_replace(text, f"[^{char_class}]+", ""))


def _word_ngrams(words: Column) -> Column:
    starts = sequence(lit(0), size(words) - REPEAT_WORDS)
    return transform(
        starts,
        lambda start: concat_ws(" ", *(words[start + i] for i in range(REPEAT_WORDS))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts without any."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.window.isin(
                get(sorted_entries, i - 1).window, get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    n_covered = bind(
        bind(sort_array(entries), find_repeated_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(0)

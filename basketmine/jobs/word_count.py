"""Word count jobs for text files."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.operators.tokens import word_count
from basketmine.sources.publish import DEFAULT_RESULTS, publish
from basketmine.sources.results import format_count_lines, write_counts
from basketmine.sources.text import read_lines


def count_words(
    spark: SparkSession, input_path: str, output_path: str, single_file: bool = False
) -> str:
    """Write sorted word counts for a text file or directory to a new directory, and return its path."""
    return write_counts(
        _compute_word_counts(spark, input_path), output_path, single_file
    )


def recount_words(
    spark: SparkSession,
    input_path: str,
    results_path: str = DEFAULT_RESULTS,
    single_file: bool = False,
    in_place: bool = False,
) -> str:
    """Recompute word counts from the current input, replace the previous results, and return the output path.

    The commit happens last, so a missing input or a failed run leaves the previous results intact. Each
    run writes a new version under ``results_path``. With ``in_place``, that directory contains only the current
    files instead, regardless of which process wrote the previous ones; see ``publish``.
    """
    counts = _compute_word_counts(spark, input_path)
    if not in_place:
        return write_counts(counts, results_path, single_file, overwrite=True)
    publish(
        spark,
        results_path,
        {"": format_count_lines(counts, single_file)},
        format="text",
    )
    return results_path


def _compute_word_counts(spark: SparkSession, input_path: str) -> DataFrame:
    return word_count(read_lines(spark, input_path), "value")

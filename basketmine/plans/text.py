"""Text analysis: line splitting, tokenization and token frequencies."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.functions import utc
from basketmine.operators import sketches, tokens
from basketmine.operators.baskets import text_to_baskets
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.phrases import mine_closed_phrases
from basketmine.operators.ranking import number_rows
from basketmine.plans.common import ITEMSET_COLUMNS, format_output
from basketmine.sources.results import write_table
from basketmine.sources.scratch import scratch_path, spread
from basketmine.sources.tables import read_table
from basketmine.sources.text import explode_file_lines
from basketmine.threshold import Threshold


def raw_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each uploaded file into numbered lines, tolerating mixed line endings and invalid bytes."""
    uploads = read_table(spark, data_dir, "raw_files").select("file_id", "file_bytes")
    return explode_file_lines(uploads, "file_bytes")


def token_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each text line into one row per token, with the token's position in the line."""
    lines = read_table(spark, data_dir, "text_lines").select("line_id", "line_text")
    return tokens.explode_tokens(lines, "line_text", number_col="token_no")


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's total count and document frequency."""
    return tokens.count_words_and_documents(
        spread(read_table(spark, data_dir, "documents")), "text"
    )


def sorted_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the text lines and number them in UTF-8 byte order."""
    counts = tokens.word_count(read_table(spark, data_dir, "text_lines"), "line_text")
    return number_rows(counts, ["token"], "token_rank")


def top_tokens_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's ten most frequent tokens, with their share of the file's token count."""
    return tokens.get_top_tokens(
        read_table(spark, data_dir, "text_lines"), "line_text", "file_name", 10
    )


def frequent_token_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine token sets that occur in at least 1% of text lines."""
    baskets = text_to_baskets(
        read_table(spark, data_dir, "text_lines"), "line_id", "line_text"
    )
    return format_output(
        frequent_itemsets(baskets, Threshold(0.01)), *ITEMSET_COLUMNS, sep=" "
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine closed phrases in at least 0.01% of text lines (minimum five), omitting redundant subphrases."""
    return mine_closed_phrases(
        read_table(spark, data_dir, "text_lines"),
        "line_text",
        Threshold(0.0001, floor=5),
    )


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least a 0.1% share of tokens (0.02% error), without keeping a count per token."""
    lines = read_table(spark, data_dir, "text_lines")
    return sketches.find_heavy_hitter_tokens(
        lines, "line_text", min_share=0.001, error=0.0002
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct token counts from one stored sketch per month."""
    lines = read_table(spark, data_dir, "text_lines").withColumn(
        "month_start", utc.month_start("landed_at")
    )
    monthly_sketches = sketches.build_vocabulary_sketches(
        lines, "line_text", "month_start"
    )
    stored_sketches = write_table(
        monthly_sketches, output or scratch_path(spark, "vocabulary")
    )
    return sketches.estimate_vocabulary_growth(stored_sketches, "month_start")

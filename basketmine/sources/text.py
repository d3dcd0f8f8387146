"""Read text files as lines or baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
)

from basketmine.functions.text import decode_lines
from basketmine.operators.baskets import materialize_baskets, text_to_baskets


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a UTF-8 file, or of all files in a directory, into a ``value`` column.

    Lines end at LF, CRLF or CR. A leading byte order mark is dropped, and malformed bytes are replaced
    with U+FFFD. Large files are split across tasks, and compressed files are decompressed.
    """
    return spark.read.text(path).select(make_valid_utf8("value").alias("value"))


def read_baskets(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """Read one ``(basket_id, items)`` row per line, splitting on whitespace or a literal ``sep``.

    The IDs are surrogate keys, materialized immediately so that they stay stable across later passes.
    """
    lines = read_lines(spark, path).withColumn("line_id", monotonically_increasing_id())
    return materialize_baskets(text_to_baskets(lines, "line_id", "value", sep))


def explode_file_lines(files_df: DataFrame, content_col: str) -> DataFrame:
    """Explode binary file contents into ``line_no`` (1-based) and ``line_text``, dropping ``content_col``."""
    lines = posexplode(decode_lines(col(content_col))).alias("line_no", "line_text")
    exploded = files_df.select("*", lines).drop(content_col)
    return exploded.withColumn("line_no", col("line_no").cast("bigint") + 1)

"""Token counts for text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    posexplode,
    posexplode_outer,
    sort_array,
)

from basketmine.functions.text import tokenize
from basketmine.operators.ranking import top_k_per_group
from basketmine.sources.scratch import materialize


def explode_tokens(
    df: DataFrame, text_col: str, number_col: str | None = None
) -> DataFrame:
    """Replace ``text_col`` with one row per ``token`` occurrence and an optional 1-based position in ``number_col``."""
    if number_col is None:
        return df.select("*", explode(tokenize(text_col)).alias("token")).drop(text_col)
    tokens = df.select("*", posexplode(tokenize(text_col)).alias(number_col, "token"))
    return tokens.drop(text_col).withColumn(number_col, col(number_col) + 1)


def sum_by_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return ``(key_col, n_rows, total)`` with a 64-bit sum per key, or null if all of a key's values are null."""
    return df.groupBy(key_col).agg(
        count("*").alias("n_rows"), F.sum(value_col).alias("total")
    )


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Return ``(token, freq)`` with each token's occurrence count, including repeats within a document."""
    tokens = explode_tokens(df.select(text_col), text_col)
    return tokens.groupBy("token").agg(count("*").alias("freq"))


def count_words_and_documents(df: DataFrame, text_col: str) -> DataFrame:
    """Return ``(token, freq, n_docs)`` with each token's occurrence count and document frequency.

    Each row is a document. Its tokens are sorted and only the first occurrence of each counts toward
    ``n_docs``, which avoids a shuffle by document.
    """
    documents = df.select(sort_array(tokenize(text_col)).alias("tokens"))
    # posexplode_outer stops Spark from inferring an empty-row filter that would tokenize the text two more times.
    tokens = documents.select(
        "tokens", posexplode_outer("tokens").alias("position", "token")
    )
    is_first_occurrence = ~col("token").eqNullSafe(get("tokens", col("position") - 1))
    return (
        tokens.filter(col("token").isNotNull())
        .groupBy("token")
        .agg(count("*").alias("freq"), count_if(is_first_occurrence).alias("n_docs"))
    )


def get_top_tokens(df: DataFrame, text_col: str, by: str, k: int) -> DataFrame:
    """Return ``(by, token_rank, token, freq, share)`` for the ``k`` most frequent tokens in each group."""
    tokens = explode_tokens(df.select(by, text_col), text_col)
    counts = materialize(tokens.groupBy(by, "token").agg(count("*").alias("freq")))
    totals = counts.groupBy(by).agg(F.sum("freq").alias("total"))
    top_tokens = top_k_per_group(counts, [by], [desc("freq"), "token"], k, "token_rank")
    share = (col("freq") / col("total")).alias("share")
    return top_tokens.join(totals, by).select(by, "token_rank", "token", "freq", share)

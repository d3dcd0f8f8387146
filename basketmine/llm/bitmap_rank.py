"""Rank ids within each group using bitmaps and popcount directories instead of a sort (Jacobson, 1989).

Each group's ids are stored as a sparse bitmap of non-empty 64-bit words. Words are partially aggregated per task
and merged in the shuffle. A rank directory with a fan-out of 64 gives the number of ids preceding each word, so an
id's rank is that offset plus the popcount of the lower bits in its word. No step collects more than 65 values,
regardless of group size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from basketmine.operators.ranking import number_rows
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import materialize, task_count

_WORD_SHIFT = 6
# Sentinel word key for null ids. It sorts before all other keys at every level of the directory.
_NULL_WORD = -(1 << 62)
_ROWS_PER_FILE = 10_000


def materialize_compact(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a narrow DataFrame of at most ``max_rows`` rows without creating many small files."""
    n_files = max_rows // _ROWS_PER_FILE + 1
    return materialize(
        df.repartition(n_files) if 2 * n_files < task_count(df.sparkSession) else df
    )


def with_ranks(df: DataFrame, group: str, id_col: str, tiebreak_col: str) -> DataFrame:
    """Add ``rank`` (consecutive from 0, by ascending id) and the group size ``n_rows`` for each non-null ``group``.

    ``df`` is scanned more than once. Null ids rank first. A bitmap cannot represent duplicates, so only words
    containing a null or duplicate id fall back to sorting, with ``tiebreak_col`` breaking ties.
    """
    doc_id = col(id_col).cast("bigint")
    key = coalesce(shiftright(doc_id, _WORD_SHIFT), lit(_NULL_WORD))
    bit = coalesce(
        call_function(
            "shiftleft", lit(1).cast("bigint"), doc_id.bitwiseAND(63).cast("int")
        ),
        lit(0),
    )
    keyed = df.withColumn("word", struct(col(group).alias("group"), key.alias("key")))
    words = keyed.groupBy("word").agg(bit_or(bit).alias("bits"), count("*").alias("n"))
    words = words.select(
        "word.*", "bits", (col("n") - bit_count("bits")).alias("n_surplus")
    )
    words = materialize_compact(words, df.count())

    non_null_key = when(col("key") != _NULL_WORD, col("key"))
    word_stats = words.agg(
        F.min(non_null_key), F.max(non_null_key), count("*"), F.sum("n_surplus")
    )
    min_key, max_key, n_words, n_surplus = word_stats.first()
    counts = words.select(
        "group", "key", (bit_count("bits") + col("n_surplus")).alias("n")
    )
    index = words.join(
        _build_rank_directory(counts, min_key or 0, max_key or 0, n_words),
        ["group", "key"],
    )
    index = index.select(
        struct("group", "key").alias("word"), "bits", "n_surplus", "before", "n_rows"
    )

    indexed = (
        materialize(join_lookup(keyed, index, "word"))
        if n_surplus
        else keyed.join(index, "word")
    )
    lower_mask = when(bit < 0, lit((1 << 63) - 1)).otherwise(bit - 1)
    rank = col("before") + bit_count(col("bits").bitwiseAND(lower_mask))
    ranked = indexed.filter("n_surplus = 0").withColumn("rank", rank)
    if n_surplus:
        ranked = ranked.unionByName(
            _rank_by_sorting(indexed.filter("n_surplus > 0"), id_col, tiebreak_col)
        )
    return ranked.select(*df.columns, "rank", "n_rows")


def _build_rank_directory(
    counts: DataFrame, min_key: int, max_key: int, max_nodes: int
) -> DataFrame:
    """Return ``(group, key, before, n_rows)``: each group's exclusive prefix sum of ``n`` by key, and its total."""
    is_root = max_key - min_key < 1 << _WORD_SHIFT
    parent = lit(0) if is_root else shiftright("key", _WORD_SHIFT)
    nodes = counts.select(
        "group", parent.alias("key"), struct("key", "n").alias("entry")
    ).groupBy("group", "key")
    nodes = nodes.agg(
        F.sum("entry.n").alias("n"), collect_list("entry").alias("entries")
    )
    if is_root:
        nodes = nodes.withColumns({"before": lit(0).cast("bigint"), "n_rows": col("n")})
    else:
        nodes = materialize_compact(nodes, max_nodes)
        nodes = nodes.join(
            _build_rank_directory(
                nodes, min_key >> _WORD_SHIFT, max_key >> _WORD_SHIFT, max_nodes
            ),
            ["group", "key"],
        )
    entry_key = col("entry.key")
    preceding = F.filter("entries", lambda entry: entry.key < entry_key)
    offset = aggregate(preceding, "before", lambda acc, entry: acc + entry.n)
    return nodes.withColumn("entry", explode("entries")).select(
        "group", entry_key, offset.alias("before"), "n_rows"
    )


def _rank_by_sorting(indexed: DataFrame, id_col: str, tiebreak_col: str) -> DataFrame:
    """Add ``rank`` by sorting all rows of the given words. A unique id lets duplicate rows span tasks."""
    with_row_id = materialize(indexed.withColumn("copy", monotonically_increasing_id()))
    numbered = number_rows(
        with_row_id, ["word", id_col, tiebreak_col, "copy"], "number"
    )
    word_starts = numbered.groupBy("word").agg(F.min("number").alias("first"))
    rank = col("before") + col("number") - col("first")
    return join_lookup(numbered, word_starts, "word").select(
        *indexed.columns, rank.alias("rank")
    )

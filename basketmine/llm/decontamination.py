"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document's overlapping passages are compared with the items by cosine similarity in a latent space
fitted with randomized SVD (``passage_space``). Candidates are verified by their longest common subsequence
with the item and by its answer (``leak_search``). Verbatim excerpts are matched exactly in the same pass
(``word_runs``). The corpus is scanned but never shuffled: the benchmark is sent to the tasks in
bounded-size blocks that share one latent space.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    element_at,
    exists,
    flatten,
    lit,
    pmod,
    regexp_count,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from basketmine.llm.columns import or_empty, utf8
from basketmine.llm.leak_search import (
    MIN_PARAPHRASE_WORDS,
    BenchmarkItem,
    LeakRules,
    LeakSearch,
)
from basketmine.llm.passage_space import (
    PassageSpace,
    to_word_arrays,
    fit_passage_space,
    word_hashes,
)
from basketmine.operators.skew import join_lookup
from basketmine.sources.scratch import materialize

# Short phrases with fewer alphanumeric characters than this occur by chance in any large corpus.
MIN_ITEM_CHARS = 12
BLOCK_WORDS = 500_000

_LEAKS_SCHEMA = "array<struct<item_id: bigint, overlap: double, has_answer: boolean, cosine: double, is_short: boolean>>"
_SENTENCE_END = r"(?<=[.!?:])\s+(?=\S)|\n(?=\S)"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    rules: LeakRules = LeakRules(),
    rank: int = 128,
    max_sample_docs: int | None = None,
) -> DataFrame:
    """Add a ``leaks`` array with ``(item_id, overlap, has_answer, cosine)`` for each benchmark item in ``text``.

    ``benchmark`` must have an integer ``item_id`` and ``text``. Answers come from ``answer_col``, defaulting to
    the item's last sentence. Case and punctuation are ignored. The latent space has ``rank`` dimensions and is
    fitted on all documents unless ``max_sample_docs`` is set; every document is searched either way.

    Rows are evaluated independently, and null or empty texts never match. Items under five words are only matched
    verbatim; in scripts without spaces, each character counts as a word. If such items also have under twelve
    alphanumeric characters, they may match by chance, so their ids are reported in ``short_matches`` instead.
    Items are deduplicated, items with no words are ignored, and a null answer never matches. Existing ``leaks``
    and ``short_matches`` columns are overwritten. Empty input yields empty output.
    """
    scanned = _with_leaks(docs, benchmark, answer_col, rules, rank, max_sample_docs)
    leaks = transform(
        F.filter("leaks", lambda leak: ~leak.is_short),
        lambda leak: leak.dropFields("is_short"),
    )
    short_matches = F.filter("leaks", lambda leak: leak.is_short).item_id
    row = (
        F.col("row").withField("leaks", leaks).withField("short_matches", short_matches)
    )
    return scanned.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    rules: LeakRules = LeakRules(),
    rank: int = 128,
    max_sample_docs: int | None = None,
    drop_short: bool = False,
) -> DataFrame:
    """Drop rows with ``leaks``, preserving all columns. With ``drop_short``, also drop rows with ``short_matches``."""
    scanned = _with_leaks(docs, benchmark, answer_col, rules, rank, max_sample_docs)
    return scanned.where(
        ~exists("leaks", lambda leak: ~leak.is_short | drop_short)
    ).select("row.*")


def _items(benchmark: DataFrame, answer_col: str | None) -> DataFrame:
    """Deduplicate and materialize items with the ``BenchmarkItem`` schema, filtering out those with no words."""
    answer = (
        F.col(answer_col)
        if answer_col
        else element_at(split("text", _SENTENCE_END), -1)
    )
    items = benchmark.select("item_id", "text", answer.alias("answer")).distinct()
    items = items.withColumns(
        {"words": word_hashes("text"), "answer": word_hashes("answer")}
    )
    n_chars, n_alnum_runs = (
        regexp_count(or_empty("text"), lit(rf"[\p{{L}}\p{{M}}\p{{N}}]{quantifier}"))
        for quantifier in ("", "+")
    )
    n_words = size("words")
    is_short = (n_chars < MIN_ITEM_CHARS) & (n_words < MIN_PARAPHRASE_WORDS)
    items = items.withColumns(
        {"is_unspaced": n_words > 2 * n_alnum_runs, "is_short": is_short}
    )
    return materialize(items.select(*BenchmarkItem._fields)).where(n_words > 0)


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None,
    rules: LeakRules,
    rank: int,
    max_sample_docs: int | None,
) -> DataFrame:
    """Return ``(row, leaks)``. With multiple item blocks, each pass materializes only matches and text digests."""
    items, rows = _items(benchmark, answer_col), docs.select(struct("*").alias("row"))
    n_blocks = -(-(items.agg(F.sum(size("words"))).first()[0] or 0) // BLOCK_WORDS)
    if not n_blocks:
        return rows.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    searches = _iter_leak_searches(
        items, n_blocks, fit_passage_space(docs, items, rank, max_sample_docs), rules
    )
    if n_blocks == 1:
        return rows.withColumn(
            "leaks", sort_array(_detect_leaks("row.text", next(searches)))
        )
    rows = rows.withColumn("digest", sha2(utf8("row.text"), 256))
    matches = (
        rows.select("digest", _detect_leaks("row.text", search).alias("leaks"))
        for search in searches
    )
    matches = reduce(
        DataFrame.union,
        (materialize(df.where(size("leaks") > 0).distinct()) for df in matches),
    )
    matches = matches.groupBy("digest").agg(
        sort_array(flatten(collect_list("leaks"))).alias("leaks")
    )
    return join_lookup(rows, matches, "digest", "left").withColumn(
        "leaks", coalesce("leaks", array())
    )


def _iter_leak_searches(
    items: DataFrame, n_blocks: int, space: PassageSpace, rules: LeakRules
) -> Iterator[LeakSearch]:
    for block_id in range(n_blocks):
        if len(
            block := items.where(
                pmod(xxhash64("item_id", "words"), lit(n_blocks)) == block_id
            ).toArrow()
        ):
            columns = (
                to_word_arrays(col) if pa.types.is_list(col.type) else col.to_pylist()
                for col in block.columns
            )
            yield LeakSearch(list(map(BenchmarkItem, *columns)), space, rules)


def _detect_leaks(text: str, search: LeakSearch) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_LEAKS_SCHEMA))

    @arrow_udf(_LEAKS_SCHEMA)
    def detect_leaks_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(search.leaks(texts)), arrow_type)

    return detect_leaks_udf(utf8(text))

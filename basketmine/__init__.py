"""Market-basket analysis and token counting on Spark."""

from basketmine.functions.itemsets import format_itemset
from basketmine.functions.text import tokenize
from basketmine.jobs.mining import BasketInput, analyze_baskets, run_analysis
from basketmine.operators.baskets import lists_to_baskets, text_to_baskets, to_baskets
from basketmine.operators.chunks import assign_chunks, chunk_thresholds
from basketmine.operators.containment import match_candidates, to_candidates
from basketmine.operators.counting import (
    count_by,
    count_by_chunk,
    count_candidates,
    filter_support,
)
from basketmine.operators.groups import local_itemsets
from basketmine.operators.itemsets import frequent_itemsets
from basketmine.operators.pairs import frequent_pairs
from basketmine.operators.ranking import sort_by_key
from basketmine.operators.rules import derive_rules
from basketmine.operators.tokens import explode_tokens, sum_by_key, word_count
from basketmine.operators.two_pass import distinct_candidates
from basketmine.sources.results import (
    open_results,
    read_counts,
    read_results,
    write_counts,
    write_results,
)
from basketmine.sources.text import read_baskets, read_lines
from basketmine.threshold import Threshold

__all__ = [
    "BasketInput",
    "Threshold",
    "analyze_baskets",
    "assign_chunks",
    "chunk_thresholds",
    "count_by",
    "count_by_chunk",
    "count_candidates",
    "derive_rules",
    "distinct_candidates",
    "explode_tokens",
    "filter_support",
    "format_itemset",
    "frequent_itemsets",
    "frequent_pairs",
    "lists_to_baskets",
    "local_itemsets",
    "match_candidates",
    "open_results",
    "read_baskets",
    "read_counts",
    "read_lines",
    "read_results",
    "run_analysis",
    "sort_by_key",
    "sum_by_key",
    "text_to_baskets",
    "to_baskets",
    "to_candidates",
    "tokenize",
    "word_count",
    "write_counts",
    "write_results",
]

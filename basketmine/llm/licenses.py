"""Detect licence names, notices and texts in documents by template matching."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_distinct, arrow_udf, sort_array
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from basketmine.llm.columns import utf8
from basketmine.llm.license_templates import TEMPLATES, Template
from basketmine.llm.token_automaton import TokenAutomaton
from basketmine.sources.files import get_file_count_and_size

# Limit the size because compiled templates are sent to every task.
MAX_TEMPLATE_BYTES = 8 << 20

_SCAN_SCHEMA = "n_words bigint, matches array<struct<label: string, kind: string, start: bigint, end: bigint, score: double>>"
# A match with this many mandatory words scores 0.5.
_HALF_SCORE_WORDS = 3
_TEMPLATE_SUFFIX = ".template.txt"


def scan_licenses(
    text: Column | str, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Scan the full text and return ``(n_words, matches)``. Null and empty texts have no words and no matches.

    Each match has its template's ``label`` and ``kind``, a word range from ``start`` up to ``end``, and a
    ``score`` below 1 that increases with the number of mandatory words. Matches of different
    templates may overlap, and all are reported. A word is a sequence of ASCII letters, digits and
    non-ASCII characters. Matching is case-insensitive for ASCII letters.
    """
    automaton = TokenAutomaton([template.markup for template in templates])
    scores = [
        len(words) / (len(words) + _HALF_SCORE_WORDS)
        for words in automaton.mandatory_words
    ]
    arrow_type = to_arrow_type(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        n_words, matches = automaton.search(text)
        return n_words, [
            (*templates[idx][:2], start, end, scores[idx])
            for idx, start, end in matches
        ]

    @arrow_udf(_SCAN_SCHEMA)
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(text.as_py()) for text in texts], arrow_type)

    return scan_batch(utf8(text))


def read_templates(spark: SparkSession, directory: str) -> tuple[Template, ...]:
    """Read licence text templates from the ``LABEL.template.txt`` files in a directory. Labels are lowercased."""
    if get_file_count_and_size(spark, directory)[1] > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{directory} holds more than {MAX_TEMPLATE_BYTES} bytes of templates"
        )
    templates_df = spark.read.text(
        directory, wholetext=True, pathGlobFilter=f"*{_TEMPLATE_SUFFIX}"
    )
    rows = sorted(templates_df.select("_metadata.file_name", "value").collect())
    if not rows:
        raise FileNotFoundError(f"{directory} holds no file *{_TEMPLATE_SUFFIX}")
    return tuple(
        Template(name.removesuffix(_TEMPLATE_SUFFIX).lower(), "text", markup)
        for name, markup in rows
    )


def license_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of ``matches``."""
    return sort_array(array_distinct(matches.label))

"""Column expressions that the operators share."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, crc32, lit, transform


def or_empty(text: Column | str) -> Column:
    """A text, with null as the empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str) -> Column:
    """The bytes of a text, with null as no bytes."""
    return or_empty(text).cast("binary")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row.

    A plain column may be inlined into the lambda of an array function, and is then computed again
    for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def in_fold(doc_id: Column | str, fold: int, n_folds: int) -> Column:
    """Whether the CRC-32 of an id, written as text, leaves the remainder ``fold``; false for null."""
    return coalesce(crc32(concat(doc_id).cast("binary")) % n_folds == fold, lit(False))

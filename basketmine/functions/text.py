"""Split text into tokens, fields and lines."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    trim,
)

# A token is a sequence of characters other than space, tab, line feed, carriage return and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Matches one line and its terminator. The lookahead avoids an extra empty line after a trailing terminator.
_LINE_PATTERN = r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"


def tokenize(text: Column | str) -> Column:
    """Split text into tokens, preserving order, case and punctuation.

    Does not split on ``\\s``, because vertical tabs and Unicode spaces count as part of a token.
    """
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def split_fields(text: Column | str, sep: str) -> Column:
    """Split text on a literal separator, trim surrounding spaces and drop empty fields."""
    if not sep:
        raise ValueError("the separator must not be empty")
    escaped_sep = "".join(
        f"\\{char}" if char.isascii() and not char.isalnum() else char for char in sep
    )
    return array_remove(
        transform(split(text, escaped_sep), lambda field: trim(field)), ""
    )


def decode_lines(content: Column) -> Column:
    """Decode binary UTF-8 file content into an array of lines.

    Lines end at LF, CRLF or CR. One leading byte order mark is dropped, and invalid bytes
    are replaced with U+FFFD.
    """
    text = regexp_replace(make_valid_utf8(content.cast("string")), r"\A\x{FEFF}", "")
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)

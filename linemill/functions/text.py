"""Column expressions for splitting, tokenizing and formatting lines of text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column


def split_literal(text: ColumnLike, separator: str, limit: int = -1) -> Column:
    """Split on a literal separator, keeping all empty fields."""
    if not separator:
        raise ValueError("The separator must not be empty")
    return F.split(text, re.escape(separator), limit)


def split_fields(line: ColumnLike, separator: str) -> Column:
    """Split on a single-character separator, keeping leading and interior empty fields but dropping trailing ones.

    An empty line yields one empty field. A null line, or a line containing only separators, yields an empty array.
    """
    if len(separator) != 1:
        raise ValueError(f"The separator must be one character, not {separator!r}")
    line = as_column(line)
    # Trimming a custom character scans the whole string, so only trim the few lines that end with the separator.
    trimmed = F.when(
        line.endswith(separator), F.rtrim(line, F.lit(separator))
    ).otherwise(line)
    has_fields = (trimmed != "") | (line == "")
    return F.when(has_fields, split_literal(trimmed, separator)).otherwise(
        F.array().cast("array<string>")
    )


def split_lines(text: ColumnLike) -> Column:
    """Split non-empty text into lines on LF, CRLF or CR. The final line terminator is optional."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n|\r|\n|\z)"), 1)


def tokens(line: ColumnLike) -> Column:
    """Tokenize a line on single spaces, keeping interior empty tokens. Used by the word-count jobs."""
    return split_fields(line, " ")


def words(line: ColumnLike) -> Column:
    """Split a line into non-empty, space-separated words. Used by the index and the text statistics."""
    return F.array_remove(split_literal(line, " "), "")


def ascii_lower(text: ColumnLike) -> Column:
    """Lowercase only the ASCII letters A to Z, as required for host names."""
    text = as_column(text)
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def tsv_line(*fields: ColumnLike) -> Column:
    """Join fields with tabs, without quoting or trimming. A null becomes an empty field."""
    return F.concat_ws(
        "\t",
        *[F.coalesce(as_column(field).cast("string"), F.lit("")) for field in fields],
    )

"""Column expressions for parsing slash-separated paths. Paths are not normalized."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike, as_column


def base_name(path: ColumnLike) -> Column:
    """Return the path component after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_path(path: ColumnLike) -> Column:
    """Return the path before the last slash, or the empty string for a file directly under the root."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def path_and_ancestors(path: ColumnLike) -> Column:
    """Return a path's ancestors and the path itself, shortest first: ``a/b/c`` gives ``a``, ``a/b`` and ``a/b/c``.

    For an absolute path, the first element is the empty string, which represents the root.
    """
    path = as_column(path)
    return F.transform(
        F.split(path, "/"),
        lambda _, index: F.call_function(
            "substring_index", path, F.lit("/"), index + 1
        ),
    )


def is_hidden(path: ColumnLike) -> Column:
    """Check whether any path component starts with an underscore or a dot, which marks a non-data file."""
    prefixed_path = F.concat(F.lit("/"), path)
    return prefixed_path.contains("/_") | prefixed_path.contains("/.")


def unescape_path(path: ColumnLike) -> Column:
    """Percent-decode a URI path. Unlike in query string decoding, plus signs are preserved."""
    path = as_column(path)
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)

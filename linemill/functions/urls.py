"""Lenient parsing of URLs in logs, many of which ``parse_url`` would reject."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import ColumnLike
from linemill.functions.text import ascii_lower


def url_host(url: ColumnLike) -> Column:
    """Extract the lowercase host, without scheme, user, port, path, query or fragment. The scheme is optional."""
    authority = F.regexp_extract(url, r"\A(?:[A-Za-z]+://)?([^/?#]*)", 1)
    host_and_port = F.substring_index(authority, "@", -1)
    return ascii_lower(F.regexp_replace(host_and_port, r":[0-9]+\z", ""))

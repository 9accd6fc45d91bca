"""Reports on friend lists stored as text files."""

from pyspark.sql import SparkSession

from linemill.graph.links import parse_links
from linemill.graph.overlap import common_friends
from linemill.sources.folders import atomic_output_folder
from linemill.sources.sinks import Format, write_rows
from linemill.sources.text import read_lines

COMMON_FRIENDS_SCHEMA = (
    "person_a string, person_b string, n_common bigint, friends string"
)


def find_common_friends(
    spark: SparkSession, source: str, output: str, fmt: Format = "text"
) -> None:
    """Read ``person:friend,friend,...`` lines and write each pair of people with their common friends."""
    with atomic_output_folder(spark, output) as staging_dir:
        write_rows(
            common_friends(parse_links(read_lines(spark, source))), staging_dir, fmt
        )

"""Tests that a byte order mark (U+FEFF) at the start of an input or output file is preserved as ordinary text."""

import pytest

from linemill.jobs import datasets
from linemill.jobs.traffic import summarize_traffic_by_prefix
from linemill.jobs.words import count_words, count_words_by_hash
from linemill.plans.traffic import SUMMARY_SCHEMA
from linemill.plans.words import COUNTS_SCHEMA
from linemill.queries import orders, traffic, urls, words
from linemill.sources.text import MAX_PEEKS_WITHOUT_JOB, read_lines
from linemill.sources.tsv import read_output
from tests.awkward import make_traffic_line, write_tables
from tests.comparison import get_physical_plan, collect_sorted
from tests.files import write_tree

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
LOG_LINE = make_traffic_line(f"{BOM}136", 1, 2)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows_by_table = {
        "text_lines": [("f", 1, f"a {BOM}a")],
        "traffic_log": [("f", 1, None, None, LOG_LINE)],
        "order_lines": [(f"{BOM}1", "p", None)],
        "url_log": [(f"{BOM}x",)],
    }
    return write_tables(tmp_path_factory.mktemp("marked"), rows_by_table)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("n_plain_files", [1, MAX_PEEKS_WITHOUT_JOB + 1])
def test_read_lines_uses_arrow_only_if_a_file_starts_with_bom(
    spark, tmp_path, n_plain_files
):
    root = write_tree(tmp_path, {str(i): f"a\n{BOM}b" for i in range(n_plain_files)})
    assert "Arrow" not in get_physical_plan(read_lines(spark, root))
    lines = read_lines(
        spark, write_tree(tmp_path, {"in a folder/é%": f"{BOM}{BOM}a\nb"})
    )
    assert "Exchange" not in get_physical_plan(lines)
    expected = {"a": n_plain_files, f"{BOM}b": n_plain_files, f"{BOM}{BOM}a": 1, "b": 1}
    assert dict(lines.groupBy("line").count().collect()) == expected


def test_word_counts_preserve_bom(spark, tmp_path, out):
    input_path = write_tree(tmp_path / "in", {"f": f"{BOM}a a"})
    count_words(spark, input_path, out)
    assert collect_sorted(read_output(spark, out, COUNTS_SCHEMA, numbered=True)) == [
        ("a", 1, 1),
        (f"{BOM}a", 1, 2),
    ]
    count_words_by_hash(spark, input_path, f"{out}-hashed")
    bucketed_df = read_output(spark, f"{out}-hashed", COUNTS_SCHEMA, "bucket int")
    assert collect_sorted(bucketed_df) == [("a", 1, 0), (f"{BOM}a", 1, 1)]


def test_compaction_preserves_bom(spark, tmp_path, out):
    datasets.compact_text(
        spark, write_tree(tmp_path / "in", {"a": f"{BOM}x", "b": f"{BOM}x"}), out
    )
    assert collect_sorted(read_output(spark, out, "line string")) == [(f"{BOM}x",)] * 2


def test_traffic_by_prefix_preserves_bom(spark, tmp_path, out):
    summarize_traffic_by_prefix(
        spark, write_tree(tmp_path / "in", {"log": LOG_LINE}), out
    )
    assert collect_sorted(read_output(spark, out, SUMMARY_SCHEMA, "bucket int")) == [
        (f"{BOM}136", 1, 2, 3, 4)
    ]


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (words.word_count_range_partitioned, "word", ["a", f"{BOM}a"]),
        (traffic.traffic_ranked_by_total, "phone", [f"{BOM}136"]),
        (traffic.traffic_by_province, "phone", [f"{BOM}136"]),
        (urls.routed_sink, "url", [f"{BOM}x"]),
        (orders.dataset_export, "line", [f"{BOM}1\tp\t"]),
    ],
)
def test_round_trip_queries_preserve_bom(spark, tables, query, column, expected):
    assert collect_sorted(query(spark, tables).select(column)) == list(zip(expected))

"""End-to-end tests that run jobs through the CLI and check their exact output.

All input is synthetic, including the phone numbers and malformed lines.
"""

import math

import pytest

from linemill.cli import main
from linemill.jobs.datasets import read_quarantined, read_table
from linemill.streaming.text import word_count_table
from tests.awkward import make_traffic_line, write_table
from tests.comparison import collect_sorted
from tests.files import read_output_text, list_part_files, read_tree, write_tree

TEXT_FILES = {"one.txt": "b a  b\n\n   \n", "two.txt": "\U00020000 ～ B a--b c "}
VALID_LOG_LINES = [
    make_traffic_line("13600000001", 10, 20),
    make_traffic_line("13600000001", 1, 2, host="", status="404"),
    make_traffic_line("13700000002", 5, 0, host=""),
    make_traffic_line("13900000003", 3_000_000_000, 1, status="500"),
    make_traffic_line("80000004", 7, 8),
    make_traffic_line("15000000005", 4, 4, host=""),
]
EXPECTED_SUMMARY = [
    "13600000001\t11\t22\t33\n",
    "13700000002\t5\t0\t5\n",
    "13900000003\t3000000000\t1\t3000000001\n",
    "15000000005\t4\t4\t8\n",
    "80000004\t7\t8\t15\n",
]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def source(tmp_path):
    """Return a function that writes lines to a single file in the input directory."""
    return lambda lines: write_tree(
        tmp_path / "in", {"log": "".join(f"{line}\n" for line in lines)}
    )


def test_word_count_is_sorted_by_utf8_bytes(run, tmp_path, out):
    assert run("word-count", write_tree(tmp_path / "in", TEXT_FILES), out) == 0
    assert (
        read_output_text(out)
        == "\t2\nB\t1\na\t1\na--b\t1\nb\t2\nc\t1\n～\t1\n\U00020000\t1\n"
    )


def test_word_count_with_hash_partitioning(run, source, out):
    assert run("word-count", source(["d c b a a"]), out, "--outputs", 2) == 0
    assert [read_output_text(out / f"bucket={n}") for n in range(2)] == [
        "a\t2\nc\t1\n",
        "b\t1\nd\t1\n",
    ]


def test_word_count_with_range_partitioning(run, source, out):
    assert (
        run(
            "word-count",
            source(["f e d c b a a"]),
            out,
            "--outputs",
            3,
            "--by",
            "range",
        )
        == 0
    )
    assert [read_output_text(out / f"bucket={n}") for n in range(3)] == [
        "a\t2\nb\t1\n",
        "c\t1\nd\t1\n",
        "e\t1\nf\t1\n",
    ]


def test_failures_exit_with_1_and_leave_output_unchanged(run, tmp_path, source, out):
    assert run("word-count", tmp_path / "missing", out) == 1
    assert not out.exists()
    assert run("word-count", source(["a"]), write_tree(out, {"mine": "x"})) == 1
    assert read_tree(out) == {"mine": b"x"}
    assert run("word-count") == 1
    assert run("--help") == 0


def test_traffic_summary_and_rank(run, tmp_path, source, out):
    assert run("traffic-summary", source(VALID_LOG_LINES), out) == 0
    assert read_output_text(out) == "".join(EXPECTED_SUMMARY)
    assert run("traffic-rank", out, tmp_path / "ranked") == 0
    expected = [
        f"{EXPECTED_SUMMARY[index].rstrip()}\t{rank}"
        for rank, index in enumerate([2, 0, 4, 3, 1], start=1)
    ]
    assert read_output_text(tmp_path / "ranked").splitlines() == expected


@pytest.mark.parametrize(
    "line",
    [
        "",
        make_traffic_line("136", " 5", 1),
        make_traffic_line("136", 1, 2**63),
        make_traffic_line("136", 1, 2, status=""),
    ],
)
def test_malformed_line_fails_in_strict_mode(run, source, out, caplog, line):
    assert run("traffic-summary", source([*VALID_LOG_LINES, line]), out) == 1
    assert "Bad input line" in caplog.text
    assert not out.exists()


def test_sum_overflow_fails_even_in_lenient_mode(run, source, out, caplog):
    assert (
        run(
            "traffic-summary",
            source([make_traffic_line("136", 2**62, 0)] * 2),
            out,
            "--lenient",
        )
        == 1
    )
    assert "overflows 64 bits" in caplog.text


def test_traffic_by_prefix_quarantines_only_in_lenient_mode(spark, run, source, out):
    short_phone_line = make_traffic_line("13", 2**62, 2**62)
    assert (
        run("traffic-by-prefix", source([*VALID_LOG_LINES, short_phone_line]), out) == 1
    )
    assert (
        run(
            "traffic-by-prefix",
            source([*VALID_LOG_LINES, short_phone_line, short_phone_line, "cut"]),
            out,
            "--lenient",
        )
        == 0
    )
    buckets = [read_output_text(out / f"bucket={n}") for n in range(5)]
    assert buckets == [
        EXPECTED_SUMMARY[0],
        EXPECTED_SUMMARY[1],
        "",
        EXPECTED_SUMMARY[2],
        EXPECTED_SUMMARY[3] + EXPECTED_SUMMARY[4],
    ]
    quarantined = collect_sorted(spark.read.parquet(str(out / "_quarantine")))
    assert quarantined == [
        ("log", "short_phone", short_phone_line, 2),
        ("log", "too_few_fields", "cut", 1),
    ]


def test_ingest_overwrites_table_only_on_success(spark, run, tmp_path, source):
    table_path = str(tmp_path / "table")
    assert run("ingest", source(VALID_LOG_LINES), table_path) == 0
    assert read_table(spark, table_path).count() == len(VALID_LOG_LINES)
    assert read_quarantined(spark, table_path).isEmpty()

    assert (
        run("ingest", source([VALID_LOG_LINES[1], "cut"]), table_path, "--strict") == 1
    )
    assert run("ingest", tmp_path / "in", table_path, "--no-replace") == 1
    assert read_table(spark, table_path).count() == len(VALID_LOG_LINES)

    for _ in range(2):
        assert run("ingest", tmp_path / "in", table_path) == 0
        assert collect_sorted(read_table(spark, table_path)) == [
            ("7", "13600000001", "192.0.2.1", None, 1, 2, 3, 404)
        ]
    assert collect_sorted(read_quarantined(spark, table_path)) == [
        ("log", "too_few_fields", "cut")
    ]


def test_ingest_export_round_trip(run, tmp_path, source, out):
    lines = ["\t\t", '007\t "x" \t-0.50', '007\t "x" \t-0.50']
    schema = "id string, name string, price decimal(9,2)"
    assert run("ingest", source(lines), tmp_path / "table", "--schema", schema) == 0
    assert run("export", tmp_path / "table", out) == 0
    assert sorted(read_output_text(out).splitlines()) == lines


def test_export_quarantines_rows_containing_delimiters(spark, run, tmp_path, out):
    rows = [("a\tb", 1), ("a\nb", 2), ("a\rb", 3), ("fine", 4)]
    spark.createDataFrame(rows, "name string, n int").write.parquet(
        str(tmp_path / "table")
    )
    before = read_tree(tmp_path / "table")
    assert run("export", tmp_path / "table", out) == 0
    assert read_output_text(out) == "fine\t4\n"
    assert collect_sorted(spark.read.parquet(str(out / "_quarantine"))) == rows[:3]
    assert read_tree(tmp_path / "table") == before


def test_compaction_balances_file_sizes_and_preserves_lines(run, tmp_path, out):
    files = {
        f"{n % 5}/{n}": "\r\n".join(f"line {n} {m}" for m in range(n))
        for n in range(40)
    }
    assert (
        run("compact", write_tree(tmp_path / "in", files), out, "--target-bytes", 2000)
        == 0
    )
    assert sorted(read_output_text(out).splitlines()) == sorted(
        line for text in files.values() for line in text.splitlines()
    )
    sizes = [path.stat().st_size for path in list_part_files(out)]
    assert len(sizes) == math.ceil(sum(sizes) / 2000)
    assert max(sizes) <= 2 * 2000


def test_parquet_compaction(spark, run, tmp_path, out):
    spark.range(100, numPartitions=12).write.parquet(str(tmp_path / "in"))
    assert run("compact", tmp_path / "in", out, "--format", "parquet") == 0
    assert len(list_part_files(out)) == 1
    assert collect_sorted(spark.read.parquet(str(out))) == [(n,) for n in range(100)]


def test_list_children(run, tmp_path, out):
    assert (
        run(
            "list",
            write_tree(tmp_path / "in", {"f": "", "d/e/f": "abc", "d/_g": "d"}),
            out,
            "--children",
        )
        == 0
    )
    assert sorted(read_output_text(out).splitlines()) == [
        "d\tdirectory\t2\t4",
        "f\tfile\t1\t0",
    ]


def test_search_uses_index_built_from_term_counts(run, tmp_path, out):
    counts_path = tmp_path / "counts"
    index_path = tmp_path / "index"
    files = {"a.txt": "x--y z\tz z-", "b.txt": "x--y z- x--y\nz\tz", "c.txt": "x--y"}
    assert run("term-counts", write_tree(tmp_path / "in", files), counts_path) == 0
    assert read_output_text(counts_path).startswith(
        "x--y--a.txt\t1\nx--y--b.txt\t2\nx--y--c.txt\t1\nz\tz--a.txt\t1\n"
    )
    assert run("index", counts_path, index_path, "--from-counts") == 0
    assert run("search", index_path, out, "x--y", "z-", "z\tz", "z-") == 0
    assert read_output_text(out) == "b.txt\t4\t1\na.txt\t3\t2\n"


def test_order_jobs(run, tmp_path, source, out):
    products_path = write_tree(tmp_path / "products", {"p": "01\ttea\n02\tmilk\n"})
    assert (
        run(
            "name-orders", source(["a\t01\t3", "b\t1\t4"]), products_path, out / "named"
        )
        == 0
    )
    assert read_output_text(out / "named") == "a\t01\ttea\t3\n"

    order_lines_path = source(["b\t01\t1", "a\t02\t9.5", "a\t01\t10"])
    assert run("dearest-lines", order_lines_path, out / "dearest") == 0
    assert read_output_text(out / "dearest") == "a\t1\t01\t10.00\nb\t1\t01\t1.00\n"
    assert run("sort-orders", order_lines_path, out / "sorted") == 0
    assert (
        read_output_text(out / "sorted")
        == "a\t1\t01\t10.00\t19.50\na\t2\t02\t9.50\t19.50\nb\t1\t01\t1.00\t1.00\n"
    )


def test_common_friends(run, source, out):
    assert run("common-friends", source(["A:E,C,B", "B:C,E", "", "C:B"]), out) == 0
    assert sorted(read_output_text(out).splitlines()) == ["A\tB\t2\tC,E", "A\tC\t1\tB"]


def test_route(run, source, out):
    assert (
        run(
            "route",
            source(["ab", "b", ""]),
            out,
            "--rule",
            "first",
            "a",
            "--rule",
            "second",
            "b",
        )
        == 0
    )
    assert [
        read_output_text(out / f"route={name}") for name in ("first", "second", "other")
    ] == ["ab\n", "b\n", "\n"]


def test_pack_upload_unpack(run, tmp_path, out):
    container_path = tmp_path / "container"
    changes_path = tmp_path / "changes.parquet"
    write_table(
        changes_path,
        "file_changes",
        [(1, "delete", "old", None), (2, "put", "new/f", "text")],
    )
    assert (
        run(
            "pack",
            write_tree(tmp_path / "in", {"old/f": "x", "kept": "y"}),
            container_path,
        )
        == 0
    )
    assert (
        run("upload", changes_path, container_path)
        == run("upload", changes_path, container_path, "--compact")
        == 0
    )
    assert run("unpack", container_path, out) == 0
    assert read_tree(out) == {"kept": b"y", "new/f": b"text"}


def test_stream_resumes_from_checkpoint(spark, run, tmp_path, out):
    for i, line in enumerate(["a b", "b"]):
        write_table(
            tmp_path / f"text_lines.parquet/{i}.parquet", "text_lines", [("f", i, line)]
        )
        assert run("stream", "word-count", tmp_path, out) == 0
    assert collect_sorted(word_count_table(spark, str(out)).read()) == [
        ("a", 1),
        ("b", 2),
    ]


def test_built_in_query_writes_parquet(spark, run, tiny_tables, out):
    assert run("query", "traffic.partition_balance_report", tiny_tables, out) == 0
    assert spark.read.parquet(str(out)).count() == 10

"""Command-line interface with one subcommand per job. The exit status is 0 on success and 1 on any failure."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from linemill.jobs import (
    custom,
    datasets,
    file_tables,
    friends,
    index,
    orders,
    totals,
    traffic,
    trees,
    words,
)
from linemill.plans.index import search
from linemill.plans.storage import (
    BLOCK_SIZE,
    REPLICATION,
    TARGET_FILE_BYTES,
    summarize_direct_children,
)
from linemill.session import build_session
from linemill.sources.folders import atomic_output_folder
from linemill.sources.sinks import write_rows, write_sorted
from linemill.sources.tables import SCHEMAS, load_table, stream_table
from linemill.sources.text import read_lines
from linemill.sources.tree import list_files, list_tree
from linemill.streaming.orders import start_order_totals_stream
from linemill.streaming.sinks import await_all
from linemill.streaming.text import start_word_count_stream
from linemill.streaming.traffic import (
    keep_hourly_traffic,
    keep_traffic_summary,
    land_once,
    raise_quota_alerts,
)

STREAM_SOURCE_TABLES = {
    "word-count": "text_lines",
    "traffic-summary": "traffic_log",
    "traffic-hourly": "traffic_log",
    "traffic-dedup": "traffic_log",
    "quota-alerts": "traffic_log",
    "order-totals": "product_orders",
}

logger = logging.getLogger("linemill")


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit status."""
    try:
        arguments = vars(build_parser().parse_args(argv))
    except SystemExit as exc:
        return 1 if exc.code else 0
    name = arguments.pop("command")
    job = arguments.pop("job")
    try:
        job(build_session(f"linemill {name}"), **arguments)
    except (FileExistsError, FileNotFoundError) as error:
        logger.error("%s: %s", name, error)
        return 1
    except Exception:
        logger.exception("%s failed", name)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's arguments are passed to its job function as keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="linemill", description="PySpark jobs for line-oriented data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., object], *positionals: str
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    word_count_parser = add_command("word-count", _count_words, "source", "output")
    word_count_parser.add_argument(
        "--outputs", type=int, help="spread the counts over this many sorted outputs"
    )
    word_count_parser.add_argument(
        "--by", choices=["hash", "range"], default="hash", help="how words are spread"
    )
    add_command("anagrams", _group_anagrams, "source", "output").add_argument(
        "--outputs", type=int, default=5
    )
    add_command("term-counts", _count_terms, "source", "output")
    index_parser = add_command("index", _build_index, "source", "index_path")
    index_parser.add_argument(
        "--from-counts",
        action="store_true",
        help="the source is an output of term-counts",
    )
    add_command("search", _search, "index_path", "output").add_argument(
        "terms", nargs="+"
    )

    for name, job in [
        ("traffic-summary", traffic.summarize_traffic),
        ("traffic-by-prefix", traffic.summarize_traffic_by_prefix),
    ]:
        summary_parser = add_command(name, job, "source", "output")
        summary_parser.add_argument(
            "--lenient",
            action="store_true",
            help="quarantine bad lines instead of failing",
        )
    add_command("traffic-rank", traffic.rank_traffic, "summary", "output")
    add_command("traffic-merge", totals.merge_delivery, "delivery", "table")

    add_command("name-orders", orders.name_orders, "orders", "products", "output")
    top_priced_parser = add_command(
        "dearest-lines", orders.find_top_priced_lines, "source", "output"
    )
    top_priced_parser.add_argument("-k", type=int, default=1, help="lines per order")
    add_command("sort-orders", orders.sort_orders, "source", "output")
    add_command("common-friends", friends.find_common_friends, "source", "output")

    route_parser = add_command("route", _route, "source", "output")
    route_parser.add_argument(
        "--rule",
        dest="rules",
        nargs=2,
        metavar=("ROUTE", "FRAGMENT"),
        action="append",
        default=[],
    )
    route_parser.add_argument(
        "--default", default="other", help="the route of lines that match no rule"
    )

    ingest_parser = add_command("ingest", _ingest, "landing", "table")
    ingest_parser.add_argument(
        "--schema", help="columns of a regular table, such as 'id int, name string'"
    )
    ingest_parser.add_argument(
        "--strict", dest="lenient", action="store_false", help="fail on a bad line"
    )
    ingest_parser.add_argument(
        "--no-replace",
        dest="replace",
        action="store_false",
        help="fail if the table exists",
    )
    add_command("export", _export, "table", "target")
    compact_parser = add_command("compact", _compact, "source", "target")
    compact_parser.add_argument(
        "--format", dest="fmt", choices=["text", "parquet"], default="text"
    )
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    list_parser = add_command("list", _list, "root", "output")
    list_parser.add_argument(
        "--children",
        action="store_true",
        help="sum up the root's direct children instead",
    )
    audit_parser = add_command("audit", _audit, "root", "output")
    audit_parser.add_argument("--replication", type=int, default=REPLICATION)
    audit_parser.add_argument("--block-size", type=int, default=BLOCK_SIZE)
    add_command("sync", _sync, "source", "target")
    add_command("pack", file_tables.pack_tree, "root", "container")
    add_command("unpack", file_tables.unpack_tree, "container", "root")
    upload_parser = add_command("upload", _apply_changes, "changes", "container")
    upload_parser.add_argument(
        "--compact",
        action="store_true",
        help="then rewrite the container without its deltas",
    )
    add_command("move", _apply_moves, "moves", "container")

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("kind", choices=STREAM_SOURCE_TABLES)
    for positional in ("tables", "output"):
        stream_parser.add_argument(positional)
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop when the input is used up",
    )

    add_command("query", _run_query, "query", "tables", "output")
    return parser


def _count_words(
    spark: SparkSession, source: str, output: str, outputs: int | None, by: str
) -> None:
    """Count the space-separated words in text files."""
    if outputs is None:
        words.count_words(spark, source, output)
    elif by == "hash":
        words.count_words_by_hash(spark, source, output, outputs)
    else:
        words.count_words_by_range(read_lines(spark, source), output, outputs)


def _group_anagrams(
    spark: SparkSession, source: str, output: str, outputs: int
) -> None:
    """Count the words in text files by anagram group."""
    custom.anagram_job(outputs).run(spark, source, output)


def _count_terms(spark: SparkSession, source: str, output: str) -> None:
    """Count each word per file and write tab-separated lines of word--file and count."""
    index.write_term_counts(index.count_terms(spark, source), output)


def _build_index(
    spark: SparkSession, source: str, index_path: str, from_counts: bool
) -> None:
    """Build an inverted index from text files or from precomputed term counts."""
    load_counts = index.read_term_counts if from_counts else index.count_terms
    index.store_index(load_counts(spark, source), index_path)


def _search(
    spark: SparkSession, index_path: str, output: str, terms: list[str]
) -> None:
    """Write file name, hits and position for the indexed files that contain all the terms."""
    with atomic_output_folder(spark, output) as staging_dir:
        write_sorted(
            search(index.read_index(spark, index_path), terms),
            staging_dir,
            ["position"],
        )


def _route(
    spark: SparkSession,
    source: str,
    output: str,
    rules: list[tuple[str, str]],
    default: str,
) -> None:
    """Route each line to the output of the first rule whose fragment it contains."""
    datasets.write_routed(read_lines(spark, source), output, rules, default)


def _ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    schema: str | None,
    lenient: bool,
    replace: bool,
) -> None:
    """Load gateway logs, or any tab-separated files with --schema, into a table, replacing its contents."""
    if schema is None:
        datasets.ingest_traffic(spark, landing, table, lenient, replace)
    else:
        datasets.ingest_tsv(spark, landing, table, schema, lenient, replace)


def _export(spark: SparkSession, table: str, target: str) -> None:
    """Export an ingested table, or any Parquet table, as tab-separated text."""
    datasets.export_tsv(datasets.read_table(spark, table), target)


def _compact(
    spark: SparkSession, source: str, target: str, fmt: str, target_bytes: int
) -> None:
    """Compact many small files into a few large ones."""
    job = datasets.compact_text if fmt == "text" else datasets.compact_parquet
    job(spark, source, target, target_bytes)


def _list(spark: SparkSession, root: str, output: str, children: bool) -> None:
    """Recursively list the path, name, size and modification time of every file in a directory."""
    with atomic_output_folder(spark, output) as staging_dir:
        write_rows(
            (
                summarize_direct_children(list_tree(spark, root))
                if children
                else list_files(spark, root)
            ),
            staging_dir,
        )


def _audit(
    spark: SparkSession, root: str, output: str, replication: int, block_size: int
) -> None:
    """Report each directory's storage usage, NameNode memory and potential savings from compaction."""
    with atomic_output_folder(spark, output) as staging_dir:
        write_sorted(
            trees.audit_tree(spark, root, replication, block_size),
            staging_dir,
            ["dir_path"],
        )


def _sync(spark: SparkSession, source: str, target: str) -> None:
    """Copy new and changed files from the source tree to the target tree."""
    for action, n_files in sorted(
        trees.sync_tree(spark, source, target).groupBy("action").count().collect()
    ):
        print(f"{action}\t{n_files}")


def _apply_moves(spark: SparkSession, moves: str, container: str) -> None:
    """Apply a Parquet table of renames and moves to a container of packed files."""
    moves_df = spark.read.schema(SCHEMAS["file_moves"]).parquet(moves)
    packed = file_tables.packed_files(spark, container)
    packed.move(moves_df)
    for reason, n_moves in (
        packed.moves()
        .join(moves_df, "move_id", "left_semi")
        .groupBy("refusal")
        .count()
        .collect()
    ):
        print(f"{reason or 'moved'}\t{n_moves}")


def _apply_changes(
    spark: SparkSession, changes: str, container: str, compact: bool
) -> None:
    """Apply a Parquet table of uploads and deletes to a container of packed files."""
    changes_df = spark.read.schema(SCHEMAS["file_changes"]).parquet(changes)
    packed = file_tables.packed_files(spark, container)
    packed.apply(file_tables.with_content(changes_df))
    if compact:
        packed.compact()


def _stream(
    spark: SparkSession, kind: str, tables: str, output: str, interval: str | None
) -> None:
    """Run a streaming job that updates its output as files arrive in a table directory and resumes on restart."""
    stream_df = stream_table(spark, tables, STREAM_SOURCE_TABLES[kind])
    match kind:
        case "word-count":
            await_all(start_word_count_stream(stream_df, output, interval))
        case "traffic-summary":
            await_all(
                keep_traffic_summary(
                    stream_df, output, f"{output.rstrip('/')}-quarantine", interval
                )
            )
        case "traffic-hourly":
            await_all(keep_hourly_traffic(stream_df, output, interval))
        case "traffic-dedup":
            await_all(land_once(stream_df, output, interval))
        case "quota-alerts":
            await_all(raise_quota_alerts(stream_df, output, interval=interval))
        case "order-totals":
            await_all(
                start_order_totals_stream(
                    stream_df, load_table(spark, tables, "products"), output, interval
                )
            )


def _run_query(spark: SparkSession, query: str, tables: str, output: str) -> None:
    """Run a predefined query, such as friends.friend_pagerank, on a directory of tables and write Parquet output."""
    module_name, _, function_name = query.partition(".")
    query_fn = getattr(
        importlib.import_module(f"linemill.queries.{module_name}"), function_name
    )
    with atomic_output_folder(spark, output) as staging_dir:
        write_rows(query_fn(spark, tables), staging_dir, "parquet")

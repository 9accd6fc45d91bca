"""Tables derived from whole files and updated incrementally on uploads, deletes and moves.

Each table version has up to four parts:

``rows``
    the rows derived from the files added in this version
``retired``
    tombstones: the paths whose rows in earlier versions are obsolete
``catalog``
    for every path seen so far: whether a file is ``present``, the ``change_id`` of the upload that wrote it
    (null for an initial file), the ``delete_id`` of the last delete of that path, and for a moved file its
    move history (``journey``): the original path and the number of moves
``moves``
    the moves processed in this version, including rejected ones

The catalog keeps only the highest ids, so duplicate or out-of-order changes, within a batch or across batches,
give the same result. A batch of moves sets a watermark at the highest change id seen so far. Changes at or below
it are ignored from then on, because their paths may now refer to different files.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.paths import path_and_ancestors
from linemill.operators.joins import lookup_join
from linemill.plans.index import count_whole_file_terms
from linemill.plans.moves import OUTCOME_SCHEMA, replay_moves
from linemill.scratch import checkpoint, release_spools, track_spools
from linemill.sources.folders import exists
from linemill.sources.tree import list_files, read_files, write_files
from linemill.sources.versions import Version, Versions

CATALOG_COLUMNS = ["file_path", "present", "change_id", "delete_id", "journey"]
MOVE_HISTORY_TYPE = "struct<original_path: string, n_moves: bigint>"
CATALOG_SCHEMA = f"file_path string, present boolean, change_id bigint, delete_id bigint, journey {MOVE_HISTORY_TYPE}"
MOVES_SCHEMA = f"{OUTCOME_SCHEMA}, after_change bigint"


@dataclass(frozen=True)
class FileTable:
    """A versioned table that ``derive`` computes from ``(file_path, content)`` rows. It must keep ``file_path``."""

    versions: Versions
    schema: str
    derive: Callable[[DataFrame], DataFrame]

    def create(self, files: DataFrame, paths: DataFrame | None = None) -> None:
        """Create the table from its initial files. Pass ``paths`` separately if ``files`` is costly to scan twice."""
        null_id = F.lit(None).cast("bigint")
        paths = files if paths is None else paths
        catalog = paths.select(
            "file_path",
            F.lit(True),
            null_id,
            null_id,
            F.lit(None).cast(MOVE_HISTORY_TYPE),
        )
        with self.versions.create() as staging_dir:
            self.derive(files).write.parquet(f"{staging_dir}/rows")
            catalog.toDF(*CATALOG_COLUMNS).write.parquet(f"{staging_dir}/catalog")

    def apply(self, changes: DataFrame) -> bool:
        """Merge ``(change_id, change_kind, file_path, content)`` rows and return whether the table changed.

        A ``put`` upserts a file. A ``delete`` removes a file, or a folder recursively.
        Other kinds are ignored. Rows are derived and stored only for content that is current after the merge.
        """
        next_version = self.versions.next_number()
        if (
            self._with_moves()
            and (watermark := self.moves().agg(F.max("after_change")).first()[0])
            is not None
        ):
            changes = changes.filter(F.col("change_id") > watermark)
        catalog = checkpoint(_merge_catalog(self.catalog(), changes))
        if catalog.filter(
            _any_column_changed("present", "change_id", "delete_id")
        ).isEmpty():
            return False
        changed_files = catalog.filter(_any_column_changed("present", "change_id"))
        uploads = changes.filter(F.col("change_kind") == "put").dropDuplicates(
            ["change_id"]
        )
        latest_uploads = uploads.join(
            changed_files.filter("present"), "change_id", "left_semi"
        )
        with self.versions.publish(full=False, number=next_version) as staging_dir:
            self.derive(latest_uploads.select("file_path", "content")).write.parquet(
                f"{staging_dir}/rows"
            )
            changed_files.filter("old_present").select("file_path").write.parquet(
                f"{staging_dir}/retired"
            )
            catalog.select(*CATALOG_COLUMNS).write.parquet(f"{staging_dir}/catalog")
        return True

    def move(self, moves: DataFrame) -> bool:
        """Apply ``(move_id, source_path, target_path)`` rows with ``replay_moves`` and return whether any were new.

        Moves with an already processed id are skipped. Rejected moves do not fail the job; ``moves()`` lists them.
        Only rows of files that end up at a different path are rewritten, and only once however often they moved.
        """
        next_version = self.versions.next_number()
        new_moves = checkpoint(moves.join(self.moves(), "move_id", "left_anti"))
        if new_moves.isEmpty():
            return False
        watermark = (
            self.catalog().agg(F.max(F.greatest("change_id", "delete_id"))).first()[0]
        )
        present_files = self.catalog().filter("present")
        with track_spools() as scratch_tables:
            replay = replay_moves(present_files, new_moves)
        total_moves = F.coalesce("journey.n_moves", F.lit(0)) + F.col("n_moves")
        history = F.struct(
            F.coalesce("journey.original_path", "start_path"), total_moves
        )
        catalog = (
            present_files.withColumnRenamed("file_path", "start_path")
            .join(replay.files, "start_path")
            .withColumn(
                "journey",
                F.when(F.col("n_moves") > 0, history.cast(MOVE_HISTORY_TYPE)).otherwise(
                    F.col("journey")
                ),
            )
            .withColumn("delete_id", F.lit(None).cast("bigint"))
        )
        moved_files = replay.files.filter(
            F.col("start_path") != F.col("file_path")
        ).drop("n_moves")
        rows = self.read()
        with self.versions.publish(full=False, number=next_version) as staging_dir:
            moved_rows = lookup_join(
                rows.withColumnRenamed("file_path", "start_path"),
                moved_files,
                ["start_path"],
            )
            moved_rows.select(rows.columns).write.parquet(f"{staging_dir}/rows")
            moved_files.select(F.col("start_path").alias("file_path")).write.parquet(
                f"{staging_dir}/retired"
            )
            catalog.select(*CATALOG_COLUMNS).write.parquet(f"{staging_dir}/catalog")
            outcomes = replay.outcomes.withColumn(
                "after_change", F.lit(watermark).cast("bigint")
            )
            outcomes.hint("rebalance").write.parquet(f"{staging_dir}/moves")
        release_spools(*scratch_tables)
        return True

    def moves(self) -> DataFrame:
        """Return every processed move with its ``destination`` and, if it was rejected, the reason in ``refusal``."""
        return self.versions.spark.read.schema(MOVES_SCHEMA).parquet(
            *self._with_moves()
        )

    def read(self) -> DataFrame:
        """Return the rows of the files that are currently present."""
        base, *deltas = self.versions.current(required=True)
        rows = self._read_part([base, *deltas], "rows", self.schema)
        if not deltas:
            return rows.drop("version")
        tombstones = self._read_part(deltas, "retired", "file_path string")
        tombstones = tombstones.groupBy("file_path").agg(
            F.max("version").alias("retired_by")
        )
        is_current = F.col("retired_by").isNull() | (
            F.col("version") >= F.col("retired_by")
        )
        current_rows = lookup_join(rows, tombstones, ["file_path"], "left").filter(
            is_current
        )
        return current_rows.select(*rows.columns).drop("version")

    def catalog(self) -> DataFrame:
        """Return the current state of every path in the catalog."""
        return self._read_part(
            [self.versions.latest()], "catalog", CATALOG_SCHEMA
        ).drop("version")

    def compact(self) -> None:
        """Write the current rows as a full version, so that readers no longer have deltas to merge."""
        with self.versions.publish(full=True) as staging_dir:
            self.read().write.parquet(f"{staging_dir}/rows")
            self.catalog().write.parquet(f"{staging_dir}/catalog")
            if self._with_moves():
                self.moves().write.parquet(f"{staging_dir}/moves")

    def _with_moves(self) -> list[str]:
        paths = [f"{version.path}/moves" for version in self.versions.current()]
        return [path for path in paths if exists(self.versions.spark, path)]

    def _read_part(self, versions: list[Version], part: str, schema: str) -> DataFrame:
        reader = self.versions.spark.read.schema(schema)
        dfs = [
            reader.parquet(f"{v.path}/{part}").withColumn("version", F.lit(v.number))
            for v in versions
        ]
        return reduce(DataFrame.unionByName, dfs)


def packed_files(spark: SparkSession, path: str) -> FileTable:
    """Return a container table that stores each file's exact bytes in one ``(file_path, content)`` row."""
    return FileTable(
        Versions(spark, path), "file_path string, content binary", lambda files: files
    )


def word_index(spark: SparkSession, path: str) -> FileTable:
    """Return an index table over whole text files, with one ``(word, file_path, cnt)`` row per word and file."""
    return FileTable(
        Versions(spark, path),
        "word string, file_path string, cnt bigint",
        count_whole_file_terms,
    )


def pack_tree(spark: SparkSession, root: str, container: str) -> None:
    """Pack every file under ``root``, including empty and hidden files, into a new container."""
    listing = list_files(spark, root)
    packed_files(spark, container).create(read_files(listing, root), paths=listing)


def unpack_tree(spark: SparkSession, container: str, root: str) -> None:
    """Extract a container's current files into the new folder ``root``."""
    write_files(packed_files(spark, container).read(), root)


def with_content(df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with a ``content`` column of its UTF-8 bytes. Null text becomes an empty file."""
    return df.withColumn(
        "content", F.coalesce("file_text", F.lit("")).cast("binary")
    ).drop("file_text")


def compute_checksums(files: DataFrame) -> DataFrame:
    """Return each file's ``n_bytes`` and ``content_md5``, for verifying a container against its source."""
    n_bytes = F.octet_length("content").cast("bigint")
    return files.select(
        "file_path", n_bytes.alias("n_bytes"), F.md5("content").alias("content_md5")
    )


def _any_column_changed(*names: str) -> Column:
    return ~reduce(
        and_, [F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in names]
    )


def _merge_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes to the catalog, keeping the previous values in ``old_`` columns."""

    def max_change_id(kind: str) -> Column:
        return F.max(F.when(F.col("change_kind") == kind, F.col("change_id")))

    by_path = changes.filter(F.col("change_kind").isin("put", "delete")).groupBy(
        "file_path"
    )
    merged = checkpoint(
        catalog.withColumnsRenamed(
            {name: f"old_{name}" for name in CATALOG_COLUMNS[1:]}
        )
        .join(
            by_path.agg(
                max_change_id("put").alias("change_id"),
                max_change_id("delete").alias("delete_id"),
            ),
            "file_path",
            "full",
        )
        .withColumns(
            {
                name: F.greatest(name, f"old_{name}")
                for name in ("change_id", "delete_id")
            }
        )
        .withColumn(
            "journey", F.when(~_any_column_changed("change_id"), F.col("old_journey"))
        )
        .fillna(False, ["old_present"])
    )
    # Exploding each path into its few ancestors turns the prefix match on deleted folders into an equi-join.
    ancestors = merged.select(
        "file_path",
        "change_id",
        F.explode(path_and_ancestors("file_path")).alias("scope"),
    )
    deletes = merged.select(F.col("file_path").alias("scope"), "delete_id").dropna()
    deleted_paths = (
        lookup_join(ancestors, deletes, ["scope"])
        .filter(F.col("change_id").isNull() | (F.col("delete_id") > F.col("change_id")))
        .select("file_path", F.lit(True).alias("deleted"))
        .distinct()
    )
    was_written = F.col("old_present") | F.col("change_id").isNotNull()
    return (
        merged.join(deleted_paths, "file_path", "left")
        .withColumn("present", was_written & F.col("deleted").isNull())
        .drop("deleted")
    )

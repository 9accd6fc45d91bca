"""Replay a log of renames and moves on a table of paths in batches, with the same result as a sequential replay.

Two moves conflict only if a path of one equals, or is an ancestor of, a path of the other. Each iteration therefore
processes all moves that have no earlier conflicting move still pending. The number of iterations is the length of
the longest dependency chain rather than the number of moves, and each takes a few joins on ancestor paths.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.functions.paths import base_name, path_and_ancestors
from linemill.operators.joins import lookup_join
from linemill.scratch import checkpoint, release_spools, spool

OUTCOME_SCHEMA = (
    "move_id bigint, source_path string, destination string, refusal string"
)

_MAX_MOVE_ID = 2**63 - 1


@dataclass(frozen=True)
class ReplayResult:
    """The final ``files`` as ``(start_path, file_path, n_moves)``, and one ``OUTCOME_SCHEMA`` row per move."""

    files: DataFrame
    outcomes: DataFrame


def replay_moves(paths: DataFrame, moves: DataFrame) -> ReplayResult:
    """Apply ``(move_id, source_path, target_path)`` rows to every ``file_path`` in ``move_id`` order.

    A folder exists as long as there is a file under it. A move into an existing folder keeps the source's base name,
    and missing parent folders are created implicitly. A move with a non-null ``refusal`` is rejected and has no effect.
    """
    files = spool(
        paths.select(
            F.col("file_path").alias("start_path"),
            "file_path",
            F.lit(0).alias("n_moves"),
        )
    )
    pending_moves = moves.select(
        "move_id", "source_path", F.col("target_path").alias("destination")
    )
    pending_moves = spool(
        pending_moves.dropDuplicates(["move_id"]).withColumn("is_final", F.lit(False))
    )
    outcomes = [
        paths.sparkSession.createDataFrame([], OUTCOME_SCHEMA).filter(F.lit(False))
    ]
    while not pending_moves.isEmpty():
        existing_paths = checkpoint(_list_existing_paths(files, pending_moves))
        validated_moves = spool(
            _validate_moves(
                checkpoint(_resolve_folder_destinations(pending_moves, existing_paths)),
                existing_paths,
            )
        )
        outcomes.append(validated_moves.filter("is_ready").select(outcomes[0].columns))
        accepted_moves = outcomes[-1].filter(F.col("refusal").isNull())
        previous_files = files
        files = spool(_apply_moves(files, accepted_moves))
        release_spools(previous_files)
        pending_moves = validated_moves.filter("not is_ready").select(
            pending_moves.columns
        )
    return ReplayResult(files, reduce(DataFrame.union, outcomes))


def _join_on_source_prefix(files: DataFrame, moves: DataFrame, how: str) -> DataFrame:
    """Join each file with the moves whose ``source_path`` is the file itself or one of its ancestors."""
    file_prefixes = files.withColumn(
        "source_path", F.explode(path_and_ancestors("file_path"))
    )
    return lookup_join(file_prefixes, moves, ["source_path"], how)


def _list_existing_paths(files: DataFrame, pending_moves: DataFrame) -> DataFrame:
    """List every existing ``path``. For a folder, ``lasts_until`` is the first pending move that could empty it."""
    first_moves = pending_moves.groupBy("source_path").agg(
        F.min("move_id").alias("move_id")
    )
    moves_by_file = _join_on_source_prefix(
        files.select("file_path"), first_moves, "left"
    ).groupBy("file_path")
    return (
        moves_by_file.agg(
            F.coalesce(F.min("move_id"), F.lit(_MAX_MOVE_ID)).alias("stays_until")
        )
        .withColumn("path", F.explode(path_and_ancestors("file_path")))
        .groupBy("path")
        .agg(
            F.bool_or(F.col("path") == F.col("file_path")).alias("is_file"),
            F.max(
                F.when(F.col("path") != F.col("file_path"), F.col("stays_until"))
            ).alias("lasts_until"),
        )
    )


def _resolve_folder_destinations(
    pending_moves: DataFrame, existing_paths: DataFrame
) -> DataFrame:
    """Resolve the final destination of each move whose target is guaranteed to be a folder when it is applied.

    The move then locks only its own path within that folder, so moves into one folder can run in the same batch.
    """
    targets_folder = ~F.col("is_final") & F.coalesce(
        F.col("lasts_until") >= F.col("move_id"), F.lit(False)
    )
    path_in_folder = F.concat_ws("/", "destination", base_name("source_path"))
    return pending_moves.join(
        existing_paths, F.col("destination") == F.col("path"), "left"
    ).select(
        "move_id",
        "source_path",
        F.when(targets_folder, path_in_folder)
        .otherwise(F.col("destination"))
        .alias("destination"),
        (F.col("is_final") | targets_folder).alias("is_final"),
    )


def _validate_moves(pending_moves: DataFrame, existing_paths: DataFrame) -> DataFrame:
    """Add ``is_ready`` and, for ready moves, any rejection reason in the current file tree as ``refusal``."""

    def build_path_locks(path_column: str) -> Column:
        def build_lock(path: Column) -> Column:
            return F.struct(
                path.alias("path"),
                F.lit(path_column).alias("end"),
                (path == F.col(path_column)).alias("is_own"),
            )

        return F.transform(path_and_ancestors(path_column), build_lock)

    move_id = F.col("move_id")
    is_exact_path = F.col("is_own")
    path_exists = F.col("is_file").isNotNull()
    path_locks = pending_moves.select(
        "*",
        F.inline(
            F.concat(build_path_locks("source_path"), build_path_locks("destination"))
        ),
    )
    first_moves_by_path = path_locks.groupBy("path").agg(
        F.min(move_id).alias("first_at_or_below"),
        F.min(F.when(is_exact_path, move_id)).alias("first_at"),
    )
    first_conflict_id = F.when(is_exact_path, F.col("first_at_or_below")).otherwise(
        F.col("first_at")
    )
    is_source = F.col("end") == "source_path"
    rejection_reason = (
        F.when(~F.bool_or(is_source & is_exact_path & path_exists), "no_source")
        .when(F.bool_or(~is_source & is_exact_path & path_exists), "destination_exists")
        .when(
            F.col("destination").startswith(F.concat("source_path", F.lit("/"))),
            "below_source",
        )
        .when(F.bool_or(~is_source & F.col("is_file")), "below_file")
    )
    return (
        lookup_join(
            path_locks,
            checkpoint(first_moves_by_path.join(existing_paths, "path", "left")),
            ["path"],
        )
        .groupBy(pending_moves.columns)
        .agg(
            (F.min(first_conflict_id) == move_id).alias("is_ready"),
            rejection_reason.alias("refusal"),
        )
    )


def _apply_moves(files: DataFrame, accepted_moves: DataFrame) -> DataFrame:
    """Apply a batch of moves to ``files``. The moves must not overlap, so that each file matches at most one."""
    path_suffix = F.substr("file_path", F.length("source_path") + 1)
    moved_files = _join_on_source_prefix(
        files, accepted_moves.select("source_path", "destination"), "inner"
    )
    new_paths = moved_files.select(
        "start_path", F.concat("destination", path_suffix).alias("new_path")
    )
    return files.join(new_paths, "start_path", "left").select(
        "start_path",
        F.coalesce("new_path", "file_path").alias("file_path"),
        (F.col("n_moves") + F.col("new_path").isNotNull().cast("int")).alias("n_moves"),
    )

"""Intermediate results that outlive any executor, kept in the folder named by ``spark.checkpoint.dir``."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_spool_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_spool_trackers: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "spool watchers", default=()
)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Where the setting is missing, a session on one machine falls back on a temporary folder. On a cluster
    that would scatter the files over the executors' disks, so there it is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark only applies this setting automatically if it was set when the SparkContext started.
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path).lstrip("./")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(_create_temp_folder())
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage so that later steps can reuse it without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    A checkpoint inherits its plan's size estimate, which every self-join squares. Iterative self-joins use a
    Parquet table instead, because its size statistics are recomputed from the files.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "spool")
    df.write.parquet(path)
    spooled_df = spark.read.schema(df.schema).parquet(path)
    _spool_paths[spooled_df] = path
    for tracker in _spool_trackers.get():
        tracker.append(spooled_df)
    return spooled_df


@contextmanager
def track_spools() -> Iterator[list[DataFrame]]:
    """Yield a list that collects the DataFrames spooled inside the block.

    Pass them to ``release_spools`` once the block's result has been stored.
    """
    spooled_dfs: list[DataFrame] = []
    token = _spool_trackers.set((*_spool_trackers.get(), spooled_dfs))
    try:
        yield spooled_dfs
    finally:
        _spool_trackers.reset(token)


def release_spools(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``spool``. Call only once nothing will read them again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _spool_paths.pop(df, None):
            spark = df.sparkSession
            fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            fs_path.getFileSystem(
                spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(fs_path, True)


def _create_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the process exits."""
    folder = tempfile.mkdtemp(prefix="linemill-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder

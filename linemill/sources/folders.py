"""Path utilities and atomic output folders for any file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
GLOB_CHAR_PATTERN = r"[\\*?\[\]{}]"


class Location(NamedTuple):
    """A fully qualified file system location. ``path`` is absolute and unescaped."""

    scheme: str
    authority: str
    path: str


def resolve_location(spark: SparkSession, path: str) -> Location:
    """Resolve an existing path against the default file system, working directory and mount table."""
    file_system, fs_path = _resolve_fs_path(spark, path)
    if not file_system.exists(fs_path):
        raise FileNotFoundError(f"{path} does not exist")
    uri = file_system.resolvePath(fs_path).toUri()
    return Location(uri.getScheme(), uri.getAuthority() or "", uri.getPath())


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the deepest wildcard-free folder in a folder path, glob pattern or file path."""
    qualified_path = _resolve_fs_path(spark, path)[1].toString()
    wildcard = re.search(GLOB_CHAR_PATTERN, qualified_path)
    if wildcard or is_file(spark, path):
        return qualified_path[
            : qualified_path.rindex("/", 0, wildcard.start() if wildcard else None) + 1
        ]
    return qualified_path


def get_base_uri(spark: SparkSession, path: str) -> str:
    """Return the URI prefix that Spark reports for files under the folder returned by ``get_base_folder``."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path(get_base_folder(spark, path))
        .toUri()
        .toString()
        .rstrip("/")
        + "/"
    )


def is_within_folder(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` is ``folder`` or a descendant of it, by comparing their qualified paths."""
    child, parent = (
        _resolve_fs_path(spark, name)[1].toString().rstrip("/") + "/"
        for name in (path, folder)
    )
    return child.startswith(parent)


def read_first_bytes(
    spark: SparkSession, uris: Iterable[str], n_bytes: int
) -> Iterator[bytes]:
    """Yield the first ``n_bytes`` of each file. Intended for a small number of files."""
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for uri in uris:
        fs_path = path_cls(uri_cls(uri))
        with closing(fs_path.getFileSystem(hadoop_conf).open(fs_path)) as stream:
            yield bytes(stream.readNBytes(n_bytes))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, as reported by the file system."""
    file_system, fs_path = _resolve_fs_path(spark, folder)
    return file_system.getContentSummary(fs_path).getLength()


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(GLOB_CHAR_PATTERN, r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, fs_path = _resolve_fs_path(spark, path)
    return file_system.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, fs_path = _resolve_fs_path(spark, path)
    return file_system.exists(fs_path) and file_system.getFileStatus(fs_path).isFile()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, fs_path = _resolve_fs_path(spark, folder)
    if not file_system.exists(fs_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(fs_path)
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, fs_path = _resolve_fs_path(spark, path)
    if not file_system.mkdirs(fs_path):
        raise OSError(f"Could not create {path}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, meaning the job that wrote it finished."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def require_complete(spark: SparkSession, folder: str) -> None:
    """Raise ``FileNotFoundError`` if the job that wrote the folder did not finish."""
    if not is_complete(spark, folder):
        raise FileNotFoundError(
            f"{folder} is not a complete output: it has no {SUCCESS_MARKER} marker"
        )


@contextmanager
def staging_folder(spark: SparkSession, beside: str) -> Iterator[str]:
    """Yield a unique hidden staging path next to ``beside``. Anything left at the staging path is deleted on exit."""
    parent = _resolve_fs_path(spark, beside)[1].getParent().toString().rstrip("/")
    staging_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        file_system, fs_path = _resolve_fs_path(spark, staging_path)
        file_system.delete(fs_path, True)


@contextmanager
def atomic_output_folder(
    spark: SparkSession, path: str, marker: bool = True
) -> Iterator[str]:
    """Yield a staging path to write to, and rename it to ``path`` if the block succeeds.

    Raises ``FileExistsError`` before any work is done if ``path`` exists. A failed or killed run leaves nothing
    at ``path``, so it is safe to retry. Requires atomic folder renames, as on HDFS.
    """
    _fail_if_exists(spark, path)
    file_system, target_path = _resolve_fs_path(spark, path)
    with staging_folder(spark, path) as staging_path:
        yield staging_path
        make_folder(spark, staging_path)
        if marker:
            file_system.createNewFile(
                _resolve_fs_path(spark, f"{staging_path}/{SUCCESS_MARKER}")[1]
            )
        # Check again: if the target was created in the meantime, the rename would move the staging folder into it.
        _fail_if_exists(spark, path)
        if not file_system.rename(
            _resolve_fs_path(spark, staging_path)[1], target_path
        ):
            raise OSError(f"Could not publish {path}")


def _fail_if_exists(spark: SparkSession, path: str) -> None:
    if exists(spark, path):
        raise FileExistsError(f"Output {path} already exists")


def _resolve_fs_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(fs_path)

"""URI-based filesystem helpers for the driver and executors.

Provides a uniform interface to local and mounted disks, HDFS and the object stores that Arrow supports.
"""

import os
import posixpath
import re
import stat
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_URI = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_STORES_WITH_ATOMIC_UPLOADS = {"s3", "gcs"}


def qualify(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI as Spark resolves it. Paths without a scheme use the default filesystem."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def resolve(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified URI to an Arrow filesystem and a path within it."""
    scheme, authority, path = _URI.match(uri).groups(default="")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), posixpath.normpath(path)
    return arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(path)}"
    )


def timestamped_name() -> str:
    """Return a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"


def file_type(uri: str) -> arrow_fs.FileType:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type


def list_child_names(uri: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    filesystem, path = resolve(uri)
    children = filesystem.get_file_info(
        arrow_fs.FileSelector(path, allow_not_found=True)
    )
    return sorted(child.base_name for child in children)


def list_folder(
    filesystem: arrow_fs.FileSystem, path: str
) -> Iterator[tuple[str, datetime | None, int]]:
    """Yield the name, modification time and size of each direct child of a folder. Folder names end in ``/``.

    Listings of local and mounted disks are streamed; for other stores, Arrow loads the full listing at once. Names
    that are not valid UTF-8 are escaped, so those files appear unreadable.
    """
    if filesystem.type_name != "local":
        for entry in filesystem.get_file_info(
            arrow_fs.FileSelector(path, allow_not_found=True)
        ):
            yield entry.base_name + (
                "" if entry.is_file else "/"
            ), entry.mtime, entry.size or 0
    elif os.path.isdir(path):
        with os.scandir(os.fsencode(path)) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    name, file_stat = (
                        entry.name.decode(errors="backslashreplace"),
                        entry.stat(),
                    )
                    mtime = datetime.fromtimestamp(file_stat.st_mtime, UTC)
                    yield (
                        (f"{name}/", mtime, 0)
                        if stat.S_ISDIR(file_stat.st_mode)
                        else (name, mtime, file_stat.st_size)
                    )


def is_inside(uri: str, folder: str) -> bool:
    """Return whether ``uri`` is ``folder`` itself or is nested under it."""
    (filesystem, path), (outer_filesystem, outer_path) = resolve(uri), resolve(folder)
    return filesystem.equals(outer_filesystem) and f"{path}/".startswith(
        f"{outer_path.rstrip('/')}/"
    )


def read_file(filesystem: arrow_fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


def put_in_place(filesystem: arrow_fs.FileSystem, staged_path: str, path: str) -> None:
    """Move a staged file to ``path``. HDFS cannot rename over an existing file, so that case falls back to a copy."""
    if filesystem.type_name == "hdfs" and filesystem.get_file_info(path).is_file:
        filesystem.copy_file(staged_path, path)
    else:
        filesystem.move(staged_path, path)


def create_file_atomically(
    filesystem: arrow_fs.FileSystem,
    path: str,
    write_fn: Callable[[str], None],
    staging: str | None,
) -> None:
    """Create a file with ``write_fn`` so readers see either the old or the new content, never a partial write.

    Unless the store has atomic uploads, write a temporary file in ``staging`` (or next to ``path``) and rename it.
    """
    write_path = path
    if filesystem.type_name not in _STORES_WITH_ATOMIC_UPLOADS:
        parent_dir = posixpath.dirname(path)
        for directory in {parent_dir, staging or parent_dir}:
            filesystem.create_dir(directory)
        write_path = f"{staging or parent_dir}/.draft-{uuid.uuid4().hex}"
    write_fn(write_path)
    if write_path != path:
        put_in_place(filesystem, write_path, path)


def write_file(
    filesystem: arrow_fs.FileSystem,
    path: str,
    content: bytes,
    staging: str | None = None,
) -> None:
    def write_content(write_path: str) -> None:
        with filesystem.open_output_stream(write_path, compression=None) as stream:
            stream.write(content)

    create_file_atomically(filesystem, path, write_content, staging)

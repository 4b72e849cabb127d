"""Files in the store that all executors share, by plain path or URI, from the driver and from tasks."""

from __future__ import annotations

import os
import re

from pyarrow import fs


def _is_uri(location: str) -> bool:
    return re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", location) is not None


def open_store(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a plain path or of a URI such as file:/x, hdfs://host/x or s3a://bucket/x."""
    if not _is_uri(location):
        return fs.LocalFileSystem(), location
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def spark_path(location: str) -> str:
    """The location as Spark's readers and writers take it; plain paths name mounted folders."""
    return location if _is_uri(location) else f"file:{os.path.abspath(location)}"


def shown_path(location: str) -> str:
    """The location as manifests show it: a plain path for a mounted folder, else the URI."""
    return open_store(location)[1] if location.startswith("file:") else location


def file_names(location: str) -> list[str]:
    """Sorted names of the files directly in a folder."""
    store, root = open_store(location)
    return sorted(info.base_name for info in store.get_file_info(fs.FileSelector(root)) if info.is_file)


def exists(location: str) -> bool:
    store, path = open_store(location)
    return store.get_file_info(path).type != fs.FileType.NotFound


def read_bytes(location: str) -> bytes:
    store, path = open_store(location)
    with store.open_input_stream(path, compression=None) as file:
        return file.read()


def write_bytes(location: str, data: bytes) -> None:
    store, path = open_store(location)
    with store.open_output_stream(path, compression=None) as file:
        file.write(data)


def move(source: str, target: str) -> None:
    """Rename a file or folder within one store."""
    store, path = open_store(source)
    store.move(path, open_store(target)[1])

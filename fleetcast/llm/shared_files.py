"""Plain files on storage that all executors share, named by the paths that Spark uses."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    scheme, found, rest = path.partition(":")
    if not found:
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{rest}")


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[pa.NativeFile, str]]:
    """Open a new file for writing and give its path.

    Its name is unique, so that a task that runs twice never writes to a file
    that another attempt has written; readers learn of it from the attempt that
    Spark accepts.
    """
    path = f"{folder}/{uuid.uuid4().hex}-{name}"
    files, inner = _located(path)
    files.create_dir(_located(folder)[1], recursive=True)
    with files.open_output_stream(inner, compression=None) as out:
        yield out, path


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    files, inner = _located(path)
    return files.open_input_file(inner)

"""Files that tasks write to and read from shared storage, through Arrow's file systems."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI (``file:``, ``hdfs:``, ``s3:``)."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def unique_name(stem: str, part: int, suffix: str) -> str:
    """A file name that no other attempt of the same task uses.

    A table names the files of the attempts that succeeded; what a lost attempt left is never read.
    """
    return f"{stem}-{part:05d}-{uuid.uuid4().hex[:12]}{suffix}"

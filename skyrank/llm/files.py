"""Binary files in folders that all executors share.

Paths may be plain local paths or URIs (``file:``, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import posixpath

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path within it."""
    return fs.FileSystem.from_uri(path)


def make_folder(path: str) -> None:
    store, inner = open_store(path)
    store.create_dir(inner, recursive=True)


def join(folder: str, name: str) -> str:
    return posixpath.join(folder, name)

"""Shared storage access from Spark tasks."""

import os
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow filesystem and a path within it."""
    if ":/" not in path:
        return LocalFileSystem(), os.path.abspath(path)
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))

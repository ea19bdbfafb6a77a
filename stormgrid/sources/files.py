"""Shared filesystem access from within a task, for file formats that Spark cannot write."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path or URI to a PyArrow filesystem and path."""
    if path.startswith("/"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))

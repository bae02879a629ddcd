"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs


def _resolved(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def create(folder: str, name: str):
    """A new file for writing, and its path.

    The name gets a suffix of its own, so a task that runs again never touches
    what another attempt wrote; only files that a manifest lists count.
    """
    system, base = _resolved(folder)
    system.create_dir(base, recursive=True)
    stem, dot, ending = name.partition(".")
    name = f"{stem}-{uuid.uuid4().hex[:12]}{dot}{ending}"
    return system.open_output_stream(f"{base}/{name}", compression=None), f"{folder}/{name}"


def read(path: str):
    """A file opened for reading at any position."""
    system, base = _resolved(path)
    return system.open_input_file(base)

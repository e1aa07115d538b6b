"""Binary files in shared storage, opened by their URI from any task."""

from __future__ import annotations

import re

from pyarrow import NativeFile, fs


def _located(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def create(uri: str) -> NativeFile:
    """Open a new file for writing, with its folder."""
    system, path = _located(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path)


def random_access(uri: str) -> NativeFile:
    """Open a file for reading any range of it."""
    system, path = _located(uri)
    return system.open_input_file(path)

"""Files of a job's own formats in the shared folder, whatever store it is in."""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (``file:``, ``hdfs:``, ``s3:``, ... or a plain path) and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


class Draft:
    """A file written under a temporary name, which nobody reads, and renamed when it is whole.

    Tasks can run twice or stop half-way.  Equal tasks write equal files, so
    the last rename wins and changes nothing.
    """

    def __init__(self, store: fs.FileSystem, folder: str, name: str) -> None:
        self._store, self._path = store, f"{folder}/{name}"
        self._draft = f"{folder}/_{name}.{uuid.uuid4().hex}"
        self._out = store.open_output_stream(self._draft)
        self.size = 0

    def write(self, data: bytes) -> None:
        self._out.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self._out.close()
        self._store.move(self._draft, self._path)

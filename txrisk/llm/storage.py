"""Binary files on shared storage, written and read by tasks.

Paths may be URIs of any file system that Arrow knows (``file``, ``hdfs``,
``s3``, ``gs``, ``abfss``) or plain absolute paths.  Every file gets a new
name, and readers only open files that a committed Parquet index names, so a
repeated task or one that died midway leaves nothing that anyone reads.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """Path of a new file in ``folder`` and its output stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_file(path: str):
    """Random-access input file."""
    system, inner = fs.FileSystem.from_uri(path)
    return system.open_input_file(inner)


class RangeReader:
    """Reads byte ranges, keeping the last file open: ranges mostly come in file order."""

    def __init__(self):
        self.path, self.file = None, None

    def read(self, path: str, offset: int, length: int) -> bytes:
        if path != self.path:
            self.close()
            self.path, self.file = path, open_file(path)
        return self.file.read_at(length, offset)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.file = None

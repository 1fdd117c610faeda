"""Files that tasks write to and read from the shared work folder themselves.

Paths are URIs as Spark knows them (``file:``, ``hdfs:``, ``s3:`` ...) or plain absolute paths. A task that is run again
writes a new file under a name of its own; only the files that the finished tasks report belong to the result.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def new_file(folder: str, ending: str) -> str:
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def open_to_write(path: str) -> pa.NativeFile:
    system, place = fs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def open_to_read(path: str) -> pa.NativeFile:
    """A file that can be read from any position; local files are mapped into memory."""
    system, place = fs.FileSystem.from_uri(path)
    return pa.memory_map(place) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place)

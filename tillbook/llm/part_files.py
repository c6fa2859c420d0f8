"""Files in formats of their own, which tasks write to and read from a folder that the whole cluster shares."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext


def _resolve(uri: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a name as Hadoop spells it."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve(uri)
    return file_system.open_input_file(path)


def get_part_file_name(extension: str) -> str:
    """The name of the running task's file. Every attempt at a partition uses the same one."""
    return f"part-{TaskContext.get().partitionId():08d}.{extension}"


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and publish the file when it is complete, so that a lost task leaves no half file."""
    file_system, folder = _resolve(folder_uri)
    draft = f"{folder}/.{name}.{uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    file_system.move(draft, f"{folder}/{name}")

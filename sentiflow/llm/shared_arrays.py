"""Arrays in the cluster's shared folder, written by tasks and mapped into memory by workers."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def _located(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path}/{name}"


def write_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write under another name first, so that a task that is lost or runs twice leaves a whole file."""
    system, path = _located(folder, name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    system.move(part, path)


def map_array(folder: str, name: str, kind: type) -> np.ndarray:
    """The array, of which only pages in use take memory.

    From storage that isn't mounted, the file is copied to an unnamed
    temporary one, which is gone with the array.
    """
    system, path = _located(folder, name)
    size = system.get_file_info(path).size
    if not size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with tempfile.TemporaryFile() as copy, system.open_input_stream(path) as source:
        while block := source.read(16 << 20):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, kind, "r")

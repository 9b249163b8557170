"""Open individual files from Spark tasks on any file system that Arrow supports."""

import pyarrow as pa
from pyarrow import fs


def open_input(path: str) -> pa.NativeFile:
    """Open a file as a seekable binary input stream."""
    file_system, fs_path = _locate(path)
    return file_system.open_input_file(fs_path)


def create(path: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent directory if needed."""
    file_system, fs_path = _locate(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(fs_path, compression=None)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve the file system and path. Spark's ``file:`` paths are not percent-encoded, so they skip URI parsing."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)

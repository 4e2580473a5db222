"""Reading and writing byte ranges of files from within tasks."""

import re
from typing import BinaryIO

from pyarrow import fs


def read_range(uri: str, offset: int, size: int) -> bytes:
    """Exactly ``size`` bytes of a file, from ``offset`` on."""
    system, path = resolve(uri)
    with system.open_input_file(path) as file:
        content = file.read_at(size, offset)
    if len(content) != size:
        raise OSError(f"{uri} ends before byte {offset + size}")
    return content


def create(uri: str) -> BinaryIO:
    """Open a new file for writing, and make its folder if need be."""
    system, path = resolve(uri)
    system.create_dir(path.rpartition("/")[0])
    return system.open_output_stream(path, compression=None)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for a fully qualified path as Hadoop spells it."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return system, root.rstrip("/") + path

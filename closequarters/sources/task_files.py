"""File access from executor tasks, where the session's Hadoop file systems are unavailable."""

import re
from urllib.parse import quote

from pyarrow import fs

_BLOCK_BYTES = 65_536


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def first_line(path: str) -> str:
    """Return the first line of a UTF-8 file without reading the whole file."""
    file_system, file_path = resolve_filesystem(path)
    line = b""
    with file_system.open_input_stream(file_path) as stream:
        while block := stream.read(_BLOCK_BYTES):
            head, *rest = re.split(rb"[\r\n]", block, maxsplit=1)
            line += head
            if rest:
                break
    return line.decode("utf-8-sig", errors="replace")

"""Files that tasks write and read themselves: in a mounted folder, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyarrow import fs


def open_file(path: str) -> pa.NativeFile:
    system, location = _locate(path)
    return system.open_input_file(location)


def write_file_atomically(
    folder: str, stem: str, suffix: str, chunks: Iterable[bytes]
) -> str:
    """Write a file that appears whole or not at all, and return its name.

    The name ends in a digest of the content. A task that runs twice thus makes the same file again or
    a different one beside it, and never changes what the result of its other attempt refers to.
    """
    system, location = _locate(folder)
    draft = f"{location}/_{uuid.uuid4().hex}.draft"
    digest = xxhash.xxh3_64()
    with system.open_output_stream(draft, compression=None) as file:
        for chunk in chunks:
            file.write(chunk)
            digest.update(chunk)
    name = f"{stem}-{digest.hexdigest()}{suffix}"
    if system.get_file_info(f"{location}/{name}").is_file:
        system.delete_file(draft)
    else:
        system.move(draft, f"{location}/{name}")
    return name


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if local := re.fullmatch(r"(?:file:(?://)?)?(/.*)", path):
        return fs.LocalFileSystem(), local[1]
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))

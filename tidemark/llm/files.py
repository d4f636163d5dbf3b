"""Binary files on shared storage, read and written from Spark tasks.

Spark's writers have no format for raw bytes, so tasks that produce archives or
token shards write them through ``pyarrow.fs``, which reaches local mounts,
HDFS, S3 and Google storage by URI.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or of an absolute local path."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def finished_file(folder: str, name: str) -> Iterator:
    """Opens ``folder/name`` for writing; the file appears only once it is complete.

    Each attempt writes under its own hidden name and then moves the file into
    place, so a retried or speculative task replaces a file with the same bytes
    and readers never see half of one.  The hidden file of a failed attempt is
    removed.
    """
    store, root = locate(folder)
    store.create_dir(root, recursive=True)
    partial = f"{root}/.{name}.{uuid.uuid4().hex}"
    try:
        with store.open_output_stream(partial) as out:
            yield out
        store.move(partial, f"{root}/{name}")
    except BaseException:
        if store.get_file_info(partial).type == fs.FileType.File:
            store.delete_file(partial)
        raise


def list_files(folder: str, suffix: str) -> list[tuple[str, int]]:
    """(URI, size) of each finished file in ``folder`` whose name ends in ``suffix``, by name."""
    store, root = locate(folder)
    found = store.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return sorted(
        (f"{folder.rstrip('/')}/{f.base_name}", f.size)
        for f in found
        if f.type == fs.FileType.File and f.base_name.endswith(suffix) and not f.base_name.startswith(".")
    )

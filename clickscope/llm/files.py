"""Writing and reading plain files in the shared folder from inside tasks."""

from __future__ import annotations

import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from typing import IO

import numpy as np
from pyarrow import NativeFile, fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI (``file:``, ``hdfs:``, ``s3:``, ...) or local path."""
    if ":" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[IO[bytes]]:
    """Write ``folder/name`` so that readers see it complete or not at all.

    The bytes go to a name of this attempt's own, which is renamed at the
    end: a repeated or speculative task replaces the file with equal bytes.
    """
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    attempt = f"{path}/_{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(attempt) as out:
        yield out
    system.move(attempt, f"{path}/{name}")


def read_file(folder: str, name: str) -> NativeFile:
    """Open ``folder/name`` for reading at any position."""
    system, path = open_folder(folder)
    return system.open_input_file(f"{path}/{name}")


def join_files(folder: str, names: list[str], joined: str) -> None:
    """Write the contents of the files ``names``, one after the other, to ``folder/joined``."""
    with whole_file(folder, joined) as out:
        for name in names:
            with read_file(folder, name) as file:
                shutil.copyfileobj(file, out)


@lru_cache(maxsize=32)
def map_array(folder: str, name: str, kind: str) -> np.ndarray:
    """The numbers of ``folder/name``, read from disk as they are used.

    A file in a remote store is first copied to a nameless local one, which
    goes with the process.
    """
    system, path = open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(f"{path}/{name}", kind, "r"))
    with read_file(folder, name) as file, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(file, copy)
        copy.flush()
        return np.asarray(np.memmap(copy, kind, "r"))

"""Access of tasks to single byte ranges of files in shared storage.

Spark's own readers and writers handle whole tables. Archives and token files
need seeks, which pyarrow's file systems offer for local, HDFS and object
storage addresses alike.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark import TaskContext


def open_storage(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", address))


def new_file(folder: str, number: int, suffix: str) -> str:
    """An address in ``folder`` that no other attempt of any task uses. Names
    sort by partition, then ``number``. What a failed attempt has written is
    never referred to."""
    context = TaskContext.get()
    return f"{folder}/{context.partitionId() if context else 0:07d}-{number:05d}-{uuid.uuid4().hex}{suffix}"

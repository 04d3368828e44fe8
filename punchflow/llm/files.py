"""Binary files in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from punchflow.sinks.lake import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """The address of a new folder for this run's files, under ``spark.checkpoint.dir``."""
    folder = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    files, path = opened(folder)
    files.create_dir(path)
    return folder


def opened(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def new_name(suffix: str) -> str:
    """A name that no other attempt at the same task uses; only a successful attempt's files are listed."""
    return f"{uuid.uuid4().hex}{suffix}"

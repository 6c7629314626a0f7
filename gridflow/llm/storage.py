"""Intermediate tables and binary files in the folder that the cluster shares."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame

from gridflow.config import fresh_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the written table.

    Later steps then read files that survive a lost executor instead of
    computing ``df`` again.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it.

    Plain paths and ``file:`` URIs need nothing; ``hdfs:`` and ``viewfs:`` need
    libhdfs on the executors, and object stores need their usual credentials.
    """
    if uri.startswith("file:"):
        uri = re.sub("^file:/*", "/", uri)
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)

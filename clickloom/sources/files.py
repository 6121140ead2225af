"""Utilities for any Hadoop-compatible file system, using the session's Hadoop configuration."""

import json
import re
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    file_system, glob = locate(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(glob) or ()
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with a scheme that tasks can open through ``pyarrow.fs``."""
    file_system, hadoop_path = locate(spark, path)
    return re.sub(
        r"^s3[an]:",
        "s3:",
        file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raise ``OSError`` if the target already exists or the move fails."""
    (file_system, src), (_, dst) = locate(spark, source), locate(spark, target)
    if file_system.exists(dst) or not (
        file_system.mkdirs(dst.getParent()) and file_system.rename(src, dst)
    ):
        raise OSError(f"could not move {source} to {target}")


def load_or_compute(spark: SparkSession, path: str, compute: Callable[[], Any]) -> Any:
    """Load the small JSON value cached at ``path``, computing and writing it first if the file does not exist."""
    file_system, cache_path = locate(spark, path)
    if not file_system.exists(cache_path):
        temp_path = f"{path}.{uuid4().hex}"
        content = json.dumps(compute()).encode()
        output_stream = file_system.create(locate(spark, temp_path)[1])
        try:
            output_stream.write(content)
        finally:
            output_stream.close()
        move(spark, temp_path, path)
    input_stream = file_system.open(cache_path)
    try:
        return json.loads(input_stream.readAllBytes())
    finally:
        input_stream.close()

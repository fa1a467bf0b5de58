"""Hadoop FileSystem helpers used by the stores.

Stores never rely on an atomic rename. A directory is written in full and then committed with an
empty marker file; readers ignore directories without one. This also works on object stores.
"""

import re
from contextlib import closing
from fnmatch import fnmatchcase
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme and authority."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def children(spark: SparkSession, path: str) -> list[str]:
    """List a directory's sorted entry names, a file's own name, or nothing for a missing path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_safe_to_overwrite(spark: SparkSession, path: str, *patterns: str) -> None:
    """Raise unless every entry at ``path`` matches a pattern, so a typo cannot cause data loss."""
    for name in children(spark, path):
        if not any(fnmatchcase(name, pattern) for pattern in patterns):
            raise FileExistsError(
                f"Will not replace {path}, which holds the unexpected {name!r}"
            )


def mark(spark: SparkSession, folder: str, marker: str = COMMIT_MARKER) -> None:
    """Create an empty marker file in a fully written directory."""
    fs, marker_path = get_filesystem_and_path(spark, f"{folder}/{marker}")
    fs.create(marker_path).close()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains the commit marker."""
    fs, marker_path = get_filesystem_and_path(spark, f"{folder}/{COMMIT_MARKER}")
    return fs.exists(marker_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def list_committed_folders(
    spark: SparkSession, parent: str, marker: str = COMMIT_MARKER
) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain the marker."""
    fs, pattern = get_filesystem_and_path(spark, f"{escape_glob(parent)}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName() for status in fs.globStatus(pattern)
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def uri_to_glob(uri: str) -> str:
    """Convert a ``_metadata.file_path`` URI to a glob that matches only that file."""
    return escape_glob(unquote(uri))


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

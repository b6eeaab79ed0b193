"""File-system probes through Spark's Hadoop client, so any cluster store works."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_facts(spark: SparkSession, files: Sequence[str]) -> Iterator[tuple[str, int, int]]:
    """Path, size and time of change of each file, from one listing per folder."""
    names: dict[str, set[str]] = {}
    for folder, _, name in (unquote(f).rpartition("/") for f in files):
        names.setdefault(folder, set()).add(name)
    for folder, wanted in names.items():
        fs, p = _fs_path(spark, folder)
        for status in fs.listStatus(p):
            if status.getPath().getName() in wanted:
                yield status.getPath().toString(), status.getLen(), status.getModificationTime()


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling function has just written itself."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a name that isn't taken; false if another writer was first."""
    fs, p = _fs_path(spark, source)
    to = _fs_path(spark, target)[1]
    if fs.exists(to):
        return False
    fs.mkdirs(to.getParent())
    return bool(fs.rename(p, to))

"""Small file-system steps through Spark's Hadoop file system, so the same
code works on local disk, HDFS and object stores. Only the driver calls
these, and only for a bounded number of paths (a batch's output files, one
marker per day)."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str) -> None:
    """Create (or replace) an empty object at ``path``."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create (or replace) the file ``path`` with ``content``."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(content))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small UTF-8 file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_dir(spark: SparkSession, path: str, prefix: str = "") -> list[FileEntry]:
    """Entries directly under ``path`` whose names begin with ``prefix``; empty when ``path`` does not exist.

    The file system picks the names, so a folder of many others costs no call for each of them."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    found = fs.globStatus(_path(spark, re.sub(r"([\\*?\[\]{}])", r"\\\1", f"{path.rstrip('/')}/{prefix}") + "*")) if prefix else fs.listStatus(p)
    return [FileEntry(str(s.getPath().toString()), str(s.getPath().getName()), int(s.getLen()), bool(s.isDirectory())) for s in found]


def list_files(spark: SparkSession, path: str) -> list[FileEntry]:
    """All files below ``path``, recursively."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        out.append(FileEntry(str(s.getPath().toString()), str(s.getPath().getName()), int(s.getLen()), False))
    return out


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    return bool(fs.rename(p, _path(spark, dst)))


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename, or raise where the file system reports that it did not."""
    if not rename(spark, src, dst):
        raise OSError(f"could not rename {src} to {dst}")


def delete(spark: SparkSession, path: str, recursive: bool = True) -> bool:
    """Remove a path this library created earlier in the same job."""
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, recursive))


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file-system scheme, as listings report paths."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString())

"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a URI in the format of Spark's ``_metadata.file_path`` column."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path(qualify_path(spark, path))
        .toUri()
        .toString()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def file_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def modification_time(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def list_directory(spark: SparkSession, path: str) -> set[str]:
    fs, hadoop_path = _resolve_path(spark, path)
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def read_first_line(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> str | None:
    """Return the first line of a UTF-8 file (or of one data file in a directory), or None."""
    hadoop = spark._jvm.org.apache.hadoop
    fs, hadoop_path = _resolve_path(spark, path)
    delimiter = [line_sep.encode()] if line_sep else []
    files = fs.listStatusIterator(hadoop_path)
    while files.hasNext():
        status = files.next()
        file = status.getPath()
        if not status.isFile() or file.getName().startswith(("_", ".")):
            continue
        codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(file)
        with closing(fs.open(file)) as stream:
            content, line = (
                codec.createInputStream(stream) if codec else stream
            ), hadoop.io.Text()
            if hadoop.util.LineReader(content, *delimiter).readLine(line):
                return line.toString()
    return None


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryDirectory:
    """A temporary directory under ``parent``, deleted on ``close`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._system, self._location = _resolve_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
        self.path: str = self._location.toString()

    def close(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def copy_single_part_file(spark: SparkSession, source_dir: str, target: str) -> None:
    """Copy the single Spark part file in ``source_dir`` to the new file ``target``."""
    source_fs, part_glob = _resolve_path(spark, f"{escape_glob(source_dir)}/part-*")
    target_fs, target_path = _resolve_path(spark, target)
    (part_status,) = source_fs.globStatus(part_glob)
    delete_source = overwrite = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        source_fs,
        part_status.getPath(),
        target_fs,
        target_path,
        delete_source,
        overwrite,
        target_fs.getConf(),
    )

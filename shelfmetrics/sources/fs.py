"""File-system operations through Hadoop's FileSystem API.

The same calls work for local folders, HDFS and object stores, which is what
the export and the landing-area listing need. Only metadata passes through
the driver here; file contents never do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to the absent path ``dst``; raises when the move fails."""
    fs, s = _path(spark, src)
    _, d = _path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority included)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())


def list_files(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """(qualified path, length, modification millis) of every file below ``root``.

    Hidden and underscore-prefixed files such as ``_SUCCESS`` markers are
    listed too, unlike Spark's data-source file index, which skips them.
    """
    fs, p = _path(spark, root)
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
    return out


def first_file(spark: SparkSession, root: str, suffix: str) -> str | None:
    """Some file below ``root`` with the given ending, or None; the search ends with the first."""
    fs, p = _path(spark, root)
    it = fs.listFiles(p, True)
    while it.hasNext():
        found = str(it.next().getPath().toString())
        if found.endswith(suffix) and not found.rsplit("/", 1)[1].startswith(("_", ".")):
            return found
    return None


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file, such as a manifest."""
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; raises when ``path`` exists."""
    folder, name = path.rsplit("/", 1)
    staging = f"{folder}/.{name}.{uuid.uuid4().hex[:12]}"
    fs, p = _path(spark, staging)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        rename(spark, staging, path)
    except FileExistsError:
        remove(spark, staging)
        raise


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller has made itself, such as a staging folder."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root``, sorted; none if it is absent."""
    fs, p = _path(spark, root)
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory()) if fs.exists(p) else []

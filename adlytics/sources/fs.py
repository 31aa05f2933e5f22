"""Small file-system queries through Hadoop's FileSystem, so they work on any
storage the cluster can read (local disk, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: a single file becomes a one-file glob."""
    if is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files below ``path`` (recursively), skipping ``_`` and ``.`` entries."""
    fs, p = _fs(spark, path)
    out: list[str] = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        name = status.getPath().getName()
        rel = str(status.getPath().toUri().getPath())
        if name.startswith(("_", ".")) or "/_" in rel or "/." in rel:
            continue
        if name.endswith(suffix):
            out.append(str(status.getPath()))
    return sorted(out)


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(epoch_ms), -1)


def glob_parents(spark: SparkSession, pattern: str) -> list[str]:
    """Folders holding a file that matches ``pattern`` (for example ``.../*/_SUCCESS``)."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(status.getPath().getParent()) for status in found)


def replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small text file; a reader sees the old content or the new one, never a part.

    The text goes to a new file next to ``path``, which is then renamed.
    """
    fs, target = _fs(spark, path)
    fresh = target.suffix(f".{uuid.uuid4().hex}.tmp")
    out = fs.create(fresh, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(fs.makeQualified(fresh), fs.makeQualified(target), options)


def newest_file(spark: SparkSession, pattern: str) -> str | None:
    """The matching file that was written last, if any."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    newest = max(found or [], key=lambda status: (status.getModificationTime(), str(status.getPath())), default=None)
    return None if newest is None else str(newest.getPath())

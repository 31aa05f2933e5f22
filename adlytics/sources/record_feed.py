"""A custom offset-based streaming source: topic records dropped as Parquet files.

The offset holds the names of the files read so far that are still in the
folder, so every file is delivered exactly once, whatever its name, and a restart
resumes after the last committed files.  Offsets grow with the number of files in
the folder; producers move old ones away to keep them short.  Files must appear
complete (written elsewhere and renamed, as Spark does) and keep their names.
Planning lists file names only; the executors read the files with Arrow, one task
per file and one batch of rows at a time.

Register once per session with ``register(spark)``, then
``spark.readStream.format("record_file_feed").option("path", folder).load()``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from adlytics.session import ship_package

FORMAT = "record_file_feed"
SCHEMA = "topic STRING, kafka_partition INT, record_offset BIGINT, record_ts TIMESTAMP, value STRING"
_ARROW_SCHEMA = pa.schema([
    ("topic", pa.string()),
    ("kafka_partition", pa.int32()),
    ("record_offset", pa.int64()),
    ("record_ts", pa.timestamp("us", tz="UTC")),
    ("value", pa.string()),
])


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system of a path or URI, and the path inside it."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _list(path: str) -> list[str]:
    fs, root = _filesystem(path)
    infos = fs.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
    names = [
        i.path for i in infos
        if i.type == pafs.FileType.File and i.path.endswith(".parquet")
        and not any(part.startswith(("_", ".")) for part in i.path[len(root):].split("/"))
    ]
    return sorted(names)


class _Reader(DataSourceStreamReader):
    def __init__(self, path: str):
        self.path = path

    def initialOffset(self) -> dict:
        return {"files": []}

    def latestOffset(self) -> dict:
        return {"files": _list(self.path)}

    def partitions(self, start: dict, end: dict):
        return [_FilePartition(p) for p in sorted(set(end["files"]) - set(start["files"]))]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        fs, _ = _filesystem(self.path)
        with fs.open_input_file(partition.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(columns=_ARROW_SCHEMA.names):
                yield from pa.Table.from_batches([batch]).select(_ARROW_SCHEMA.names).cast(_ARROW_SCHEMA).to_batches()

    def commit(self, end: dict) -> None:
        return None


class RecordFileFeed(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Registers the source for this session.

    Spark plans a Python source in a separate Python process that may not have
    this package on its path, so the module is pickled by value; executors also
    get the package through ``ship_package``.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    ship_package(spark)
    spark.dataSource.register(RecordFileFeed)


def read_record_feed(spark: SparkSession, path: str):
    """The records of a file-drop feed as a stream."""
    register(spark)
    return spark.readStream.format(FORMAT).option("path", path).load()

"""Writing small topic-record files for stream tests, one file per batch.

All records are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

_SCHEMA = pa.schema([
    ("topic", pa.string()),
    ("kafka_partition", pa.int32()),
    ("record_offset", pa.int64()),
    ("record_ts", pa.timestamp("us", tz="UTC")),
    ("value", pa.string()),
])

DAY_MS = 86_400_000
BASE_MS = 20_000 * DAY_MS  # a fixed UTC midnight used by the tests


class RecordFiles:
    """A folder that receives one Parquet file of topic records per call to ``add``."""

    def __init__(self, folder: str):
        self.folder = folder
        self.count = 0
        self.offset = 0
        os.makedirs(folder, exist_ok=True)

    def add(self, values: list[str | None], arrival_ms: int | None = None) -> None:
        n = len(values)
        arrival = arrival_ms if arrival_ms is not None else BASE_MS + self.count * 10_000
        table = pa.table({
            "topic": ["ad-clicks"] * n,
            "kafka_partition": [0] * n,
            "record_offset": list(range(self.offset, self.offset + n)),
            "record_ts": [dt.datetime.fromtimestamp((arrival + i) / 1000, tz=dt.timezone.utc) for i in range(n)],
            "value": values,
        }, schema=_SCHEMA)
        path = os.path.join(self.folder, f"part-{self.count:05d}.parquet")
        pq.write_table(table, path)
        stamp = time.time() - 1000 + self.count
        os.utime(path, (stamp, stamp))
        self.count += 1
        self.offset += n


def clicks(n: int, user: str, ad: str, day: int = 0, ms: int = 0, area: str = "North", city: str = "Town") -> list[str]:
    return [f"{BASE_MS + day * DAY_MS + ms + i} {area} {city} {user} {ad}" for i in range(n)]

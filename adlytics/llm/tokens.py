"""Words, word hashes and shingles of texts, for code that runs in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from adlytics.session import new_work_dir, ship_package

#: Bytes of rows that Spark hands to Python at a time, if the session doesn't say.
BATCH_BYTES = "8m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
MIX = np.uint64(0x9E3779B97F4A7C15)


def prepare(spark: SparkSession) -> None:
    """Gets a session ready for Python tasks over texts: they find this package, and get long texts in small batches."""
    ship_package(spark)
    if spark.conf.get(BATCH_SETTING, None) in (None, str(2**31 - 1), str(2**63 - 1)):
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to a new folder below the checkpoint folder and read from there.

    What comes after survives the loss of executors without repeating the work
    before.  Spark removes the shuffle files of finished work when the driver
    collects garbage, so that is asked for here.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(frame.schema).parquet(path)


def text_slices(batches: Iterable[pd.DataFrame], column: str = "text", max_chars: int = 1 << 20) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in frames whose texts hold about ``max_chars``
    characters, so that a task's memory does not depend on how long texts are.

    NULL texts become empty ones.  A text longer than the limit comes alone.
    """
    for batch in batches:
        if not len(batch):
            continue
        texts = batch[column].fillna("")
        batch = batch.assign(**{column: texts})
        part = (np.cumsum(texts.str.len().to_numpy(np.int64)) - 1) // max_chars
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.iloc[start:end]


def lower_words(text: str) -> list[bytes]:
    """White-space separated words in UTF-8, with A-Z in lower case.

    ``bytes`` methods treat exactly space and \\x09-\\x0D as white space and
    change the case of ASCII letters only.
    """
    return text.encode("utf-8", "surrogatepass").lower().split()


def word_hashes(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the texts, one after the other, and the number of words of each text."""
    words: list[bytes] = []
    counts = []
    for text in texts:
        own = lower_words(text)
        counts.append(len(own))
        words += own
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False).astype(np.uint64), np.array(counts, np.int64)


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def spans(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's part of a joined array starts and ends."""
    ends = np.cumsum(counts)
    return ends - counts, ends


def shingle_sets(texts: Iterable[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``size`` words, sorted within each text, and their number per text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, counts = word_hashes(texts)
    starts, ends = spans(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for offset in range(size):
        rolled = mix(rolled + hashes[offset: offset + len(rolled)])
    whole = np.flatnonzero(np.arange(len(rolled)) + size <= ends[owner[: len(rolled)]])
    shingles, owner = rolled[whole], owner[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        single = np.zeros(len(short), np.uint64)
        for offset in range(size - 1):
            more = counts[short] > offset
            single[more] = mix(single[more] + hashes[starts[short[more]] + offset])
        shingles, owner = np.concatenate([shingles, single]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[first], np.bincount(owner[first], minlength=len(counts)).astype(np.int64)

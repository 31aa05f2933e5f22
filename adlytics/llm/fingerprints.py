"""Document fingerprints that tell how much of one text is in another.

A fingerprint keeps every hashed shingle of a text below a fixed threshold, so a
long text keeps more of them than a short one, and both keep the same ones of
what they share.  Its smallest hashes are kept in any case, so that short texts
have a fingerprint too.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlytics.llm.tokens import prepare, shingle_sets, spans, text_slices
from adlytics.tables import read_table

SHINGLE = 5  # words
THRESHOLD = np.uint64(2**64 // 32)
ALWAYS = 16  # smallest hashes that are kept even above the threshold


def sketches(texts: Iterable[str]) -> list[np.ndarray]:
    """The kept shingle hashes of each text, in ascending order."""
    shingles, counts = shingle_sets(texts, SHINGLE)
    place = np.arange(len(shingles)) - np.repeat(spans(counts)[0], counts)
    keep = (place < ALWAYS) | (shingles < THRESHOLD)
    owner = np.repeat(np.arange(len(counts)), counts)[keep]
    return np.split(shingles[keep], np.cumsum(np.bincount(owner, minlength=len(counts)))[:-1])


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sketch of the union of two texts' shingles."""
    both = np.union1d(left, right)
    return both[(np.arange(len(both)) < ALWAYS) | (both < THRESHOLD)]


def reach(sketch: np.ndarray) -> np.uint64:
    """Up to which value a sketch holds all hashes of its text."""
    if len(sketch) < ALWAYS:
        return np.uint64(2**64 - 1)
    return max(THRESHOLD - np.uint64(1), sketch[ALWAYS - 1])


def containment(left: np.ndarray, right: np.ndarray) -> tuple[float, float]:
    """The estimated shares of each text's shingles that the other one has too."""
    limit = min(reach(left), reach(right))
    left, right = left[left <= limit], right[right <= limit]
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common / max(1, len(left)), common / max(1, len(right))


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """The geometric mean of both containments; 1 for two texts without words."""
    if not len(left) and not len(right):
        return 1.0
    a, b = containment(left, right)
    return float(np.sqrt(a * b))


def written(sketch: np.ndarray) -> str:
    return base64.b64encode(sketch.astype("<u8").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def with_next(docs: DataFrame) -> DataFrame:
    """``docs (doc_id, text)`` in parts, so that each row's successor by descending ``doc_id`` follows it in its part.

    The successor of the last row is the first.  The first row of each part
    also ends the part before it, marked as ``guest``.  NULL ids come last;
    equal ids are in the order of their texts.
    """
    spark = docs.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("doc_id", F.lit(-(2**63))).cast("bigint").alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = docs.agg(F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    bounds = np.unique(np.array(found or [], np.int64))

    @pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(len(bounds) - np.searchsorted(bounds, keys.to_numpy(np.int64)))

    dealt = docs.withColumn("part", part_of("key"))
    # One row for each part, so its size has a bound.
    heads = sorted((tuple(r) for r in dealt.groupBy("part").agg(F.max("key")).collect()))
    before = [(key, heads[i - 1][0]) for i, (_, key) in enumerate(heads)]
    heads = spark.createDataFrame(before, "key bigint, before int")
    guests = dealt.join(F.broadcast(heads), "key").select("doc_id", "key", "text", F.col("before").alias("part"), F.lit(True).alias("guest"))
    return dealt.select("doc_id", "key", "text", "part", F.lit(False).alias("guest")).unionByName(guests) \
        .repartition(parts, "part").sortWithinPartitions("part", "guest", F.desc("key"), "text")


def edited(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    cut = len(text) // 3
    return text[: len(text) - cut] + other[:cut]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all ``docs (doc_id, text)`` and of an edited copy of each, with their likeness.

    In the edited copy, the start of the next document by descending ``doc_id``
    takes the place of the last third.  ``near_edited`` compares a document
    with its copy, ``near_next`` with the next document.  A NULL text counts as
    empty; a text without words has an empty fingerprint.  Repeated rows follow
    one another.  The order of NULL and equal ids is that of ``with_next``.
    """
    prepare(docs.sparkSession)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for part in text_slices(batches, max_chars=2 << 20):
            rows = part if last is None else pd.concat([last, part], ignore_index=True)
            last = rows.iloc[-1:]
            texts, guest, at = rows["text"].tolist(), rows["guest"].to_numpy(bool), rows["part"].to_numpy()
            own = sketches(texts)
            chosen = [i for i in range(len(rows) - 1) if not guest[i] and at[i] == at[i + 1]]
            copies = [edited(texts[i], texts[i + 1]) for i in chosen]
            other = sketches(copies)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].iloc[chosen].astype("Int64").to_numpy(), "n_chars": [len(texts[i]) for i in chosen], "edited": copies,
                "fingerprint": [written(own[i]) for i in chosen], "edited_fingerprint": [written(x) for x in other],
                "near_edited": [likeness(own[i], x) for i, x in zip(chosen, other)], "near_next": [likeness(own[i], own[i + 1]) for i in chosen],
            })

    return with_next(docs).mapInPandas(
        compare, "doc_id bigint, n_chars bigint, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def fingerprint_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and how well it tells an edited copy from another document."""
    return fingerprint_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )

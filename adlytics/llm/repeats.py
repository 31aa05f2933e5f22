"""Removal of long passages that occur earlier in a corpus, by hashed names and anchors.

Prefix doubling would sort and rank every place of the text anew for each length,
seven times for 100 bytes (864 million places on 0.51 GB).  Here hashes take the
place of ranks, and anchors spare most places the grouping.

Strings of the text are named by numbers: the name of a string of length 2L
follows from the names of its two halves, so equal strings have equal names.
Spark groups places by name, first for short strings and then for longer ones,
and drops a place as soon as its name is unique.  The first round looks only at
anchors, places chosen by their own bytes, of which every string of full length
holds at least one; the next one extends them to two thirds of the full length,
to the left or to the right.  Each round looks only at what the one before it left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tokens import MIX, prepare, stored, text_slices
from adlytics.tables import read_table

LENGTH = 100  # bytes of a string that counts as repeated
ANCHOR = 32  # bytes that decide on an anchor
SPAN = LENGTH - ANCHOR + 1  # anchors a string can hold
SIDE = (LENGTH - ANCHOR) // 2  # bytes that the second round adds to an anchor, on one side
SHIFT = np.uint64(32)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of joined strings from the names of their parts."""
    value = left * MIX + right
    return (value ^ (value >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)


def names(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the strings of ANCHOR, 64 and LENGTH bytes at each place where they fit."""
    level, size = data.astype(np.uint64) + np.uint64(1), 1
    short = level
    while size < 64:
        level, size = _pair(level[:-size], level[size:]), 2 * size
        if size == ANCHOR:
            short = level
    return short, level, _pair(level[: len(data) - LENGTH + 1], level[LENGTH - 64:])


def anchors(short: np.ndarray, count: int) -> np.ndarray:
    """For each of the first ``count`` places, the anchor of the string that starts there.

    That is the place in it with the smallest name, the first of equal ones.
    """
    bits = np.uint64(len(short).bit_length())
    level = (short >> bits << bits) | np.arange(len(short), dtype=np.uint64)
    size = 1
    while 2 * size <= SPAN:
        level, size = np.minimum(level[:-size], level[size:]), 2 * size
    level = np.minimum(level[:count], level[SPAN - size: SPAN - size + count])
    return (level & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def stretches(raw: bytes) -> tuple[np.ndarray, ...]:
    """Stretches of strings that share an anchor: the anchor's name, a name of all
    bytes of the stretch, its first place and its number of strings; then the
    anchor's place in it, and names of the anchor with SIDE more bytes on its left
    and on its right.  Such a name is 0 if no string of the stretch holds those bytes."""
    short, middle, full = names(np.frombuffer(raw, np.uint8))
    anchor = anchors(short, len(full))
    start = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(start, len(full)))
    whole = _pair(_pair(full[start], full[start + size - 1]), (size * 256 + anchor[start] - start).astype(np.uint64))
    at = anchor[start]
    offset, rest = at - start, ANCHOR + SIDE - 64

    def side(first: np.ndarray, held: np.ndarray) -> np.ndarray:
        first = np.where(held, first, 0)
        return np.where(held, _pair(middle[first], middle[np.where(held, first + rest, 0)]) >> SHIFT, 0).astype(np.uint32).view(np.int32)

    left, right = side(at - SIDE, offset >= SIDE), side(at, offset - size + 1 < SIDE)
    return short[at].view(np.int64), whole.view(np.int64), start, size, offset, left, right


STRETCH = "anchor bigint, whole bigint, doc_id bigint, text_hash bigint, start int, size int, offset int, left int, right int"


def raw_text(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Finds each byte of ``docs (doc_id, text)`` that a string of 100 bytes covers which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further to the
    front of the same one.  Texts count as UTF-8, a NULL text as empty; strings
    don't cross documents and are judged on the text as it came.  Returns
    ``doc_id``, ``n_bytes``, ``removed`` (runs of such bytes as start and end)
    and ``kept`` (the other bytes).  Rows that share a ``doc_id`` are in the order of a hash
    of their texts, and equal rows count as one; NULL ids come first.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(
        F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash")).alias("doc"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    own = docs.select("doc.*", "text")

    # First round: anchors whose name is unique hold no repeated string.
    found = own.mapInPandas(_stretches, STRETCH)
    shared = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    left = stored(found.join(shared, "anchor", "left_semi"), "repeat-stretches")

    # Second round: of equal stretches all but the first are repeated.
    place = F.struct("doc_id", "text_hash", "start")
    firsts = stored(left.groupBy("anchor", "whole").agg(F.min(place).alias("first"), *(F.first(c).alias(c) for c in ("size", "offset", "left", "right"))), "repeat-firsts")
    repeated = left.join(firsts.select("anchor", "whole", "first"), ["anchor", "whole"]).where(F.col("first") != place) \
        .select("doc_id", "text_hash", "start", (F.col("start") + F.col("size") + LENGTH - 1).alias("end"))

    # Third round: a first stretch can share strings with a different one only
    # where both have the same bytes on one side of the anchor as well.
    on_left = F.greatest(F.lit(0), F.least("size", F.col("offset") - SIDE + 1))  # strings that hold the left side
    sides = firsts.select("anchor", "first", F.explode(F.array(
        F.struct(F.lit(True).alias("is_left"), F.col("left").alias("bytes"), F.col("first.start").alias("start"), on_left.alias("size")),
        F.struct(F.lit(False).alias("is_left"), F.col("right").alias("bytes"), (F.col("first.start") + on_left).alias("start"), (F.col("size") - on_left).alias("size")),
    )).alias("side")).select("anchor", "first.doc_id", "first.text_hash", "side.*").where("size > 0")
    side = ["anchor", "is_left", "bytes"]
    several = sides.groupBy(*side).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*side)

    # Last round: what is left is compared string by string.
    open_places = sides.join(several, side, "left_semi").groupBy("doc_id", "text_hash") \
        .agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("places"))
    strings = stored(_join(own, open_places).mapInPandas(_strings, "name bigint, doc_id bigint, text_hash bigint, start int"), "repeat-strings")
    earliest = strings.groupBy("name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("name", "first")
    single = strings.join(earliest, "name").where(F.col("first") != place).select("doc_id", "text_hash", "start", (F.col("start") + LENGTH).alias("end"))

    runs = stored(repeated.unionByName(single), "repeat-runs").groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("places"))
    return _join(own, runs, "left").mapInPandas(_cut, "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")


def _join(docs: DataFrame, places: DataFrame, how: str = "inner") -> DataFrame:
    places = places.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "places")
    return docs.join(places, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), how).drop("d", "t")


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in text_slices(batches):
        rows = [(d, h, stretches(raw)) for d, h, text in zip(part["doc_id"], part["text_hash"], part["text"]) if len(raw := raw_text(text)) >= LENGTH]
        if rows:
            count = [len(found[0]) for _, _, found in rows]
            anchor, whole, start, size, offset, left, right = (np.concatenate(x) for x in zip(*(found for _, _, found in rows)))
            yield pd.DataFrame({
                "anchor": anchor, "whole": whole, "doc_id": _ids([r[0] for r in rows], count), "text_hash": np.repeat(np.array([r[1] for r in rows], np.int64), count),
                "start": start.astype(np.int32), "size": size.astype(np.int32),
                "offset": offset.astype(np.int32), "left": left, "right": right,
            })


def _ids(ids: list, count: list[int]) -> pd.Series:
    return pd.Series(pd.array([None if pd.isna(i) else int(i) for i in ids], "Int64").repeat(count))


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The names of all strings in the given stretches."""
    for part in text_slices(batches, max_chars=1 << 20):
        found = []
        for text, places in zip(part["text"], part["places"]):
            full = names(np.frombuffer(raw_text(text), np.uint8))[2]
            at = np.concatenate([np.arange(p["start"], p["start"] + p["size"]) for p in places])
            found.append((full[at], at))
        if found:
            count = [len(at) for _, at in found]
            yield pd.DataFrame({
                "name": np.concatenate([n for n, _ in found]).view(np.int64), "doc_id": _ids(list(part["doc_id"]), count),
                "text_hash": part["text_hash"].to_numpy(np.int64).repeat(count), "start": np.concatenate([at for _, at in found]).astype(np.int32),
            })


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in text_slices(batches):
        rows = []
        for doc, text, places in zip(part["doc_id"], part["text"], part["places"]):
            raw = raw_text(text)
            edges = np.zeros(len(raw) + 1, np.int64)
            if places is not None and len(places):
                np.add.at(edges, [p["start"] for p in places], 1)
                np.add.at(edges, [p["end"] for p in places], -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            removed = [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])]
            rows.append((None if pd.isna(doc) else int(doc), len(raw), removed, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        frame = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"])
        yield frame.assign(doc_id=frame["doc_id"].astype("Int64"))


def drop_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return drop_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents with equal shingle sets are merged first.  One document of each set
gets MinHash values, cut into bands; documents that agree on a band are
candidates.  A candidate pair's values are compared a few at a time, and the
pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below the chosen miss probability.  The survivors
are confirmed on their full shingle sets, so a link is never reported wrongly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.graph import connected_components
from adlytics.llm.tokens import mix, prepare, shingle_sets, spans, stored, text_slices
from adlytics.tables import read_table

BAND_ROWS = 5
STEP = 16  # MinHash values compared at a time
SLOTS = 1 << 19  # of the table that tells which documents may be wanted, 8 MB of numbers at most
BLOCK = 1024  # documents of a large bucket that are compared in one task at a time


def bands_needed(percent: int, miss: float) -> int:
    """Bands that a pair at the threshold shares none of with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - (percent / 100) ** BAND_ROWS))


def fewest_matches(values: int, percent: int, miss: float) -> list[int]:
    """For 0, STEP, 2 * STEP ... compared values: the fewest equal ones that keep a pair.

    With a uniform prior the similarity after ``m`` matches in ``n`` values is
    Beta(m + 1, n - m + 1) distributed, and its upper tail at ``t`` equals the
    probability of at most ``m`` successes in ``n + 1`` trials of chance ``t``.
    """
    t = percent / 100
    least = []
    for n in range(0, values + 1, STEP):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        least.append(m)
    return least


def similar(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Indexes of the row pairs that survive the sequential comparison."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), np.int64)
    for step, enough in enumerate(least[1:]):
        columns = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (left[alive, columns] == right[alive, columns]).sum(axis=1)
        keep = matches >= enough
        alive, matches = alive[keep], matches[keep]
    return alive


def sketches(docs: DataFrame, size: int, bands: int) -> DataFrame:
    """Per document: number of shingles, a 128-bit key of its set, MinHash values and band keys."""
    values = bands * BAND_ROWS
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**32, values, np.uint32) | np.uint32(1)
    terms = rng.integers(0, 2**32, values, np.uint32)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            shingles, counts = shingle_sets(batch["text"], size)
            some = np.flatnonzero(counts)
            starts = spans(counts)[0][some]
            minima = np.zeros((len(counts), values), np.uint32)
            keys = np.zeros((2, len(counts)), np.uint64)
            if len(some):
                keys[0, some] = np.add.reduceat(mix(shingles), starts)
                keys[1, some] = np.add.reduceat(mix(~shingles), starts)
                small = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(values):
                    minima[some, i] = np.minimum.reduceat(small * factors[i] + terms[i], starts)
            band = np.zeros((len(counts), bands), np.uint64) + np.arange(bands, dtype=np.uint64)
            for i in range(BAND_ROWS):
                band = mix(band + minima[:, i::BAND_ROWS])
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(),
                "n_shingles": counts,
                "key_a": keys[0].view(np.int64),
                "key_b": keys[1].view(np.int64),
                "minima": [row.tobytes() for row in minima],
                "bands": list(band.view(np.int64)),
            })

    return docs.mapInPandas(
        sketch, "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, minima binary, bands array<bigint>"
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = 1e-5
) -> DataFrame:
    """Groups of documents ``(doc_id, text)`` linked by a Jaccard similarity of ``percent`` or more.

    Words are white-space separated, with A-Z in lower case; a document's set
    holds its distinct runs of ``shingle_words`` words (its whole sequence if
    it has fewer).  Returns per document ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and
    ``kept`` (whether that is the document itself).

    A NULL or blank text has no shingles and is linked with nothing.  Rows
    with a NULL ``doc_id`` are always kept.  Rows that share a ``doc_id``
    count as one document.  Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bands = bands_needed(percent, miss)
    least = fewest_matches(bands * BAND_ROWS, percent, miss)

    sketch = stored(sketches(docs, shingle_words, bands), "near-sketches")
    usable = sketch.where("n_shingles > 0 and doc_id is not null")
    classes = stored(usable.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("doc_id")), "near-classes")
    heads = usable.join(classes, ["doc_id", "key_a", "key_b"], "left_semi")

    banded = heads.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("any"),
    ).where("low < high").select("band", F.array("low", "high", "any.doc_id").alias("centres"))
    members = stored(banded.join(shared, "band"), "near-buckets")

    # Every member of a bucket is compared with a few of the others first.  That
    # settles groups of copies with a number of pairs in proportion to their size.
    near_centres = members.select(F.col("doc_id").alias("x"), F.explode("centres").alias("y")).where("x != y")
    pairs = near_centres.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()
    minima = heads.select("doc_id", "minima")
    links = stored(_confirmed(_survivors(pairs, minima, least), docs, shingle_words, percent), "near-links")
    components = stored(connected_components(links), "near-components")

    # What is left are buckets whose members are still in several components:
    # there, all pairs across components are compared, block by block.
    labelled = members.select("band", "doc_id").join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")
    ).where("low < high and n > 2").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    more = stored(_across(stored(labelled.join(mixed, "band"), "near-mixed"), minima, docs, shingle_words, percent, least), "near-links")
    if not more.isEmpty():
        components = stored(connected_components(links.unionByName(more)), "near-components")

    found = classes.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("key_a", "key_b", F.coalesce("component", "doc_id").alias("component"))
    return (
        sketch.select("doc_id", "n_shingles", "key_a", "key_b")
        .join(found, ["key_a", "key_b"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))
    )


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(len(column), -1)


def _survivors(pairs: DataFrame, minima: DataFrame, least: list[int]) -> DataFrame:
    """Candidate pairs ``(a, b)`` whose MinHash values don't rule a link out."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch[["a", "b"]].iloc[similar(_matrix(batch["left"]), _matrix(batch["right"]), least)]

    both = pairs.join(minima.select(F.col("doc_id").alias("a"), F.col("minima").alias("left")), "a") \
        .join(minima.select(F.col("doc_id").alias("b"), F.col("minima").alias("right")), "b")
    return both.mapInPandas(compare, "a bigint, b bigint").distinct()


def _across(rows: DataFrame, minima: DataFrame, docs: DataFrame, size: int, percent: int, least: list[int]) -> DataFrame:
    """Confirmed links between different components within each bucket.

    A bucket's rows are dealt to blocks of bounded size, and each pair of
    blocks is compared by MinHash values in a task of its own.  Only documents
    that may have a link there are compared again, on their full shingle sets.
    Components that are linked there count as one from then on, so a task
    returns fewer links than it has documents.
    """

    def candidates(group: pd.DataFrame, component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each row with those of other components that it may be linked with; ``component`` may change in between."""
        values = _matrix(group["minima"])
        ids, block = group["doc_id"].to_numpy(), group["block"].to_numpy()
        one_block = group["first"].iloc[0] == group["second"].iloc[0]
        for i in range(len(group)):
            other = np.flatnonzero((component != component[i]) & ((ids > ids[i]) if one_block else (block > block[i])))
            yield i, other[similar(np.broadcast_to(values[i], (len(other), values.shape[1])), values[other], least)]

    def promising(group: pd.DataFrame) -> pd.DataFrame:
        wanted = np.zeros(len(group), bool)
        for i, near in candidates(group, group["component"].to_numpy()):
            wanted[near] = True
            wanted[i] |= len(near) > 0
        return group[wanted]

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, sets = group["doc_id"].to_numpy(), group["shingles"].to_numpy()
        component = group["component"].to_numpy().copy()
        found = []
        for i, near in candidates(group, component):
            for j in near:
                if component[i] == component[j]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    component[component == component[j]] = component[i]
                    found.append((ids[i], ids[j]))
        return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).select(
        "band", "doc_id", "component", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    ).select("band", "doc_id", "component", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    pair = ["band", "first", "second"]
    compared = dealt.join(minima, "doc_id")
    left = stored(compared.groupBy(*pair).applyInPandas(promising, compared.schema), "near-candidates")
    full = _full_sets(docs, left.select("doc_id").distinct(), size)
    return left.join(full, "doc_id").groupBy(*pair).applyInPandas(compare, "a bigint, b bigint").distinct()


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(doc_id, shingles)`` for the ids in ``wanted``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in text_slices(batches):
            shingles, counts = shingle_sets(batch["text"], size)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(), "shingles": np.split(shingles.view(np.int64), np.cumsum(counts)[:-1]),
            })

    # Most texts are not wanted, and a table of hashed ids that every task gets keeps
    # them from being shuffled.  Its size is fixed; the join drops what it lets through.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    likely = docs.withColumn("_slot", slot).join(F.broadcast(wanted.select(slot.alias("_slot")).distinct()), "_slot", "left_semi").drop("_slot")
    return likely.join(wanted, "doc_id", "left_semi").mapInPandas(sets, "doc_id bigint, shingles array<bigint>")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that reach the threshold on their full shingle sets."""
    pairs = pairs.checkpoint()
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), size)
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(full.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a")
        .join(full.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
        .where(100 * common >= percent * (F.size("left") + F.size("right") - common))
        .select("a", "b").distinct()
    )


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents: runs of three words, similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, percent=85)


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document of each group of near copies; rows and columns stay as they are.

    Of rows that share a ``doc_id``, all or none stay.
    """
    copies = near_duplicates(docs, shingle_words, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id").cast("bigint") == F.col("_copy"), "left_anti")

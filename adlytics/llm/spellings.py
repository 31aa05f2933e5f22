"""Groups of spelling variants, found by probing edits against Bloom filters.

All edits of a word are many, and almost none of them is a word.  Every task
gets a Bloom filter of the vocabulary for each word length, generates the edits
of its own words as numbers, and drops those that the filters rule out.  Only
the few that are left are shuffled and joined to the vocabulary, which removes
the filters' false hits.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tokens import mix, prepare, stored, text_slices
from adlytics.tables import read_table

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: The letters a word can hold once A-Z are in lower case.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
DAMAGED = 97  # one run in so many loses a letter
BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
SHARDS = 64  # words of this length or more share a filter
BLOCKS = 1 << 22  # 64-bit blocks of all filters together, 32 MB at most; beyond that, false hits grow in number
HELD = 1 << 18  # distinct words that a task counts before it passes them on


def words_of(doc_id: int | None, text: str) -> Counter:
    """Counts of a text's words; a hash of document and word decides which lose a letter."""
    counts: Counter = Counter()
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    lower = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for run, n in Counter(RUN.findall(lower)).items():
        h = zlib.crc32(run.encode(), start)
        if h % DAMAGED == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
        counts[run] += n
    return counts


def vocabulary(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of all words of ``docs (doc_id, text)`` that are long and frequent enough."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for batch in text_slices(batches):
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                for word, n in words_of(None if pd.isna(doc_id) else int(doc_id), text).items():
                    if len(word) >= min_length:
                        held[word] += n
            if len(held) >= HELD:
                yield pd.DataFrame(held.items(), columns=["word", "n"])
                held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"]).astype({"word": object, "n": np.int64})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(length: int) -> np.ndarray:
    factors = np.full(length, BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row a word."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _by_length(words: pd.Series) -> Iterator[tuple[int, list[str], np.ndarray]]:
    for length, same in words.groupby(words.str.len()):
        yield int(length), list(same), _letters(list(same))


def _bits(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashed words: a number below 2**32 that picks the block, and the word's four bits in it."""
    value = mix(names)
    one = np.uint64(1)
    mask = np.zeros_like(value)
    for shift in (0, 6, 12, 18):
        mask |= one << ((value >> np.uint64(shift)) & np.uint64(63))
    return value >> np.uint64(32), mask


class Filters:
    """A blocked Bloom filter for each word length, in one array of 64-bit blocks."""

    def __init__(self, sizes: dict[int, int]):
        total = sum(sizes.values())
        self.blocks = {length: max(1, n * min(total, 2 * BLOCKS) // (2 * total)) for length, n in sizes.items()}
        self.starts = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()]).tolist()))
        self.data = np.zeros(sum(self.blocks.values()), np.uint64)

    def places(self, names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hashed word of this length, and its bits there."""
        at, mask = _bits(names)
        shard = min(length, SHARDS)
        return ((at * np.uint64(self.blocks[shard])) >> np.uint64(32)).astype(np.int64) + self.starts[shard], mask

    def may_hold(self, names: np.ndarray, length: int) -> np.ndarray:
        if min(length, SHARDS) not in self.blocks:
            return np.zeros(names.shape, bool)
        at, mask = self.places(names, length)
        return (self.data[at] & mask) == mask


def build_filters(words: DataFrame) -> Filters:
    """Filters of ``words (word)``; tasks set the bits, and blocks are merged before they reach the driver."""
    sizes = {r.shard: r.n for r in words.groupBy(F.least(F.length("word"), F.lit(SHARDS)).alias("shard")).agg(F.count(F.lit(1)).alias("n")).collect()}
    filters = Filters(sizes)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, letters in _by_length(batch["word"]):
                at, mask = filters.places((letters * _powers(length)).sum(axis=1, dtype=np.uint64), length)
                yield pd.DataFrame({"block": at, "mask": mask.view(np.int64)})

    if sizes:
        found = words.select("word").mapInPandas(fill, "block bigint, mask bigint").groupBy("block").agg(F.bit_or("mask").alias("mask")).toPandas()
        filters.data[found["block"].to_numpy()] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return filters


def edits(length: int, words: list[str], letters: np.ndarray, filters: Filters) -> Iterator[tuple[str, str]]:
    """Pairs of a word and an edit of it that may be a word.

    Edits are shorter by one letter, or have one letter replaced by a later one;
    the others are found from the word at the other end.  No pair comes twice.
    """
    powers = _powers(length)
    terms = letters * powers
    before = np.cumsum(terms, axis=1, dtype=np.uint64)
    whole = before[:, -1]
    for i in range(length):
        # Without letter i.  Of equal letters in a row, only the first is left out.
        name = before[:, i] - terms[:, i] + (whole - before[:, i]) * INVERSE
        hit = filters.may_hold(name, length - 1)
        if i:
            hit &= letters[:, i] != letters[:, i - 1]
        for w in np.flatnonzero(hit):
            yield words[w], words[w][:i] + words[w][i + 1:]
        name = whole[:, None] + (LETTERS - letters[:, i, None]) * powers[i]
        for w, c in zip(*np.nonzero(filters.may_hold(name, length) & (LETTERS > letters[:, i, None]))):
            yield words[w], words[w][:i] + chr(int(LETTERS[c])) + words[w][i + 1:]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``(a, a_n, b, b_n)`` of ``words (word, n)`` that differ by one inserted, deleted or replaced letter, once each."""
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = dict(zip(batch["word"], batch["n"]))
            for group in _by_length(batch["word"]):
                found = pd.DataFrame(edits(*group, filters.value), columns=["a", "b"], dtype=object)
                yield found.assign(a_n=found["a"].map(counts).astype(np.int64))[["a", "a_n", "b"]]

    positive = words.repartition("word").mapInPandas(probe, "a string, a_n bigint, b string")
    return positive.join(words.select(F.col("word").alias("b"), F.col("n").alias("b_n")), "b").select("a", "a_n", "b", "b_n")


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The words of ``docs (doc_id, text)``, each with the more common word it is probably a variant of.

    A word is a run of letters (A-Z in lower case) with at least ``min_length``
    letters and ``min_count`` occurrences; one run in 97 loses a letter first,
    which adds misspellings to learn from.  Words are near if one inserted, deleted or replaced letter
    sets them apart.  ``form`` is the most frequent near word (of equally
    frequent ones the first in code-point order), if it occurs ``ratio`` times as often as
    the word.  ``root`` is where a chain of forms ends.  Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n``.

    NULL texts have no words, repeated rows count again, and a NULL ``doc_id``
    counts as an empty one.  Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("forms must be at least twice as frequent, so that chains end")
    prepare(docs.sparkSession)
    words = stored(vocabulary(docs, min_length, min_count), "words")
    pairs = near_words(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )).alias("p")).select("p.*")
    best = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= ratio * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ), "word-forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(links: DataFrame) -> DataFrame:
    """Follows ``links (word, root)`` to their ends; each round doubles the steps taken.

    Counts at least double along a chain, so even the longest one ends after a few rounds.
    """
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = stored(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        links = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return links


def spelling_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of the documents."""
    return spelling_variants(read_table(spark, folder, "documents"))

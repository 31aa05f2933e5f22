"""Benchmark text in training documents, found with a suffix automaton.

The words of all benchmark items form one generalised suffix automaton.  Each
document's words run through it once; at every word the automaton knows the
longest match that ends there, and matches of a full window mark the words and
the items concerned.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlytics.session import checkpoint_root
from adlytics.llm.tokens import prepare
from adlytics.tables import read_table

#: Lower-cases A-Z and turns every ASCII byte that isn't a letter or digit into a space.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^ ]+")
#: Words of benchmark items in one automaton; more items are searched for in further passes.
AUTOMATON_WORDS = 200_000


class Automaton:
    """All runs of words of ``items`` (pairs of an id and its words)."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.number: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.number.setdefault(w, len(self.number) + 1) for w in words]) for name, words in items if words]
        for _, words in coded:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: list[list[str]] = [[] for _ in self.next]
        self.short: list[list[tuple[int, str]]] = [[] for _ in self.next]
        seen = [-1] * len(self.next)
        for k, (name, words) in enumerate(coded):
            state = 0
            for word in words:
                state = self.next[state][word]
                above = state
                while above > 0 and seen[above] != k and self.length[above] >= window:
                    seen[above] = k
                    self.items[above].append(name)
                    above = self.link[above]
            if len(words) < window:
                self.short[state].append((len(words), name))
        self.shortest = min([window, *(len(words) for _, words in coded)])
        # Whether a short item is a suffix of a state's runs, by itself or further up.
        self.ends_short = [False] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends_short[state] = bool(self.short[state]) or self.ends_short[self.link[state]]

    def _add(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly the runs that end ``state``'s longest run and ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Maximal runs of marked words (start, end) and the items whose windows occur."""
        number = self.number.get
        codes = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        breaks = np.flatnonzero(np.concatenate([[0], codes, [0]]) == 0) - 1
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        for i in np.flatnonzero(np.diff(breaks) > self.shortest):
            self._walk(codes[breaks[i] + 1: breaks[i + 1]].tolist(), int(breaks[i]) + 1, runs, items)
        return runs, items

    def _walk(self, codes: list[int], offset: int, runs: list[tuple[int, int]], items: set[str]) -> None:
        state = length = 0
        following, link, lengths, window = self.next, self.link, self.length, self.window
        for end, word in enumerate(codes, offset + 1):
            while word not in following[state] and state:
                state = link[state]
                length = lengths[state]
            if word not in following[state]:
                continue
            state, length = following[state][word], length + 1
            hit = length if length >= window else 0
            if hit:
                at = state
                while lengths[link[at]] >= window:
                    at = link[at]
                items.update(self.items[at])
            if self.ends_short[state]:
                at = state
                while at > 0 and self.ends_short[at]:
                    for size, name in self.short[at]:
                        if size <= length:
                            items.add(name)
                            hit = max(hit, size)
                    at = link[at]
            if hit:
                start = end - hit
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, end))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters and digits in UTF-8, A-Z in lower case; all characters beyond ASCII count as letters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


@functools.lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> Automaton:
    return Automaton([(name, plain_words(text)) for name, text in items], window)


def cut(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the given runs of words."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(raw.translate(PLAIN))]
    kept, start = [], 0
    for first, end in runs:
        kept.append(raw[start: places[first][0]])
        start = places[end - 1][1]
    return b"".join([*kept, raw[start:]]).decode("utf-8", "replace")


def _parts(benchmark: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in groups of at most AUTOMATON_WORDS words, or one longer item."""
    part: list[tuple[str, str]] = []
    size = 0
    for row in benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = len(plain_words(row[1]))
        if part and size + words > AUTOMATON_WORDS:
            yield tuple(part)
            part, size = [], 0
        part.append((row[0], row[1]))
        size += words
    yield tuple(part)


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, match: str = "match") -> DataFrame:
    """``docs`` with a column named by ``match``: how much of ``text`` occurs in the benchmark ``(item_id, text)``.

    A window is a run of ``window`` words of an item, or a whole item with
    fewer words.  ``match`` holds ``n_words``, ``n_hit`` (words inside any
    occurrence of a window), ``items`` (sorted ids of items with occurring
    windows) and ``runs`` (maximal runs of such words as first word and end).

    A NULL text has no words.  Items without words, an id or a text match
    nothing.  Repeated documents are each searched; a column of ``docs`` with
    that name is replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    kind = "n_words bigint, n_hit bigint, items array<string>, runs array<struct<start:int,end:int>>"
    found = docs.withColumn(match, F.lit(None).cast(f"struct<{', '.join(':'.join(x.split(' ', 1)) for x in kind.split(', '))}>"))
    for k, part in enumerate(_parts(benchmark)):
        shared = spark.sparkContext.broadcast(part)
        search = _searcher(shared, window, kind)
        found = (found.checkpoint() if k else found).withColumn(match, search(F.col("text").cast("string"), F.col(f"{match}.items"), F.col(f"{match}.runs")))
    return found


def _searcher(shared, window: int, kind: str):
    @pandas_udf(kind)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(shared.value, window)
        for texts, items_before, runs_before in batches:
            rows = []
            for text, items, runs in zip(texts, items_before, runs_before):
                words = plain_words(text)
                own_runs, own_items = automaton.matches(words)
                if items is not None and len(items):
                    own_items |= set(items)
                    own_runs = _joined([*own_runs, *((r["start"], r["end"]) for r in runs)])
                rows.append((len(words), sum(b - a for a, b in own_runs), sorted(own_items), [{"start": a, "end": b} for a, b in own_runs]))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "runs"])

    return search.asNondeterministic()


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if joined and joined[-1][1] >= start:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


OWN = "_benchmark_match"  # so that a document's own columns stay as they are


def contaminated(share: int = 20, match: str = "match"):
    """Whether at least one in ``share`` words was found in the benchmark."""
    hit = F.col(f"{match}.n_hit")
    return (hit > 0) & (share * hit >= F.col(f"{match}.n_words"))


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """``docs`` without contaminated documents; from the others, the runs found are cut out.

    A document goes if at least one in ``share`` of its words was found.
    """
    found = find_benchmark_text(docs, benchmark, window, OWN).where(~contaminated(share, OWN))

    @pandas_udf("string")
    def without(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([cut(t, [(r["start"], r["end"]) for r in own]) if len(own) else t for t, own in zip(texts, runs)], dtype=object)

    return found.withColumn("text", without(F.col("text"), F.col(f"{OWN}.runs"))).select(*docs.columns)


def benchmark_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, in which, and whether that makes it unfit for training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "match.n_words", "match.n_hit", F.size("match.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("match.items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
    )

"""How well a language model that learned from a corpus predicts a text, by context-tree weighting.

Each byte is eight yes-or-no decisions.  For every decision, the bytes before it
give a context at each depth, with a Krichevsky-Trofimov estimate from the
counts of the corpus.  Context-tree weighting mixes the estimates of all depths:
a deeper context counts the more, the better it would have predicted the corpus.
The model has every context of the corpus, so it grows with it: contexts that end
in the same bytes are fitted together in one task, and only the short ones that
they have in common come to the driver.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tokens import prepare, stored, text_slices, word_hashes
from adlytics.session import new_work_dir
from adlytics.tables import read_table

DEPTH = 5  # bytes of context
EDGE = 255  # stands for the end of a text and for what comes before its start; no UTF-8 text has it
TOP = 2  # contexts that end in the same so many bytes are fitted together
PART_ROWS = 1 << 17  # counts that are fitted at a time, if their contexts' ends allow it
FREQUENT = 1 << 21  # words that make up at least this part of the corpus are looked up, others joined
FREQUENT_GRAMS = 1 << 22  # the same for bytes with their contexts
SLOTS = 21  # size of the look-up table, as a power of 2
HELD_KEYS = 3 << 19  # counts that a task gathers before it passes them on


def grams(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and the end of each text with the DEPTH bytes before it, as one number; and how many each text has.

    A-Z count as lower case.
    """
    raw = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    size = np.array([len(r) + 1 for r in raw], np.int64)
    before = bytes([EDGE]) * DEPTH
    data = np.frombuffer(b"".join(x for r in raw for x in (before, r, before[:1])), np.uint8)
    value = np.zeros(max(0, len(data) - DEPTH), np.int64)
    for i in range(DEPTH + 1):
        value = value << 8 | data[i: i + len(value)]
    starts = np.cumsum(size + DEPTH) - size - DEPTH
    wanted = np.ones(len(value), bool)
    for i in range(DEPTH):  # these predict the padding between texts
        wanted[starts[1:] - DEPTH + i] = False
    return value[wanted], size


def _log_gamma(x: np.ndarray) -> np.ndarray:
    small = np.zeros_like(x)
    for i in range(8):
        small += np.log(x + i)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - small


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


@dataclass
class ContextTree:
    """``nodes[depth][bit]``: known contexts with the bits already decided, and their chance of a one.

    ``roots[bit]`` has the shallowest fitted contexts and the log probability
    that they and all below them give the corpus; ``leaves[bit]`` the deepest
    ones, what those above them add to the chance, and the share left to them.
    """

    nodes: list[list[tuple[np.ndarray, np.ndarray]]]
    roots: list[tuple[np.ndarray, np.ndarray]]
    leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(
        cls, counts: list[tuple[np.ndarray, np.ndarray]], top: int = 0, above: ContextTree | None = None, below: list[np.ndarray] | None = None,
    ) -> ContextTree:
        """``counts``, for each depth from ``top`` on: sorted numbers of so many bytes of context and a byte, and how often each occurs.

        A tree can be fitted in parts: ``above`` is the tree whose leaves are the
        roots of this one, and ``below`` has, for each bit, the log probabilities
        of the roots that are the leaves of this one.
        """
        nodes: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in counts]
        roots, leaves = [], []
        for bit in range(8):
            level = []
            for keys, times in counts:
                at = keys >> (8 - bit)
                first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else np.zeros(0, np.int64)
                is_one = (keys >> (7 - bit)) & 1
                ones = np.add.reduceat(times * is_one, first) if len(at) else np.zeros(0)
                total = np.add.reduceat(times, first) if len(at) else np.zeros(0)
                level.append((at[first], (total - ones).astype(float), ones.astype(float)))
            parent = [np.zeros(0, np.int64)] + [
                np.searchsorted(level[d - 1][0], level[d][0] & ((1 << (8 * (top + d - 1) + bit)) - 1)) for d in range(1, len(level))
            ]
            deeper = [np.zeros(len(at)) for at, _, _ in level]  # how much contexts below each one count
            weight = below[bit] if below else log_estimate(*level[-1][1:])
            for d in range(len(level) - 2, -1, -1):
                plain = log_estimate(*level[d][1:])
                split = np.bincount(parent[d + 1], weight, len(plain))
                both = np.logaddexp(plain, split)
                deeper[d] = np.exp(split - both)
                weight = both - np.log(2)
            roots.append((level[0][0], weight))
            if above:
                at, mixed, share = above.leaves[bit]
                place = np.searchsorted(at, level[0][0])
                mixed, share = mixed[place], share[place]
            else:
                mixed, share = np.zeros(len(level[0][0])), np.ones(len(level[0][0]))
            for d, (at, zeros, ones) in enumerate(level):
                if d:
                    mixed, share = mixed[parent[d]], share[parent[d]]
                if d == len(level) - 1:
                    leaves.append((at, mixed, share))
                chance = (ones + 0.5) / (zeros + ones + 1)
                nodes[d].append((at, mixed + share * chance))
                mixed, share = mixed + share * (1 - deeper[d]) * chance, share * deeper[d]
        return cls([*(above.nodes[:top] if above else []), *nodes], roots, leaves)

    def log10(self, wanted: np.ndarray) -> np.ndarray:
        """Log10 probability of each byte in its context, decision by decision.

        The deepest known context decides how a decision is mixed.
        """
        total = np.zeros(len(wanted))
        for bit in range(8):
            chance = np.full(len(wanted), 0.5)
            left = np.arange(len(wanted))
            for depth in range(len(self.nodes) - 1, -1, -1):
                at, known = self.nodes[depth][bit]
                place, found = _find(at, (wanted[left] & _mask(depth)) >> (8 - bit))
                chance[left[found]] = known[place[found]]
                left = left[~found]
            total += np.log10(np.where((wanted >> (7 - bit)) & 1, chance, 1 - chance))
        return total


@dataclass
class FrequentGrams:
    """Log10 probabilities of frequent bytes in their contexts, by sorted ``keys`` that occur ``times`` times."""

    keys: np.ndarray
    times: np.ndarray
    values: np.ndarray

    @functools.cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(1 << SLOTS, np.int32)
        order = np.argsort(self.times, kind="stable")  # the most frequent one keeps a slot
        table[self._slots(self.keys[order])] = order
        return table

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)

    def look_up(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each number, 0 for those that aren't frequent, and whether it is."""
        if not len(self.keys):
            return np.zeros(len(wanted)), np.zeros(len(wanted), bool)
        place = self._table[self._slots(wanted)]
        found = self.keys[place] == wanted
        other = np.flatnonzero(~found)
        place[other], found[other] = _find(self.keys, wanted[other])
        return np.where(found, self.values[place], 0.0), found


def _mask(depth: int) -> int:
    return (1 << (8 * depth + 8)) - 1


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number stands in sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, back = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(back, np.concatenate([n for _, n in found])).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of bytes with their contexts and of hashed words, summed up within the task."""
    held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {"gram": [], "word": []}

    def release(kind: str) -> pd.DataFrame:
        keys, times = _merged(held[kind])
        held[kind] = []
        return pd.DataFrame({"kind": kind, "key": keys, "n": times})

    for part in text_slices(batches):
        hashes, _ = word_hashes(part["text"])
        for kind, values in (("gram", grams(part["text"])[0]), ("word", hashes.view(np.int64))):
            held[kind].append(np.unique(values, return_counts=True))
            if sum(len(k) for k, _ in held[kind]) > HELD_KEYS:
                held[kind] = [_merged(held[kind])]
                if len(held[kind][0][0]) > HELD_KEYS // 2:
                    yield release(kind)
    for kind, found in held.items():
        if found:
            yield release(kind)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``(kind, key, n)`` over all ``docs (text)``: bytes with their contexts ("gram") and hashed words ("word")."""
    spark = docs.sparkSession
    prepare(spark)
    path = new_work_dir(spark, "corpus-counts")
    docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInPandas(_count, "kind string, key bigint, n bigint") \
        .groupBy("kind", "key").agg(F.sum("n").alias("n")).write.partitionBy("kind").parquet(path)
    return spark.read.schema("key bigint, n bigint, kind string").parquet(path)


def _by_depth(rows: pd.DataFrame, top: int, last: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The counts ``(key, n)`` for contexts of ``top`` to ``last`` bytes."""
    keys, times = rows["key"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    return [_merged([(keys & _mask(depth), times)]) for depth in range(top, last + 1)]


def _in_parts(rows: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``work`` makes of ``rows (key, ...)``; it gets all rows whose contexts end in the same TOP bytes together."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size, limit = 0, PART_ROWS
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= limit:
                part = pd.concat(held)
                cut = int(np.searchsorted(part["ending"], part["ending"].iloc[-1]))
                if cut:
                    yield work(part.iloc[:cut])
                held, size = [part.iloc[cut:]], size - cut
                limit = max(PART_ROWS, 2 * size)
        if size:
            yield work(pd.concat(held))

    ending = F.shiftright("key", 8).bitwiseAND(F.lit((1 << (8 * TOP)) - 1))
    return rows.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending").mapInPandas(run, schema)


def fit_context_tree(counts: DataFrame) -> ContextTree:
    """The top of the model of ``corpus_counts``: contexts of at most TOP bytes, mixed with regard to all below them."""
    prepare(counts.sparkSession)
    counts = counts.where("kind = 'gram'").select("key", "n")

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        roots = ContextTree.fit(_by_depth(rows, TOP, DEPTH), TOP).roots
        return pd.concat([pd.DataFrame({"bit": bit, "context": at, "weight": weight}) for bit, (at, weight) in enumerate(roots)])

    weights = _in_parts(counts, weigh, "bit int, context bigint, weight double").toPandas().sort_values(["bit", "context"])
    short = counts.groupBy(F.col("key").bitwiseAND(F.lit(_mask(TOP))).alias("key")).agg(F.sum("n").alias("n")).toPandas()
    return ContextTree.fit(_by_depth(short, 0, TOP), below=[weights["weight"][weights["bit"] == bit].to_numpy(float) for bit in range(8)])


def gram_chances(counts: DataFrame, tree: ContextTree) -> DataFrame:
    """``(key, n, value)``: the log10 probability of each byte in its context that is ``wanted`` in ``counts (key, n, wanted)``.

    ``counts`` has the whole corpus; what doesn't occur in it has an ``n`` of 0.
    """
    shared = counts.sparkSession.sparkContext.broadcast(tree)

    def work(rows: pd.DataFrame) -> pd.DataFrame:
        part = ContextTree.fit(_by_depth(rows[rows["n"] > 0], TOP, DEPTH), TOP, above=shared.value)
        wanted = rows.loc[rows["wanted"].to_numpy(bool), ["key", "n"]]
        return wanted.assign(value=part.log10(wanted["key"].to_numpy(np.int64)))

    return _in_parts(counts, work, "key bigint, n bigint, value double")


def score_texts(docs: DataFrame, tree: ContextTree, counts: DataFrame) -> DataFrame:
    """For each row of ``docs (doc_id, text)``: how well the model and plain word counts predict it.

    ``tree`` is the top of the model of ``counts``.  ``score`` is the log10
    probability of the text's bytes and its end under the whole model; ``bits_per_byte`` is the code length that follows.  ``base_score``
    is that of its words and one end under smoothed word frequencies,
    ``n_tokens`` their number, ``n_known`` how many of them the corpus has and
    ``train_tokens`` the size of the corpus.

    A NULL text counts as empty; such a text has only its end.  NULL ids and
    repeated rows are scored like others.
    """
    spark = docs.sparkSession
    prepare(spark)
    words = counts.where("kind = 'word'").select("key", "n")
    known_grams = counts.where("kind = 'gram'").select("key", "n")
    total, distinct, texts, size = (int(x or 0) for x in (
        *words.agg(F.sum("n"), F.count(F.lit(1))).first(),
        *known_grams.agg(F.sum(F.when(F.col("key").bitwiseAND(F.lit(255)) == EDGE, F.col("n"))), F.sum("n")).first(),
    ))
    total, distinct = total + texts, distinct + bool(texts)  # each text's end is a token
    # Frequent words and contexts are few, whatever the corpus; the others are joined.
    frequent = words.where(F.col("n") >= max(1, total // FREQUENT)).toPandas().sort_values("key")
    top_grams = gram_chances(known_grams.withColumn("wanted", F.col("n") >= max(1, size // FREQUENT_GRAMS)), tree).toPandas().sort_values("key")
    table = FrequentGrams(top_grams["key"].to_numpy(np.int64), top_grams["n"].to_numpy(np.int64), top_grams["value"].to_numpy(float))
    shared = spark.sparkContext.broadcast((table, frequent["key"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, keys, times = shared.value
        logs = np.log10(times + 0.5)
        for part in text_slices(batches):
            wanted, size = grams(part["text"])
            values, frequent = table.look_up(wanted)
            scores = np.add.reduceat(values, np.cumsum(size) - size)
            gram_cuts = np.cumsum(np.add.reduceat((~frequent).astype(np.int64), np.cumsum(size) - size))[:-1]
            hashes, number = word_hashes(part["text"])
            hashes, owner = hashes.view(np.int64), np.repeat(np.arange(len(part)), number)
            place, found = _find(keys, hashes)
            cuts = np.cumsum(np.bincount(owner[~found], minlength=len(part)))[:-1]
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "text_hash": part["text_hash"], "n_bytes": size - 1, "n_tokens": number + 1, "score": scores,
                "logs": np.bincount(owner[found], logs[place[found]] if len(logs) else None, len(part)), "known": np.bincount(owner[found], minlength=len(part)),
                "rare": np.split(hashes[~found], cuts), "rare_grams": np.split(wanted[~frequent], gram_cuts),
            })

    path = new_work_dir(spark, "text-scores")
    schema = "doc_id bigint, text_hash bigint, n_bytes bigint, n_tokens bigint, score double, logs double, known bigint, rare array<bigint>, rare_grams array<bigint>"
    docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .mapInPandas(score, schema).write.parquet(path)
    scored = spark.read.schema(schema).parquet(path)

    def rare(name: str) -> DataFrame:
        rows = scored.where(F.size(name) > 0).select("doc_id", "text_hash", name).dropDuplicates(["doc_id", "text_hash"])
        return rows.select("doc_id", "text_hash", F.explode(name).alias("key"))

    wanted = rare("rare_grams").select("key", F.lit(0).cast("bigint").alias("n"), F.lit(True).alias("wanted")).distinct()
    every = known_grams.withColumn("wanted", F.lit(False)).unionByName(wanted).groupBy("key").agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
    chances = stored(gram_chances(every, tree), "gram-chances").select("key", "value")
    word_logs = rare("rare").join(words, "key", "left").select(
        "doc_id", "text_hash", F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("log"), F.col("n").isNotNull().cast("int").alias("is_known"), F.lit(0.0).alias("value"))
    gram_logs = rare("rare_grams").join(chances, "key").select("doc_id", "text_hash", F.lit(0.0).alias("log"), F.lit(0).alias("is_known"), "value")
    sums = (
        word_logs.unionByName(gram_logs).groupBy("doc_id", "text_hash")
        .agg(F.sum("log").alias("rare_logs"), F.sum("is_known").alias("rare_known"), F.sum("value").alias("rare_score"))
        .select(F.col("doc_id").alias("d"), F.col("text_hash").alias("t"), "rare_logs", "rare_known", "rare_score")
    )
    end = float(np.log10(texts + 0.5))
    size = float(np.log10(total + 0.5 * (distinct + 1)))
    whole = F.col("score") + F.coalesce("rare_score", F.lit(0.0))
    return scored.join(sums, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("t")), "left").select(
        "doc_id", "n_bytes", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + (1 if texts else 0)).alias("n_known"), F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + end - F.col("n_tokens") * size).alias("base_score"), whole.alias("score"),
        (-whole / float(np.log10(2)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )


def held_out(doc_id: Column) -> Column:
    """Documents that the model may not learn from: a fifth, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 1, F.lit(False))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model that learned from four fifths of the documents predicts each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counts = corpus_counts(docs.where(~held_out(F.col("doc_id"))))
    scores = score_texts(docs, fit_context_tree(counts), counts)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")

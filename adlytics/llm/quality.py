"""Text quality by a factorisation machine.

A text's features are its hashed words, figures about its structure and its
length.  The machine weighs each feature and, through a short vector for each,
every pair of features.  The sum over all pairs is taken in linear time, as half
the difference between the square of the summed vectors and the sum of their
squares.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlytics.llm.tokens import prepare, spans, text_slices, word_hashes
from adlytics.tables import read_table

WORD_BITS = 14
UPPER = bytes(range(65, 91))
LOWER = bytes([*range(97, 123), *range(128, 256)])
DIGITS = bytes(range(48, 58))
SPACE = b" \t\n\r\x0b\x0c"
#: The figures about structure, each between 0 and 1, in the order of ``structure``.
FIGURES = ["capitals", "letters", "digits", "marks", "variety", "repeats", "word_length", "length", "lines", "empty"]
#: Labelled texts that a model is fitted on, at most; with more, an even sample is taken.
FIT_ROWS = 8000


def structure(text: str, hashes: np.ndarray) -> list[float]:
    """Shares of kinds of bytes and of distinct and repeated words, and scaled lengths."""
    raw = text.encode("utf-8", "surrogatepass")
    size = max(1, len(raw))
    capitals, letters, digits, blanks = (size - len(raw.translate(None, kind)) if raw else 0 for kind in (UPPER, LOWER, DIGITS, SPACE))
    words = len(hashes)
    return [
        capitals / size, letters / size, digits / size, max(0, len(raw) - capitals - letters - digits - blanks) / size,
        len(np.unique(hashes)) / max(1, words), float((hashes[1:] == hashes[:-1]).mean()) if words > 1 else 0.0,
        min(1.0, len(raw) / max(1, words) / 20), min(1.0, np.log1p(words) / 12), min(1.0, np.log1p(raw.count(b"\n")) / 8), float(not words),
    ]


def features(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, one after the other, and how many each text has.

    Words are counted by hash; their values have a square sum of 1 for a text.
    """
    texts = list(texts)
    hashes, counts = word_hashes(texts)
    starts, ends = spans(counts)
    buckets = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), counts)
    keys, times = np.unique(owner << WORD_BITS | buckets, return_counts=True)
    owner, weights = keys >> WORD_BITS, np.log1p(times)
    weights = weights / np.sqrt(np.bincount(owner, weights**2, len(texts)))[owner]
    figures = np.array([structure(t, hashes[a:b]) for t, a, b in zip(texts, starts, ends)]).reshape(-1, len(FIGURES))
    owner = np.concatenate([owner, np.repeat(np.arange(len(texts)), len(FIGURES))])
    order = np.argsort(owner, kind="stable")
    numbers = np.concatenate([keys & (2**WORD_BITS - 1), np.tile(2**WORD_BITS + np.arange(len(FIGURES)), len(texts))])
    values = np.concatenate([weights, figures.ravel()])
    return numbers[order].astype(np.int32), values[order].astype(np.float32), np.bincount(owner, minlength=len(texts))


@dataclass
class FactorisationMachine:
    """``table``: for each feature its weight, then its vector; ``bias``: what every text starts with."""

    table: np.ndarray
    bias: float = 0.0

    def scores(self, numbers: np.ndarray, values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text; every text has at least one feature."""
        return self._forward(numbers, values, counts)[0]

    def _forward(self, numbers, values, counts):
        rows = self.table[numbers] * values[:, None]
        starts = spans(counts)[0]
        sums = np.add.reduceat(rows, starts)
        pairs = (sums[:, 1:] ** 2 - np.add.reduceat(rows[:, 1:] ** 2, starts)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + sums[:, 0] + pairs, -30, 30))), rows, sums

    @classmethod
    def fit(cls, numbers, values, counts, labels, factors: int = 8, rounds: int = 12, batch: int = 64, rate: float = 0.02, decay: float = 1e-5) -> FactorisationMachine:
        """Fits by Adam steps on the log loss; the same input gives the same model."""
        rng = np.random.default_rng(11)
        own = cls(np.concatenate([np.zeros((2**WORD_BITS + len(FIGURES), 1)), rng.normal(0, 0.05, (2**WORD_BITS + len(FIGURES), factors))], axis=1).astype(np.float32))
        if not len(labels):
            return own
        share = np.clip(labels.mean(), 0.01, 0.99)
        own.bias = float(np.log(share / (1 - share)))
        first, second = np.zeros_like(own.table), np.zeros_like(own.table)
        starts, step = spans(counts)[0], 0
        for _ in range(rounds):
            order = rng.permutation(len(labels))
            for chosen in np.split(order, range(batch, len(order), batch)):
                step += 1
                size = counts[chosen]
                at = np.repeat(starts[chosen] - spans(size)[0], size) + np.arange(size.sum())
                n, x = numbers[at], values[at]
                guess, rows, sums = own._forward(n, x, size)
                error = np.repeat((guess - labels[chosen]) / len(chosen), size)[:, None]
                slope = np.repeat(sums, size, axis=0) * x[:, None]
                slope[:, 1:] -= rows[:, 1:] * x[:, None]
                slope[:, 0] = x
                touched, back = np.unique(n, return_inverse=True)
                order_back = np.argsort(back, kind="stable")
                gradient = np.add.reduceat((error * slope)[order_back], np.searchsorted(back[order_back], np.arange(len(touched)))) + decay * own.table[touched]
                first[touched] = 0.9 * first[touched] + 0.1 * gradient
                second[touched] = 0.99 * second[touched] + 0.01 * gradient**2
                own.table[touched] -= rate * (first[touched] / (1 - 0.9**step)) / (np.sqrt(second[touched] / (1 - 0.99**step)) + 1e-7)
        return own


def fit_quality(labelled: DataFrame, max_rows: int = FIT_ROWS) -> FactorisationMachine:
    """A machine fitted on rows ``(text, label)`` with label 0 or 1; other labels and NULLs are left out.

    Only the fit is bounded: with more than ``max_rows`` rows, an even sample
    of about that many is gathered as features.  It is chosen by a hash of the
    row's ``doc_id`` (if there is one) and text, so that copies of a text are sampled like other rows.
    """
    prepare(labelled.sparkSession)
    key = F.xxhash64(*[c for c in ("doc_id", "text") if c in labelled.columns])
    usable = labelled.where("label in (0, 1)").select(key.alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    total = usable.count()
    if total > max_rows:
        usable = usable.where(F.pmod("key", F.lit(1_000_000)) < int(1_000_000 * max_rows / total))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(batches):
            numbers, values, counts = features(part["text"])
            cuts = np.cumsum(counts)[:-1]
            yield pd.DataFrame({
                "label": part["label"].to_numpy(), "numbers": [x.tobytes() for x in np.split(numbers, cuts)], "values": [x.tobytes() for x in np.split(values, cuts)],
            })

    rows = usable.drop("key").mapInPandas(extract, "label int, numbers binary, values binary").toPandas()
    rows = rows.sort_values(["numbers", "values", "label"], ignore_index=True)  # not by arrival
    return FactorisationMachine.fit(
        np.frombuffer(b"".join(rows["numbers"]), np.int32), np.frombuffer(b"".join(rows["values"]), np.float32),
        (rows["numbers"].str.len() // 4).to_numpy(np.int64), rows["label"].to_numpy(np.float64),
    )


def quality_column(spark: SparkSession, text: Column, model: FactorisationMachine) -> Column:
    """The probability that ``text`` is of good quality; a NULL text counts as an empty one."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.scores(*features(part["text"])) for part in text_slices([texts.to_frame("text")])]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]), dtype=float)

    return score.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Documents that no model may learn from: a third, by a checksum of the id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A machine fitted on the documents that ``labels (doc_id, quality)`` covers and that aren't held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit_quality(docs.select("doc_id", "text").join(known, "doc_id"))


def drop_poor_documents(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The documents whose text scores ``least`` or more, unchanged."""
    scored = docs.select(F.struct("*").alias("row"), quality_column(docs.sparkSession, F.col("text").cast("string"), model).alias("score"))
    return scored.where(F.col("score") >= least).select("row.*")


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, by a model that learned from two thirds of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_quality(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_column(spark, F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Personal data in texts: what has a known form, and what stands where such data stands.

E-mail addresses, IP addresses, card and phone numbers of a known form are the
seeds.  The words before them are patterns.  A pattern is trusted the more, the
more of what follows it is trusted, and other identifiers gain trust from the
patterns before them; Spark works this out over the whole corpus in rounds.
Patterns with high confidence then mark identifiers whose form isn't known.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tokens import mix, prepare, spans, stored, text_slices, word_hashes
from adlytics.session import new_work_dir
from adlytics.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier of another form: a number of 7 digits or more, or a word with an @.
NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
HANDLE = re.compile(r"(?<![^\s])[^\s@]{1,64}@[^\s@]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = 200  # words of more characters count by their digest, so that many identifiers in one take linear time
LONG_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{%d,}" % (LONG + 1))

SUPPORT = 3  # different seeds that a pattern needs
FILTER = 1 << 22  # size of the table that sorts out most words that are in no pattern
CONFIDENCE = 0.8
ROUNDS = 3


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def known(text: str) -> list[tuple[str, int, int]]:
    """Personal data of a known form, as kind, start and end, by kind and start."""
    found = [("email", *s) for s in emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m.group().split("."))]
        for match in CARD.finditer(text):
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m.group())) <= 15]
    return found


def others(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Possible identifiers that don't touch what is ``taken``."""
    found = [m.span() for m in NUMBER.finditer(text)] if DIGIT.search(text) else []
    found += [m.span() for m in HANDLE.finditer(text)] if "@" in text else []
    kept: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if all(end <= a or start >= b for _, a, b in taken) and (not kept or start >= kept[-1][1]):
            kept.append((start, end))
    return kept


def patterns(text: str, starts: list[int]) -> list[list[int]]:
    """For each place, hashes of the last word and of the last two words before it."""
    words = [m.span() for m in WORD.finditer(text, 0, max(starts, default=0))]
    firsts = [a for a, _ in words]
    digests: dict[int, tuple[int, hashlib.blake2b]] = {}

    def word(i: int, end: int) -> str:
        start = words[i][0]
        if end - start <= LONG:
            return text[start:end]
        done, digest = digests.get(i) or (start, hashlib.blake2b())
        digest.update(_lower(text[done:end]))
        digests[i] = end, digest
        return digest.hexdigest()

    before = {}
    for start in sorted(set(starts)):
        last = bisect_left(firsts, start) - 1
        before[start] = " ".join(word(i, min(words[i][1], start)) for i in range(max(0, last - 1), last + 1))
    hashes, counts = word_hashes([before[s] for s in starts])
    return [_contexts(hashes[a:b])[-1].view(np.int64).tolist() if b > a else [] for a, b in zip(*spans(counts))]


def _lower(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass").lower()


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """For each word, the hashes of the pattern that it ends and of the one with the word before it."""
    single = mix(hashes + np.uint64(1))
    double = mix(np.concatenate([[np.uint64(0)], hashes[:-1]]) + single)
    return np.stack([single, double], axis=1)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs (doc_id, text)``: ``base`` of a known form, and ``spans`` with what patterns add.

    Both are arrays of kind, start and end in characters, in the order of
    KINDS, then by start.  A NULL text counts as empty.  NULL ids and repeated
    rows are searched like others; repeated rows give a pattern no more
    support, which counts different values.
    """
    spark = docs.sparkSession
    prepare(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(batches):
            rows = []
            for text in part["text"]:
                base = known(text)
                more = others(text, base)
                every = [*base, *((None, a, b) for a, b in more)]
                finds = [
                    {"kind": kind, "start": a, "end": b, "value": text[a:b], "patterns": own}
                    for (kind, a, b), own in zip(every, patterns(text, [a for _, a, _ in every]) if every else [])
                ]
                rows.append(finds)
            yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64").to_numpy(), "finds": rows})

    path = new_work_dir(spark, "personal-data")
    schema = "doc_id bigint, finds array<struct<kind:string,start:int,end:int,value:string,patterns:array<bigint>>>"
    docs.mapInPandas(search, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = spark.read.schema(f"{schema}, row bigint").parquet(path)
    trusted = _trusted_patterns(found, docs)
    added = (
        found.select("row", F.posexplode("finds").alias("at", "f")).where("f.kind is null").select("row", "at", F.explode("f.patterns").alias("pattern"))
        .join(trusted, "pattern").groupBy("row", "at").agg(F.max(F.struct("score", "slot")).alias("best"))
        .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("at", "best.slot"))).alias("added"))
    )
    kinds = F.array(*map(F.lit, KINDS))
    every = F.transform("finds", lambda f, i: F.struct(
        F.array_position(kinds, F.coalesce(f["kind"], F.try_element_at("added", i))).cast("int").alias("place"), f["start"].alias("start"), f["end"].alias("end")))
    spans_found = F.transform(F.array_sort(F.filter(every, lambda s: s["place"] > 0)), lambda s: F.struct(
        F.get(kinds, s["place"] - 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    base = F.transform(F.filter("finds", lambda f: f["kind"].isNotNull()), lambda f: F.struct(f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))
    return found.join(added, "row", "left").select("doc_id", base.alias("base"), spans_found.alias("spans"))


def _trusted_patterns(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Patterns with high confidence, as ``(pattern, slot, score)``: the kind of what follows, and how high."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "pattern-values")
    found.select(F.explode("finds").alias("f")).select(F.explode("f.patterns").alias("pattern"), F.xxhash64("f.value").alias("value"), "f.kind") \
        .groupBy("pattern", "value", "kind").agg(F.count(F.lit(1)).alias("times")).write.parquet(path)
    links = spark.read.parquet(path)
    seeded = stored(
        links.where("kind is not null").groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("seeds")).where(F.col("seeds") >= SUPPORT)
        .groupBy("pattern").agg(F.max(F.struct("seeds", "kind")).alias("best")).select("pattern", F.col("best.kind").alias("slot")),
        "seeded-patterns",
    )
    if seeded.isEmpty():
        return seeded.withColumn("score", F.lit(0.0))

    # How often the words of a pattern occur at all, over all texts.  The table has a fixed size; what it lets through in error, the join drops.
    table = np.zeros(FILTER, bool)
    table[seeded.select(F.pmod("pattern", F.lit(FILTER)).alias("place")).distinct().toPandas()["place"].to_numpy(np.int64)] = True
    wanted = spark.sparkContext.broadcast(table)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in text_slices(batches):
            hashes, counts = word_hashes(LONG_WORD.sub(lambda m: hashlib.blake2b(_lower(m.group())).hexdigest(), t) for t in part["text"])
            if not len(hashes):
                continue
            here = _contexts(hashes).view(np.int64)
            here[spans(counts)[0][counts > 0], 1] = _contexts(hashes[:1] * 0)[0, 1].view(np.int64)  # no word before a text's first
            here = here.ravel()
            keys, times = np.unique(here[wanted.value[here & (FILTER - 1)]], return_counts=True)
            yield pd.DataFrame({"pattern": keys, "all": times})

    seen = docs.select("text").mapInPandas(count, "pattern bigint, all bigint").groupBy("pattern").agg(F.sum("all").alias("all"))
    slots = seen.join(seeded, "pattern")
    links = links.join(slots, "pattern").withColumn("trust", F.when(F.col("kind") == F.col("slot"), 1.0).otherwise(0.0)).checkpoint()
    for _ in range(ROUNDS):
        scores = links.groupBy("pattern", "slot").agg((F.avg("trust") * F.least(F.lit(1.0), F.sum("times") / F.max("all"))).alias("score"))
        values = links.join(scores, ["pattern", "slot"]).groupBy("value", "slot").agg(F.max("score").alias("score"))
        links = links.join(values, ["value", "slot"]).withColumn("trust", F.when(F.col("kind").isNull(), F.col("score")).otherwise(F.col("trust"))).drop("score")
    return scores.where(F.col("score") >= CONFIDENCE)


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    joined = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(read_table(spark, folder, "documents")).select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))

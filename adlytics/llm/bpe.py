"""Byte-level BPE encoding by speculation, and decoding.

Each distinct word is first cut greedily into the longest known tokens.  Such a
cut is the BPE result exactly if every two adjacent tokens are compatible, that
is, if merging their joint bytes gives the same two tokens.  All adjacent pairs
are tested at once with array operations; only words with a failing pair are
merged step by step.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adlytics.llm.tokens import prepare, text_slices
from adlytics.tables import read_table

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for text in Latin letters, for which the faster module will do.
LATIN = "A-Za-zªµºÀ-ÖØ-öø-ʯ"
LATIN_NUMBERS = "0-9²³¹¼-¾"
LATIN_WORDS = re.compile(rf" ?[{LATIN}]+|'(?:s|t|re|ve|m|ll|d)| ?[{LATIN_NUMBERS}]+| ?[^\s{LATIN}{LATIN_NUMBERS}]+|\s+(?!\S)|\s+")
NOT_LATIN = regex.compile(r"[^\x00-\x1b\x20-ʯ]")
# Beyond these scripts, libraries differ in which new characters they count as letters.
OTHER_SCRIPTS = regex.compile(r"[^\x00-ԯ]")
NEVER = np.int64(1) << 40
CACHED_WORDS = 100_000
MATRIX_WIDTH = 32  # bytes of a word that is merged together with others


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Coder:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer file."""

    def __init__(self, file_text: str):
        spec = json.loads(file_text)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("only byte-level BPE tokenizer files without a normalizer are supported")
        letters = byte_letters()
        vocabulary = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        size = max(vocabulary.values(), default=0) + 1
        self.byte_ids = [vocabulary[bytes([b])] for b in range(256)]
        self.rank = np.full(size, -1, np.int64)  # of the merge that makes a token; -1: a single byte
        self.parts = np.zeros((size, 2), np.int64)
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        by_letters = spec["model"]["vocab"]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made = by_letters[left + right]
            pair = by_letters[left], by_letters[right]
            self.merges[pair] = rank, made
            if self.rank[made] < 0:
                self.rank[made], self.parts[made] = rank, pair
        keys = np.array([a << 32 | b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.pair_keys = np.append(keys[order], NEVER << 20)
        self.pair_ranks = np.append(np.array([r for r, _ in self.merges.values()], np.int64)[order], NEVER)
        self.pair_made = np.append(np.array([m for _, m in self.merges.values()], np.int64)[order], 0)
        self.bytes_of = {i: token for token, i in vocabulary.items()}
        # A token that merging never produces from its own bytes must not be proposed.
        self.known = {token: i for token, i in vocabulary.items() if self.merge(token) == [i]}
        self.longest: dict[bytes, int] = {}  # by their first three bytes
        for token in self.known:
            if len(token) > 2:
                self.longest[token[:3]] = max(self.longest.get(token[:3], 0), len(token))
        self.special = {}
        for token in spec.get("added_tokens") or []:
            if token.get("single_word") or token.get("lstrip") or token.get("rstrip"):
                raise ValueError("added tokens that take up surrounding text are not supported")
            self.special[token["content"]] = token["id"]
            self.bytes_of[token["id"]] = token["content"].encode()
        names = sorted(self.special, key=len, reverse=True)
        self.special_names = regex.compile("|".join(map(regex.escape, names))) if names else None
        self.cache: dict[str | int, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the pair of lowest rank, the leftmost one first."""
        ids = [self.byte_ids[b] for b in word]
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        queue = [(self.merges[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        heapq.heapify(queue)
        while queue:
            _, i, left, right = heapq.heappop(queue)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j] = self.merges[left, right][1], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (pair := (ids[a], ids[b])) in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], a, *pair))
        return [i for i in ids if i >= 0]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair's merge, or NEVER, and the token it makes."""
        keys = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER), self.pair_made[at]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """As ``merge`` for many words at once: in each round, every short word has one merge."""
        short = np.array([i for i, w in enumerate(words) if len(w) <= MATRIX_WIDTH], np.int64)
        result: list[list[int]] = [[] if len(w) <= MATRIX_WIDTH else self.merge(w) for w in words]
        width = max([2, *(len(words[i]) for i in short)]) + 1
        raw = np.frombuffer(b"".join(words[i].ljust(width, b"\0") for i in short), np.uint8).reshape(-1, width)
        columns = np.arange(width)
        filled = columns < np.array([len(words[i]) for i in short], np.int64)[:, None]
        ids = np.where(filled, np.array(self.byte_ids, np.int64)[raw], -1)
        ranks = np.full(ids.shape, NEVER)
        ranks[:, :-1] = self._look_up(ids[:, :-1], ids[:, 1:])[0]
        while len(short):
            best = ranks.argmin(axis=1)
            rows = np.arange(len(short))
            done = ranks[rows, best] == NEVER
            for i, own in zip(short[done].tolist(), ids[done].tolist()):
                result[i] = own[: own.index(-1)]
            short, ids, ranks, best = short[~done], ids[~done], ranks[~done], best[~done]
            rows = rows[: len(short)]
            made = self._look_up(ids[rows, best], ids[rows, best + 1])[1]
            source = np.minimum(columns + (columns > best[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ids[rows, best] = made
            ranks[rows, best] = self._look_up(made, ids[rows, best + 1])[0]
            before = np.flatnonzero(best > 0)
            ranks[before, best[before] - 1] = self._look_up(ids[before, best[before] - 1], made[before])[0]
        return result

    def propose(self, word: bytes) -> list[int]:
        """The longest known token at each position, from left to right."""
        known, longest, ids, start = self.known, self.longest, [], 0
        while start < len(word):
            end = min(len(word), start + longest.get(word[start: start + 3], 2))
            while end > start + 1 and word[start:end] not in known:
                end -= 1
            ids.append(known[word[start:end]])
            start = end
        return ids

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens stays as it is when its joint bytes are merged.

        Goes back in time from the finished tokens, undoing the later made of
        the two pieces that meet at the border.  The pair fails if two pieces
        that met there would have merged before either was taken up elsewhere.
        """
        fine = np.ones(len(left), bool)
        rows = np.arange(len(left))
        left, right = left.copy(), right.copy()
        left_until, right_until = np.full(len(left), NEVER), np.full(len(left), NEVER)
        while len(rows):
            keys = left << 32 | right
            at = np.searchsorted(self.pair_keys, keys)
            merged = np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)
            # Of equal merges the left one comes first.
            clash = (merged < left_until) & (merged <= right_until) & (merged < NEVER)
            fine[rows[clash]] = False
            left_rank, right_rank = self.rank[left], self.rank[right]
            go_left = left_rank > right_rank
            left_until = np.where(go_left, left_rank, left_until)
            right_until = np.where(go_left, right_until, right_rank)
            more = ~clash & (np.maximum(left_rank, right_rank) >= 0)
            left = np.where(go_left, self.parts[left, 1], left)[more]
            right = np.where(go_left, right, self.parts[right, 0])[more]
            rows, left_until, right_until = rows[more], left_until[more], right_until[more]
        return fine

    def _encode_words(self, words: list[str]) -> None:
        """Adds the tokens of new words to the cache."""
        raw = [w.encode("utf-8") for w in words]
        proposals = [self.propose(w) for w in raw]
        flat = np.array([i for ids in proposals for i in ids], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(ids) for ids in proposals])
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] << 32 | flat[inside + 1], return_inverse=True)
        wrong = ~self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        failed = np.unique(owner[inside[wrong]]).tolist()
        for i, ids in zip(failed, self.merge_all([raw[i] for i in failed])):
            proposals[i] = ids
        joined = np.array([i for ids in proposals for i in ids], "<u4").tobytes()
        end = 0
        for word, ids in zip(words, proposals):
            self.cache[word] = joined[end: (end := end + 4 * len(ids))]

    def words(self, text: str) -> list[str | int]:
        """The text cut into words; an added token in it comes as its id."""
        if self.special_names and (found := self.special_names.search(text)):
            name = found.group()
            return [*self.words(text[: found.start()]), self.special[name], *self.words_after(text, found.end())]
        if not NOT_LATIN.search(text):
            return LATIN_WORDS.findall(text)
        if OTHER_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in _splitter().pre_tokenize_str(text)]
        return WORDS.findall(text)

    def words_after(self, text: str, start: int) -> list[str | int]:
        """As ``words`` for the rest of a text, without recursion over many added tokens."""
        found: list[str | int] = []
        for match in self.special_names.finditer(text, start):
            found += self.words(text[start: match.start()])
            found.append(self.special[match.group()])
            start = match.end()
        return found + self.words(text[start:])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The token ids of each text, as unsigned 32-bit little-endian numbers."""
        per_text = [self.words(text) for text in texts]
        every = set().union(*per_text)
        new = [w for w in every if w not in self.cache]
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache.clear()
            new = list(every)
        self.cache.update((w, w.to_bytes(4, "little")) for w in new if isinstance(w, int))
        self._encode_words([w for w in new if isinstance(w, str)])
        return [b"".join(map(self.cache.__getitem__, words)) for words in per_text]


@functools.lru_cache(maxsize=2)
def token_table(file_text: str) -> np.ndarray:
    """The bytes of each token of a tokenizer file."""
    spec, letters = json.loads(file_text), byte_letters()
    tokens = {i: bytes(letters[c] for c in token) for token, i in spec["model"]["vocab"].items()}
    tokens |= {token["id"]: token["content"].encode() for token in spec.get("added_tokens") or []}
    table = np.zeros(max(tokens) + 1, object)
    for i, token in tokens.items():
        table[i] = token
    return table


def decode_ids(table: np.ndarray, ids: bytes) -> str:
    """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
    return b"".join(table[np.frombuffer(ids, "<u4")].tolist()).decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def _splitter():
    from tokenizers import pre_tokenizers

    return pre_tokenizers.ByteLevel(add_prefix_space=False)


@functools.lru_cache(maxsize=2)
def coder(file_text: str) -> Coder:
    """One coder for each tokenizer file and Python process."""
    return Coder(file_text)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_column(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """``text`` as token ids: unsigned 32-bit little-endian numbers in one binary value.

    ``tokenizer`` is the content of a tokenizer file.  A NULL or empty text has
    no tokens.  Added tokens found in a text become their own ids.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    @pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = coder(shared.value)
        for texts in batches:
            parts = text_slices([texts.to_frame("text")], max_chars=1 << 18)
            yield pd.Series([ids for part in parts for ids in own.encode(part["text"])], dtype=object)

    return encode.asNondeterministic()(text)


def decode_column(spark: SparkSession, token_ids: Column, tokenizer: str) -> Column:
    """The texts of token ids made by ``encode_column``; NULL gives an empty text."""
    prepare(spark)
    shared = spark.sparkContext.broadcast(tokenizer)

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = token_table(shared.value)
        for ids in batches:
            yield pd.Series([decode_ids(table, x or b"") for x in ids], dtype=object)

    return decode.asNondeterministic()(token_ids)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` (see ``encode_column``) and ``n_tokens``; columns of those names are replaced."""
    ids = encode_column(docs.sparkSession, F.col("text").cast("string"), tokenizer)
    return docs.withColumn("token_ids", ids).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


def encode_documents_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Each document's number of tokens and digests of its token ids and of the text they decode to.

    The tokenizer file defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    tokenizer = read_tokenizer(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select("doc_id", "n_tokens", "token_ids", decode_column(spark, F.col("token_ids"), tokenizer).alias("decoded")).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256")
    )

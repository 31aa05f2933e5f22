"""Fill-in-the-middle training text, put together by a secondary sort.

A document is cut at two random places, and its middle moves to the end, so that
a model learns to write what belongs between two given parts.  Documents travel
in short pieces, keyed by document and place in the output.  Spark sorts the
pieces of a partition by that key, so a task sees each output from front to
back and never has to hold one as a whole.  To get the original text back, the
pieces are sorted once more, by their place in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.llm.tokens import prepare
from adlytics.tables import read_table

PIECE = 1 << 15  # characters of a piece
SLICE = 1 << 20  # characters whose units are counted at a time
PARTITION_BYTES = 1 << 27  # text that is sorted in a task, if documents are no longer than that
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order in which each form writes the marked parts.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
MARK = re.compile("<[PSM]>")
PLAIN_PERCENT = 10
SPM_PERCENT = 20
ABOUT = "n bigint, form string, prefix_chars bigint, middle_chars bigint"


def _unit_starts(text: str) -> Iterator[np.ndarray]:
    """Where units start, slice by slice.  A unit is a run of A-Z and a-z, or any other character."""
    before = False
    for at in range(0, len(text), SLICE):
        lower = np.frombuffer(text[at: at + SLICE].encode("utf-32-le", "surrogatepass"), np.uint32) | 32
        letter = (lower >= 97) & (lower <= 122)
        yield at + np.flatnonzero(~(letter & np.concatenate([[before], letter[:-1]])))
        before = bool(letter[-1])


def count_units(text: str) -> int:
    return sum(len(starts) for starts in _unit_starts(text))


def unit_offset(text: str, unit: int) -> int:
    """The character at which the unit of this number (from 0) starts; the end of the text if there is none."""
    for starts in _unit_starts(text):
        if unit < len(starts):
            return int(starts[unit])
        unit -= len(starts)
    return len(text)


def arrange(doc_id: int | None, text: str) -> tuple[tuple, list[tuple[str, int, int]]]:
    """How a document is written: its ``ABOUT`` values, and its parts as mark, start and end.

    Everything is decided by a hash of the id, so a document always gets the same form.
    """
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[i: i + 8], 16) for i in range(0, 32, 8))
    n = count_units(text)
    if not text or plain % 100 >= 100 - PLAIN_PERCENT or MARK.search(text):
        return (n, "plain", None, None), [("", 0, len(text))]
    start, end = (unit_offset(text, unit) for unit in sorted((first % (n + 1), second % (n + 1))))
    form = "spm" if order % 100 < SPM_PERCENT else "psm"
    parts = {PREFIX: (0, start), MIDDLE: (start, end), SUFFIX: (end, len(text))}
    return (n, form, start, end - start), [(mark, *parts[mark]) for mark in FORMS[form]]


def _pieces(rows: Iterable) -> Iterator[tuple]:
    """Each document's output in pieces, keyed by (document, place in the output)."""
    for doc_id, text_hash, text in rows:
        about, parts = arrange(doc_id, text)
        place = 0
        for mark, start, end in parts:
            for at in range(start, max(end, start + 1), PIECE):
                piece = (mark if at == start else "") + text[at: min(at + PIECE, end)]
                yield ((doc_id is None, doc_id or 0, text_hash), place), (piece, about if place == 0 else None)
                place += 1


def by_document(key: tuple) -> int:
    """The partition of a piece, before the modulus: all pieces of a document meet."""
    return key[0][2]


def _documents(pieces: Iterable) -> Iterator[tuple]:
    """Sorted pieces by document, as (document, copies of the row, pieces).

    Equal rows have equal keys, so their pieces come side by side; one of each is passed on.
    """
    for document, own in groupby(pieces, lambda piece: piece[0][0]):
        places = groupby(own, lambda piece: piece[0][1])
        first = list(next(places)[1])
        yield document, len(first), _one_each(first[0][1], places)


def _one_each(first: tuple, places: Iterable) -> Iterator[tuple]:
    yield first
    for _, same in places:
        yield next(same)[1]


def _sorted_pieces(pieces: RDD, partitions: int) -> RDD:
    return pieces.repartitionAndSortWithinPartitions(partitions, by_document)


def _written(docs: DataFrame) -> tuple[RDD, int]:
    """The pieces of all outputs in order, and the number of partitions, which grows with the texts."""
    spark = docs.sparkSession
    prepare(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)
    rows = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text"), text).rdd
    return _sorted_pieces(rows.mapPartitions(_pieces), partitions), partitions


def fill_in_middle(docs: DataFrame, max_chars: int = 1 << 24) -> DataFrame:
    """``docs (doc_id, text)`` as fill-in-the-middle text.

    Returns ``doc_id``, ``n`` (units of the text), ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars``, ``middle_chars``, ``part`` and ``text``.  An output of more than
    about ``max_chars`` characters comes in several rows, numbered by ``part`` from 0.

    A NULL text counts as empty.  Empty texts, and texts that hold a mark, stay
    plain.  Each of several equal rows has an output; a NULL ``doc_id`` is
    treated as an id of its own.  Other columns are ignored.
    """
    def texts(pieces: Iterable) -> Iterator[tuple]:
        for (missing, doc_id, _), copies, own in _documents(pieces):
            about, part, held, size = None, 0, [], 0
            for piece, first in own:
                about = about or first
                if held and size + len(piece) > max_chars:
                    yield from [(None if missing else doc_id, *about, part, "".join(held))] * copies
                    part, held, size = part + 1, [], 0
                held.append(piece)
                size += len(piece)
            yield from [(None if missing else doc_id, *about, part, "".join(held))] * copies

    written, _ = _written(docs)
    return docs.sparkSession.createDataFrame(written.mapPartitions(texts), f"doc_id bigint, {ABOUT}, part int, text string", verifySchema=False)


def original_order(pieces: Iterable[str], form: str) -> Iterator[tuple[int, str]]:
    """An output's text without marks, each piece with the number of its part in the original: 0, 1 or 2.

    Only the output and its form are used.  A mark may lie across two pieces.
    """
    if form == "plain":
        yield from ((0, piece) for piece in pieces)
        return
    part, held = 0, ""
    for piece in pieces:
        held += piece
        while found := MARK.search(held):
            if found.start():
                yield part, held[: found.start()]
            part, held = (PREFIX, MIDDLE, SUFFIX).index(found.group()), held[found.end():]
        cut = len(held) - (held[-2:].find("<") >= 0) * 2
        if cut > 0:
            yield part, held[:cut]
            held = held[cut:]
    if held:
        yield part, held


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """What ``fill_in_middle`` writes, as digests, with a digest of the text restored from it.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``,
    ``output_sha256`` and ``restored_sha256``.  The second sort finds all pieces
    of a document in its partition already, so they are shuffled once.
    """
    def outputs(pieces: Iterable) -> Iterator[tuple]:
        for document, copies, own in _documents(pieces):
            digest = hashlib.sha256()
            piece, about = next(own)

            def read(piece: str = piece) -> Iterator[str]:
                digest.update(piece.encode("utf-8", "surrogatepass"))
                yield piece
                for piece, _ in own:
                    digest.update(piece.encode("utf-8", "surrogatepass"))
                    yield piece

            for place, (part, text) in enumerate(original_order(read(), about[1])):
                yield (document, (part, place)), text
            yield (document, (-1, 0)), (copies, (*about, digest.hexdigest()))

    def restored(pieces: Iterable) -> Iterator[tuple]:
        for (missing, doc_id, _), own in groupby(pieces, lambda piece: piece[0][0]):
            copies, about = next(own)[1]
            digest = hashlib.sha256()
            for _, text in own:
                digest.update(text.encode("utf-8", "surrogatepass"))
            yield from [(None if missing else doc_id, *about, digest.hexdigest())] * copies

    written, partitions = _written(docs)
    again = _sorted_pieces(written.mapPartitions(outputs, preservesPartitioning=True), partitions)
    schema = f"doc_id bigint, {ABOUT}, output_sha256 string, restored_sha256 string"
    return docs.sparkSession.createDataFrame(again.mapPartitions(restored), schema, verifySchema=False)


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is written for infilling, with digests of the output and of the restored text."""
    return fill_in_middle_digests(read_table(spark, folder, "documents"))

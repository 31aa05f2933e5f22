"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, put in order from the rarest to the most common.
Two sets that are similar enough share one of their first few words, so only
lines that share such a word are compared, and only if their sizes, the places
of that word and a bitmap of all words allow the similarity.  What remains is
verified on the full sets.

Equal lines are merged, and what is kept of each is its first place, its rarest
words and a bitmap.  Word sets take about as much room as the texts, so they are
never stored: those of the few lines in a possible pair are built again.
Words stand for their 32-bit hashes, under which two lines of 50 words
share a word too many once in about two million comparisons.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlytics.llm.tokens import stored
from adlytics.tables import read_table

RARITY_BITS = 18  # words are counted in this many (as a power of 2) groups
RAREST = 3  # words of a line that are looked at first
SLOTS = 1 << 21  # of the tables that tell which lines a small table may hold, 32 MB of numbers at most
LEFT_OUT = 4  # of a line's first words, at most so many are left out of its maps


def word_set(line: Column) -> Column:
    """32-bit hashes of a line's distinct words, which are separated by spaces."""
    return F.array_distinct(F.transform(F.array_remove(F.split(line, " "), ""), lambda w: F.hash(w)))


def _group(word: Column) -> Column:
    return word.bitwiseAND((1 << RARITY_BITS) - 1)


def _rarity(docs: DataFrame) -> Column:
    """For each group of words, a number that grows with how often the texts of ``docs`` hold one of them.

    The numbers are multiples of 2^33, so a word's 32-bit hash can be added to them.  The array has a fixed size, whatever the number of words.
    """
    words = docs.select(F.explode(F.split(F.translate("text", "\n", " "), " ")).alias("w"))
    counts = (
        words.groupBy(_group(F.hash("w")).alias("group"))
        .agg(F.least(F.lit(127), F.floor(F.log2(F.count(F.lit(1))) * 4)).cast("int").alias("level"))
    )
    table = [0] * (1 << RARITY_BITS)
    for group, level in counts.collect():
        table[group] = level << 33
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<bigint>")  # a constant: Spark evaluates it once


def _bitmap(flips: Callable[[Column], Column]) -> Column:
    """A 64-bit map of ``words``, in which each word flips the bit that its last six bits name, if ``flips`` is 1 and not 0."""
    return F.aggregate("words", F.lit(0).cast("bigint"), lambda found, w: found.bitwiseXOR(F.call_function("shiftleft", flips(w), w)))


def _shorter_maps(column: str, flips: Callable[[Column], Column]) -> Column:
    """A map made by ``_bitmap``, then the same without the first of ``first_words``, the first two and so on, up to LEFT_OUT."""
    maps = [F.col(column)]
    for k in range(LEFT_OUT):
        word = F.get("first_words", F.lit(k))
        maps.append(maps[-1].bitwiseXOR(F.call_function("shiftleft", flips(word), word.bitwiseAND(63).cast("int"))))
    return F.array(*maps)


def _needed(size: Column, percent: int) -> Column:
    """The smallest overlap with which a set of this size can reach the similarity."""
    return F.ceil(size * percent / 100)


def _lines(docs: DataFrame) -> DataFrame:
    """One row a line, with its document's hash but not its text; equal lines have the same ``id``."""
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    return cut.select("doc_id", "text_hash", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("line_no", "line")).withColumn("id", F.xxhash64("line"))


def _may_hold(lines: DataFrame, table: DataFrame, how: str = "left_semi") -> DataFrame:
    """Lines whose ``id`` may be in a small table (``left_semi``), or the others (``left_anti``), without a shuffle.

    Every task gets a table of fixed size at most; a join must drop what it lets through.
    """
    slot = F.pmod("id", F.lit(SLOTS)).alias("slot")
    return lines.withColumn("slot", slot).join(F.broadcast(table.select(slot).distinct()), "slot", how).drop("slot")


def repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """Which lines of ``docs (doc_id, text)`` have an earlier match, as ``(doc_id, text_hash, repeated)``.

    A line matches another if the Jaccard similarity of their word sets is
    ``percent`` or more.  Earlier means a smaller ``doc_id`` (NULL comes first),
    then a smaller line number, then, for documents that share an id, a smaller
    hash of the line and of the text.  Lines with fewer than ``min_words`` distinct words
    match nothing.  ``repeated`` has a boolean for each line of the text; documents that
    lose no line have no row.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    place = F.struct("doc_id", "line_no", "text_hash")
    levels = _rarity(docs)
    # A word's hash below its level: the order of the numbers is that of rarity.
    by_rarity = F.sort_array(F.transform("words", lambda w: F.get(levels, _group(w)) + w))
    size = F.size("words")
    # Two maps that together are one of 128 bits: two sets differ in at least as many words as those maps in bits.
    flips = {"whole": lambda w: F.lit(1).cast("bigint"), "half": lambda w: F.shiftright(w, 6).bitwiseAND(1).cast("bigint")}
    ready = stored(
        _lines(docs).select("id", place.alias("place"), word_set(F.col("line")).alias("words"))
        .select("id", "place", size.cast("int").alias("size"), *(_bitmap(f).alias(c) for c, f in flips.items()),
                F.slice(by_rarity, F.lit(1), (size - _needed(size, percent) + 1).cast("int")).alias("first_words"))
        .groupBy("id").agg(F.min("place").alias("place"), (F.count(F.lit(1)) > 1).alias("several"), *(F.first(c).alias(c) for c in ("size", "whole", "half", "first_words")))
        .where(F.col("size") >= min_words),  # here, as Spark would build the sets twice if this came first
        "lines",
    )

    def close(size_a: Column, size_b: Column, at_a: Column, at_b: Column, left_out: Column | int = 0) -> Column:
        """Whether sizes, the places of the shared word and the bitmaps allow the similarity.

        It needs an overlap of ``percent / (100 + percent)`` of both sizes together;
        there is no division, as this runs for every two lines that share a word.
        ``left_out`` counts words that only one of the lines has and that the maps leave out.
        """
        total = size_a + size_b
        whole, half = (F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in ("whole", "half"))
        differ = F.bit_count(half) + F.bit_count(whole.bitwiseXOR(half)) + left_out
        return (F.least(size_a - at_a, size_b - at_b) * (100 + percent) >= total * percent) & ((total - differ) * (100 + percent) >= 2 * percent * total)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The later line of each pair that matches on all words."""
        pairs = stored(pairs.distinct(), "line-pairs")
        full = _may_hold(_lines(docs), pairs.select(F.explode(F.array("x", "y")).alias("id"))) \
            .select("id", F.struct("doc_id", "line_no", "id").alias("place"), word_set(F.col("line")).alias("words")) \
            .groupBy("id").agg(F.min("place").alias("place"), F.first("words").alias("words"))
        common = F.size(F.array_intersect("a.words", "b.words"))
        return pairs.join(full.alias("a"), F.col("x") == F.col("a.id")).join(full.alias("b"), F.col("y") == F.col("b.id")) \
            .where(100 * common >= percent * (F.size("a.words") + F.size("b.words") - common)) \
            .select(F.greatest("a.place", "b.place").getField("id").alias("id")).distinct()

    # First each line is compared with the earliest ones that share one of its rarest
    # words; that settles nearly all of a large group of similar lines in linear work.
    in_order = Window.partitionBy("word").orderBy("doc_id", "line_no", "id")
    rarest = ready.select("place.doc_id", "place.line_no", "id", "size", "whole", "half", F.posexplode(F.slice("first_words", 1, RAREST)).alias("at", "word"))
    line = F.struct("id", "size", "whole", "half", "at")
    first = rarest.select(line.alias("b"), F.first(line).over(in_order).alias("a")).where("a.id != b.id") \
        .where(close(*(F.col(c) for c in ("a.size", "b.size", "a.at", "b.at"))))
    later = stored(confirmed(first.select(F.least("a.id", "b.id").alias("x"), F.greatest("a.id", "b.id").alias("y"))), "line-matches")

    # The others are compared with all lines of earlier documents and of their own.  Both sides of the join
    # are the same rows, dealt once, with size, place and whether the line is settled in one number.
    # Two lines need to meet only at the first word they share.  All words before it differ, so
    # they are counted and left out of the maps; that drops most meetings at later words.
    settled = _may_hold(ready, later, "left_anti").withColumn("settled", F.lit(0)) \
        .unionByName(_may_hold(ready, later).join(later.withColumn("settled", F.lit(1)), "id", "left"))
    about = F.shiftleft(F.col("size").cast("bigint"), 32) + F.col("at") * 2 + F.coalesce("settled", F.lit(0))
    dealt = settled.select("id", "place", "size", "settled", "first_words", *(_shorter_maps(c, f).alias(c) for c, f in flips.items())) \
        .select("*", F.posexplode("first_words").alias("at", "word")) \
        .select(F.col("word").bitwiseAND(0xFFFFFFFF).alias("word"), "id", F.coalesce("place.doc_id", F.lit(-(1 << 63))).alias("doc_id"),
                *(F.get(c, F.least("at", F.lit(LEFT_OUT))).alias(c) for c in flips), about.alias("about")) \
        .repartition("word")
    sizes = [F.shiftright(f"{side}.about", 32) for side in "ab"]
    places = [F.shiftright(F.col(f"{side}.about").bitwiseAND(0xFFFFFFFF), 1) for side in "ab"]
    left_out = F.least(places[0], F.lit(LEFT_OUT)) + F.least(places[1], F.lit(LEFT_OUT))
    is_open = (F.col("b.about") + F.col("a.about") * 0).bitwiseAND(1) == 0  # names both sides, so that the rows are dealt with no filter
    pairs = dealt.alias("a").join(dealt.alias("b"), "word") \
        .where((F.col("a.doc_id") <= F.col("b.doc_id")) & close(*sizes, *places, left_out) & is_open & (F.col("a.id") != F.col("b.id")))
    more = stored(confirmed(pairs.select(F.least("a.id", "b.id").alias("x"), F.greatest("a.id", "b.id").alias("y"))), "line-matches")

    # Lines that occur once and match nothing stay, so only the others are looked up.
    matched = later.unionByName(more).distinct().withColumn("matched", F.lit(True))
    firsts = stored(ready.where("several").select("id", F.col("place").alias("first")).join(matched, "id", "full"), "line-firsts")
    gone = (
        _may_hold(_lines(docs), firsts).select("id", "doc_id", "text_hash", "line_no", "n_lines").join(firsts, "id")
        .where(F.col("matched").isNotNull() | (place != F.col("first")))
        .groupBy("doc_id", "text_hash").agg(F.collect_set("line_no").alias("gone"), F.first("n_lines").alias("n_lines"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), "gone")
    marks = F.concat(
        F.transform(kept, lambda i: F.struct(i.alias("line_no"), F.lit(False).alias("repeated"))),
        F.transform("gone", lambda i: F.struct(i.alias("line_no"), F.lit(True).alias("repeated"))),
    )
    return gone.select("doc_id", "text_hash", F.sort_array(marks)["repeated"].alias("repeated"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80, min_words: int = 1) -> DataFrame:
    """``docs`` with every line removed from ``text`` that matches an earlier one (see ``repeated_lines``).

    All documents and other columns stay; a text that loses all its lines
    becomes empty, and a NULL text stays NULL.  Equal rows are treated alike.
    """
    found = stored(repeated_lines(docs, percent, min_words).select(F.col("doc_id").alias("_d"), F.col("text_hash").alias("_t"), F.col("repeated").alias("_repeated")), "repeated-lines")
    # Texts that lose nothing are not shuffled, but for the few that share a slot with one that does.
    slots = F.broadcast(found.select(F.pmod("_t", F.lit(SLOTS)).alias("_slot")).distinct())
    tagged = docs.withColumn("_slot", F.pmod(F.xxhash64("text"), F.lit(SLOTS)))
    rest = F.array_join(F.zip_with(F.split("text", "\n"), "_repeated", lambda line, repeated: F.when(~repeated, line)), "\n")  # leaves out NULLs
    same = F.col("doc_id").cast("bigint").eqNullSafe(F.col("_d")) & (F.xxhash64("text") == F.col("_t"))
    changed = tagged.join(slots, "_slot", "left_semi").join(found, same, "left").withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(rest))
    return tagged.join(slots, "_slot", "left_anti").select(*docs.columns).unionByName(changed.select(*docs.columns))


def drop_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that nearly repeat a line of an earlier document."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))

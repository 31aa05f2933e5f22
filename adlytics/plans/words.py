"""Jobs over text lines (``path``, ``line_no``, ``line``).

Words are the tokens of a line split on the single space character: tabs and
punctuation stay inside words, trailing empty tokens are dropped and other
empty tokens count as the empty word.  Words compare exactly, case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.functions.text import first_char, split_tokens
from adlytics.operators.keyed import zip_by_position
from adlytics.plans.sqlparts import duck_split
from adlytics.tables import read_table


def split_lines(text: DataFrame) -> DataFrame:
    """Each line with its tokens."""
    return text.select("path", "line_no", split_tokens(F.col("line"), " ").alias("tokens"))


def words(text: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per word occurrence."""
    return text.select(*(keep or []), F.explode(split_tokens(F.col("line"), " ")).alias("word"))


def word_count(text: DataFrame) -> DataFrame:
    """Occurrences per distinct word; map-side combining absorbs frequent words."""
    return words(text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_frequency_map(text: DataFrame) -> DataFrame:
    """Per file, a map from each of its words to its count in the file.

    Counts are combined per (path, word) first, so a file's map is built from
    one row per distinct word of that file.
    """
    per_word = words(text, ["path"]).groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_word.groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("freq")
    )


def word_relevance(text: DataFrame) -> DataFrame:
    """Per file and word: its count, the number of files that hold it, and how characteristic it is of the file.

    The score is the count times the logarithm of all files over those with the word.
    """
    counts = words(text, ["path"]).groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    files = text.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    return counts.join(spread, "word").select("path", "word", "count", "files", (F.col("count") * F.ln(files / F.col("files"))).alias("score"))


def group_by_initial(text: DataFrame) -> DataFrame:
    """Per first character: word occurrences and number of distinct words.

    Words are counted per distinct word first; the per-initial totals then sum
    those rows, so no distinct-count aggregate is needed.
    """
    per_word = (
        words(text).where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_word.groupBy(first_char(F.col("word")).alias("initial")).agg(
        F.sum("n").alias("words"), F.count(F.lit(1)).alias("distinct_words")
    )


def whole_files(text: DataFrame) -> DataFrame:
    """One row per file: its lines in line order joined by newlines.

    The content is one value per file by definition, so the largest file must
    fit in one row.  Reading files directly is ``sources.files.read_whole_files``.
    """
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    return text.groupBy("path").agg(F.array_join(ordered.getField("line"), "\n").alias("content"))


def drop_header_lines(text: DataFrame) -> DataFrame:
    """Every line of each file except those equal to the file's first line.

    The header table has one row per file and is joined on the path; a file
    without a line 1 keeps all of its lines.
    """
    headers = text.where(F.col("line_no") == 1).select("path", F.col("line").alias("_header"))
    joined = text.join(headers, "path", "left")
    keep = F.col("_header").isNull() | (F.col("line") != F.col("_header"))
    return joined.where(keep).select("path", "line_no", "line")


def pair_with_reverse(text: DataFrame) -> DataFrame:
    """Pairs the i-th line in file order with the i-th line from the end."""
    order = [F.asc("path"), F.asc("line_no")]
    reverse = [F.desc("path"), F.desc("line_no")]
    return zip_by_position(text.select("path", "line_no", "line"), order,
                           text.select("path", "line_no", "line"), reverse)


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Word counts straight from text files (a file, folder or glob)."""
    return word_count(spark.read.text(path).select(F.col("value").alias("line")))


# ---- runners over a folder of tables ---------------------------------------

def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def split_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its tokens, over ``text_lines``."""
    return split_lines(_text(spark, folder))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per distinct word; map-side combining absorbs frequent words, over ``text_lines``."""
    return word_count(_text(spark, folder))


def word_frequency_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, a map from each of its words to its count in the file, over ``text_lines``."""
    return word_frequency_map(_text(spark, folder))


def word_relevance_job(spark: SparkSession, folder: str) -> DataFrame:
    """How characteristic each word is of each text file, over ``text_lines``."""
    return word_relevance(read_table(spark, folder, "text_lines"))


def group_by_initial_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per first character: word occurrences and number of distinct words, over ``text_lines``."""
    return group_by_initial(_text(spark, folder))


def whole_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: its lines in line order joined by newlines, over ``text_lines``."""
    return whole_files(_text(spark, folder))


def zip_by_position_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs the i-th line in file order with the i-th line from the end, over ``text_lines``."""
    return pair_with_reverse(_text(spark, folder))


def drop_header_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of each file except those equal to the file's first line, over ``text_lines``."""
    return drop_header_lines(_text(spark, folder))


# ---- SQL statements of the results -----------------------------------------

_WORDS_SQL = f"words AS (SELECT path, unnest({duck_split('line', ' ')}) AS word FROM text_lines)"

SPLIT_TOKENS_SQL = f"SELECT path, line_no, {duck_split('line', ' ')} AS tokens FROM text_lines"

WORD_COUNT_SQL = f"WITH {_WORDS_SQL} SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word"

WORD_FREQUENCY_MAP_SQL = f"""WITH {_WORDS_SQL},
per_word AS (SELECT path, word, count(*)::BIGINT AS n FROM words GROUP BY 1, 2)
SELECT path, map_from_entries(list(struct_pack(k := word, v := n))) AS freq FROM per_word GROUP BY path"""

WORD_RELEVANCE_SQL = f"""WITH
w AS (SELECT path, unnest({duck_split('line', ' ')}) AS word FROM text_lines),
c AS (SELECT path, word, count(*)::BIGINT AS count FROM w GROUP BY 1, 2),
f AS (SELECT word, count(*)::BIGINT AS files FROM c GROUP BY 1)
SELECT path, word, count, files, count * ln((SELECT count(DISTINCT path) FROM text_lines) / files) AS score FROM c JOIN f USING (word)"""

GROUP_BY_INITIAL_SQL = f"""WITH {_WORDS_SQL}
SELECT substring(word, 1, 1) AS initial, count(*)::BIGINT AS words,
       count(DISTINCT word)::BIGINT AS distinct_words
FROM words WHERE word <> '' GROUP BY 1"""

WHOLE_FILES_SQL = """
SELECT path, string_agg(line, chr(10) ORDER BY line_no) AS content FROM text_lines GROUP BY path"""

DROP_HEADER_LINES_SQL = """
SELECT t.path, t.line_no, t.line FROM text_lines t
LEFT JOIN (SELECT path, line AS header FROM text_lines WHERE line_no = 1) h ON t.path = h.path
WHERE h.header IS NULL OR t.line <> h.header"""

ZIP_BY_POSITION_SQL = """
WITH a AS (SELECT row_number() OVER (ORDER BY path, line_no) - 1 AS position, * FROM text_lines),
     b AS (SELECT row_number() OVER (ORDER BY path DESC, line_no DESC) - 1 AS position, * FROM text_lines)
SELECT a.position::BIGINT AS position, a.path AS left_path, a.line_no AS left_line_no, a.line AS left_line,
       b.path AS right_path, b.line_no AS right_line_no, b.line AS right_line
FROM a JOIN b ON a.position = b.position"""

"""Dialogues of several parties as training text, from the point of view of each.

For every participant, the dialogue is written out with that speaker's turns as
the assistant's and everyone else as a user with a name.  Masks tell which
characters the assistant wrote, so that only those are learned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlytics.operators.keyed import number_rows
from adlytics.tables import read_table

#: Longer dialogues come in several rows of so many turns, so that none has to fit into one value.
TURNS = 1000


def _plain(value: Column) -> Column:
    """Text that can't be taken for a marker of a turn."""
    return F.replace(F.coalesce(value.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def dialogue_views(turns: DataFrame, speaker: str = "role", instructions: tuple[str, ...] = ("system",)) -> DataFrame:
    """Each dialogue of ``turns (conv_id, turn, <speaker>, text)`` once for every participant.

    A turn reads ``<|assistant|>`` or ``<|user NAME|>``, a line break, the text
    and ``<|end|>`` with a line break.  Speakers named in ``instructions`` take
    no part: they read ``<|NAME|>`` in every view.  Returns ``conv_id``,
    ``part``, ``assistant`` (the participant's name), ``text``, ``masks`` (start
    and end, in characters, of each text by the assistant with its end mark) and ``n_turns``.

    Turns are in the order of ``turn``, then of speaker and text; NULL comes
    first.  A dialogue of more than 1000 turns is cut into stretches of 1000,
    numbered by ``part``; each of them begins with the instructions of the first.
    A NULL text is an empty turn, a NULL speaker is a participant without a name, and the rows with a NULL
    ``conv_id`` are one dialogue.  Repeated rows are repeated turns.  A dialogue
    without participants has no row.  Other columns are ignored.
    """
    turns = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.col(speaker).cast("string").alias("speaker"), _plain(F.col("text")).alias("text"),
    )
    is_instruction = F.coalesce(F.col("speaker").isin(*instructions), F.lit(False))
    # Turns are numbered over all dialogues by a sort that splits long ones over tasks.
    numbered = number_rows(turns, ["conv_id", "turn", "speaker", "text"], "place")
    spans = numbered.groupBy(F.col("conv_id").alias("c")).agg(F.min("place").alias("first"), F.floor((F.count(F.lit(1)) - 1) / TURNS).alias("last_part"))
    placed = numbered.join(spans, F.col("conv_id").eqNullSafe(F.col("c"))).drop("c").withColumn("part", F.floor((F.col("place") - F.col("first")) / TURNS))
    repeated = F.when(is_instruction & (F.col("part") == 0), F.sequence(F.col("part"), F.col("last_part"))).otherwise(F.array("part"))
    turns = placed.select("conv_id", "place", "speaker", "text", F.explode(repeated.cast("array<int>")).alias("part"))

    views = turns.where(~is_instruction).select(F.col("conv_id").alias("c"), F.col("speaker").alias("assistant")).distinct()
    is_own = F.col("speaker").eqNullSafe(F.col("assistant"))
    head = F.when(is_own, F.lit("<|assistant|>\n")).when(is_instruction, F.concat(F.lit("<|"), "speaker", F.lit("|>\n"))) \
        .when(F.col("speaker").isNull(), F.lit("<|user|>\n")).otherwise(F.concat(F.lit("<|user "), _plain(F.col("speaker")), F.lit("|>\n")))
    written = turns.join(views, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id", "part", "assistant",
        F.struct("place", F.concat("text", F.lit("<|end|>\n")).alias("text"), head.alias("head"), is_own.alias("own")).alias("row"),
    )
    grouped = written.groupBy("conv_id", "part", "assistant").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    masks = F.aggregate(
        "rows", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda so_far, row: F.struct(
            (so_far["at"] + F.length(row["head"]) + F.length(row["text"])).alias("at"),
            F.when(row["own"], F.concat(so_far["spans"], F.array(F.struct(
                (so_far["at"] + F.length(row["head"])).alias("start"), (so_far["at"] + F.length(row["head"]) + F.length(row["text"]) - 1).alias("end"),
            )))).otherwise(so_far["spans"]).alias("spans"),
        ),
        lambda so_far: so_far["spans"],
    )
    return grouped.select(
        "conv_id", "part", "assistant", F.array_join(F.transform("rows", lambda row: F.concat(row["head"], row["text"])), "").alias("text"),
        masks.alias("masks"), F.size("rows").alias("n_turns"),
    )


def dialogue_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations, written out from the point of view of each participant."""
    return dialogue_views(read_table(spark, folder, "conversations"))

"""Cleans a folder of documents for training a language model.

The stages run one after the other, each on what the one before it kept:
poor text goes, then lines that repeat earlier lines, near copies of documents
and benchmark text; the rest is encoded as tokens.

    from corpus_pipeline import run
    run(spark, "/data/corpus")

The folder holds the tables ``documents``, ``labels`` and ``benchmark`` as
Parquet.  The tokenizer file is ``byte_bpe_50k.json`` in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adlytics.llm.bpe import encode_documents, read_tokenizer
from adlytics.llm.contamination import remove_benchmark_text
from adlytics.llm.lines import drop_repeated_lines
from adlytics.llm.near_duplicates import keep_one_of_each_group
from adlytics.llm.quality import drop_poor_documents, learn_quality
from adlytics.session import new_work_dir
from adlytics.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model of the labelled ones takes for poor text."""
    return drop_poor_documents(docs, learn_quality(docs, read_table(spark, sf_dir, "labels")))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that nearly repeat a line of an earlier document."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with much benchmark text, and cuts it out of the others."""
    return remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the token ids of each text."""
    return encode_documents(docs, read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("quality", quality),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("benchmark_text", benchmark_text),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; what each one keeps is written below the checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

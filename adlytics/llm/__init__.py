"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames, and a
``*_job(spark, folder)`` runner that applies it to the Parquet tables of a
folder.  Nothing outside this subpackage imports it.
"""

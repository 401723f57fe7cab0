"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames, plus a job
``(spark, base_dir) -> DataFrame`` that applies it to one table of a folder:
``documents``, ``embeddings``, ``pages`` and ``labels`` as Parquet.
"""

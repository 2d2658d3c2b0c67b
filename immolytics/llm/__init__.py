"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``, ...) or pages, as functions of DataFrames, and a job of
``(spark, data_dir)`` that applies it to the whole table.  Null texts count
as empty texts everywhere.
"""

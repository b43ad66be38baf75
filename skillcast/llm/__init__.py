"""Preparing text corpora for language-model training.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), with a general interface, and a
job ``(spark, tables_dir) -> DataFrame`` that applies it to the stored table.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents, as functions of
DataFrames, and a job function of ``(spark, tables_dir)`` that applies it to the
``documents`` table of a folder. ``corpus_pipeline.py`` beside the package
chains five of them.
"""

"""Operators that clean, filter, deduplicate and mix a text corpus for model training.

Each module holds one operator with its own interface and, where it has one, the job
of ``(spark, data_root)`` that applies it to a whole stored table.
"""

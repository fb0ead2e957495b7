"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface, and one job of
``(spark, tables_dir)`` that applies it to the whole table it is meant for.
Nothing outside this package imports it.
"""

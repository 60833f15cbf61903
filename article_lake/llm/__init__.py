"""Operators that prepare document tables for language-model training.

Each module takes DataFrames (``doc_id``, ``text`` and so on) and returns DataFrames; columns that an
operator does not name are ignored, so extra ones cannot clash with its own. ``queries`` applies the
operators to a folder of stored tables.
"""

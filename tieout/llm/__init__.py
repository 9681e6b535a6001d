"""Operators that prepare a text corpus for language model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise,
each row is a separate document even if its id is null or duplicated, null text is treated as empty,
texts are never truncated, and empty input produces empty output.
Reports return ``doc_id`` and their own columns. Filters preserve all input columns, regardless of name.
"""

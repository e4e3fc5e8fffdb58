"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Documents are rows with an integer ``doc_id`` and a string ``text``.
Null text is treated as empty, and text is never truncated. Each operator returns one row per input row, including
duplicates, so empty input produces empty output. Input columns are passed through, unless replaced by an output
column of the same name.
"""

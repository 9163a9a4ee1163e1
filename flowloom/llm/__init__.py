"""Operators that prepare a text corpus for training language models.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty,
invalid UTF-8 is replaced with U+FFFD, and empty input produces an empty result. Operators that report on
documents ignore all other columns; those that filter or rewrite documents preserve them, regardless of name.

No other part of the library imports this package.
"""

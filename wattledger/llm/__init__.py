"""Operators that turn a raw text corpus into training data for a language model.

All operators take DataFrames with ``doc_id`` and ``text`` columns and follow the same conventions:
null text is treated as an empty string, a null ``doc_id`` is a valid ID, other columns pass through
unchanged, and an output column overwrites any input column of the same name.
"""

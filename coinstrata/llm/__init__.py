"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Document operators require the columns ``doc_id`` and ``text``, and treat null text as an empty string.
Operators that add columns overwrite input columns of the same name and pass all others through.
"""

"""Operators that turn raw text into training data for language models.

They take ``docs``, a DataFrame with a ``bigint`` column ``doc_id`` and a string column ``text``.
Both are nullable, and duplicate rows are allowed. Other columns pass through regardless of name,
except that a column added by an operator replaces one of the same name. Empty input produces an
empty result with the usual schema.
"""

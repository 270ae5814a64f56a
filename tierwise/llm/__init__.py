"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Both are
nullable and duplicate rows are allowed. An operator that adds columns overwrites those of the same
name and passes all others through, regardless of name. Nothing else in the library depends on this
package.
"""

"""Operators that prepare a text corpus for training a language model.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and read no other columns unless documented. Null
text is treated as an empty string. Nothing else in the library depends on this package.
"""

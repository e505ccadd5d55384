"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with integer ``doc_id`` and string ``text`` columns. Nothing else in wattloom
depends on them.
"""

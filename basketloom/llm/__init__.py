"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with `doc_id` (an integer) and `text`. Each operator reads only the
columns it needs, so other input columns cannot collide with its internal column names.
"""

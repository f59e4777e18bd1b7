"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Reporting operators read
only these two columns and ignore any others; filters return all input columns unchanged.
"""

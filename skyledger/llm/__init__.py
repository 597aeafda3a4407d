"""Operators that prepare text corpora for training language models.

They are independent of the weather jobs, and nothing else in the library imports them.
"""

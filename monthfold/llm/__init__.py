"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. Its README describes each operator.
"""

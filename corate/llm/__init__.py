"""Operators that prepare text for training language models. Nothing else in the library depends on them.

Each operator reads only the columns it specifies, so extra columns never affect it, regardless of their names.
"""

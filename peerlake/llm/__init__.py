"""Operators that prepare a text corpus for training language models.

Each operator reads only its documented columns, so extra columns never cause name collisions.
"""

"""Operators that turn a text corpus into training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the landed tables and derives compact, checkable result columns.
"""

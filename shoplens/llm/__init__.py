"""Operators that prepare text, page and embedding tables for training language models.

Each module holds one operator with its general interface; ``queries`` applies them to
the tables of a folder.  Nothing else in the package imports this subpackage.
"""

"""Operators that prepare text, page and embedding corpora for language-model training.

Each module holds one operator with its general interface; ``jobs`` applies them
to the standard tables.  Nothing else in the library depends on this subpackage.
"""

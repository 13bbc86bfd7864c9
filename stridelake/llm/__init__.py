"""Operators that turn a crawl of documents into language-model training data.

Nothing else in the library depends on this subpackage. ``queries`` applies each
operator to a folder of tables; the other modules hold the operators themselves.
"""

"""Operators that turn a table of documents into training data for a language model.

A documents table has `doc_id` and `text` columns, and some operators also need `lang` or `source`. Each row is treated
as a separate document, even if the row or its ID is a duplicate. Nothing else in the library imports this package.
"""

"""Operators that turn web pages and raw documents into training data for language models.

Documents are rows with `doc_id` and `text` columns. IDs may be null or duplicated. Nothing else in the library
depends on this subpackage.
"""

"""Operators that turn a raw text corpus into training data for language models.

Operators expect fixed column names (``doc_id``, ``text``, ``lang``, ``source``) and select those
first, so all other input columns are ignored regardless of their names.
"""

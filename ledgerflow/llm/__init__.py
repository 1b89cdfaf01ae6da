"""Operators that prepare text and embeddings for training language models.

Each module holds one operator; ``jobs`` applies them to the stored tables.
Nothing else in ``ledgerflow`` depends on this subpackage.
"""

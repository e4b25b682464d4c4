"""Preparing text for language-model training: filters, deduplication, scoring and packing.

Every operator takes and returns DataFrames. ``queries`` holds ready-made jobs over the tables
``documents``, ``embeddings``, ``benchmark`` and ``labels``.
"""

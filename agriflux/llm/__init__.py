"""Preparing text for language-model training: extraction, filtering, deduplication, scoring,
sharding and packing of documents.

Each module holds one operator of ``DataFrame -> DataFrame`` form; ``jobs`` applies them to the
standard tables of a folder. Nothing else in the library depends on this package.
"""

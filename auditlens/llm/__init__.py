"""Preparing text collections for language-model training.

Each module holds one operation on a table of documents, vectors or web
pages: duplicate removal, filtering, text extraction, mixing, scoring and
packing. ``jobs`` applies them to a folder of Parquet tables.
"""

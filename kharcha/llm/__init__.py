"""Operators for preparing text corpora and searching embeddings.

Each module holds one operator with a general interface and, at its end, the
ready-made query over a folder of Parquet tables.
"""

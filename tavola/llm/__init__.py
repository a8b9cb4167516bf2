"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator with its general interface (texts, spans,
pairs, files) and a thin query over the corpus tables.  Tables are Parquet
files ``<root>/<name>.parquet`` or folders of part files.
"""

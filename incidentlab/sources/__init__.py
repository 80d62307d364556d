"""Readers and writers.

- ``tables``: parquet tables by name under a base folder.
- ``text``: raw text lines and key/number pairs from files.
- ``csv``: CSV files (reader defaults, or missing-value tokens) and
  single-line CSV parsing of delivered lines.
- ``documents``: JSON documents (admission exports) with a declared schema.
- ``sinks``: headed CSV folders, key-sorted text totals, parquet tables.
"""

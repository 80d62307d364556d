"""Preparation of text corpora for training language models.

Each module holds one operator and its job over the corpus tables
(``documents``, ``benchmark``, ``embeddings``, ``pages``). Operators take and
return DataFrames; texts are read whole, and every step is a Spark job whose
tasks stay within a bounded amount of memory.
"""

"""Restartable incremental jobs.

- ``tables``: versioned outputs written once per micro-batch (idempotent on
  replay) and read back at their newest complete version.
- ``line_counts``: per-key, per-day and pair-sum totals over landing files.
- ``incidents``: running government counts, the current row per incident
  from a stream of export rows, and batch upserts into a snapshot table.
"""

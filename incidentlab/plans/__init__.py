"""End-to-end jobs. Each table-level job takes ``(spark, base_dir)``, where
``base_dir`` holds the tables as ``<name>.parquet``, and returns a DataFrame;
``run_*`` functions also write their outputs.

- ``line_counts``: delivered incident lines (keyed counts, line accounting,
  CSV parsing, resent files).
- ``pair_sums``: key/number pair lines.
- ``export_reports``: counts, current versions and sketches over the export.
- ``profiling``: profiles and ranked frequency tables.
- ``classification``: encoding, Naive Bayes and least squares on incidents.
- ``clustering``: seeded and fixed-start k-means.
- ``admissions``: admission documents and their least-squares model.
"""

"""Reusable DataFrame operators.

- ``relational``: projection, filters, keyed sums, counts, ordering, top-k.
- ``ranking``: dense ranks within groups without single-task windows.
- ``profiling``: shape, schema, missing values, sparse columns, frequencies.
- ``versions``: current row per key and duplicate reports.
- ``sketches``: approximate distinct counts, heavy hitters and quantiles.
- ``encoding``: sequential category dictionaries, encoding, keyed splits.
- ``naive_bayes``: multinomial Naive Bayes fit, parameters and scoring.
- ``kmeans``: seeded and fixed-start k-means, silhouette, error.
- ``regression``: least squares and its error.
"""

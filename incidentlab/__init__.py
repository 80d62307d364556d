"""incidentlab: Spark-native analytics for tables of categorical incident records.

The library reads delivered incident files and exports, profiles and cleans
them, counts records per key or predicate, encodes categories as model
features, classifies a chosen column with Naive Bayes, clusters records with
k-means, fits least-squares models, and keeps current tables up to date from
streams of deliveries. Every operation is a DataFrame in, DataFrame out
function, so Spark plans, distributes and optimises the work.

Subpackages:

- ``sources``: readers and writers (delimited text, CSV lines, JSON documents,
  parquet, key-sorted text sinks).
- ``functions``: column expressions shared by operators (trimming, splitting,
  strict number parsing, missing-value tests, keyed hash buckets).
- ``operators``: reusable relational, profiling, ranking, sketching, encoding
  and model-fitting operators.
- ``plans``: end-to-end jobs over the incident, line, tally and admission
  tables.
- ``streaming``: restartable incremental versions of the counting and
  current-table jobs.
"""

__version__ = "0.1.0"

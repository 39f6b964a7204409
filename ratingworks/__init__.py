"""ratingworks: collaborative filtering on explicit ratings, built on Spark DataFrames.

The package turns raw rating logs and catalog exports into clean rating triples,
splits them reproducibly, fits alternating least squares (ALS) factor models with
``pyspark.ml``, measures held-out error, sweeps model parameters, reports on
tuning logs and produces top-k recommendations.

Layout:

- ``sources``: table schemas, raw line readers and CSV sinks.
- ``functions``: column expressions shared by the operators (validity rules,
  hash buckets, CSV field parsing, UTC calendar helpers, title normalisation).
- ``operators``: DataFrame-in, DataFrame-out building blocks.
- ``plans``: jobs that read a folder of tables and run one analysis end to end.
- ``streaming``: Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"

"""basketflow: grocery-order recommendation data work as Spark jobs.

Subpackages:

- ``sources``: table readers and CSV/text/JSON sources and sinks.
- ``functions``: column expressions (UTC calendar fields, item codes, text, vectors).
- ``operators``: ``DataFrame -> DataFrame`` operators (curation, splits, reports, retrieval,
  evaluation, features, pairs, serving, training).
- ``plans``: jobs ``f(spark, data_dir) -> DataFrame`` composing operators over a folder of tables.
- ``streaming``: the restartable request-answering stream.
"""
